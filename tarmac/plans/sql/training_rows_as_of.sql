WITH accepted AS (
  SELECT year, month, upper(trim(carrier)) AS carrier, carrier_name,
         upper(trim(airport)) AS airport, airport_name,
         arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, loaded_at
  FROM delay_causes
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    AND trim(carrier) <> '' AND trim(airport) <> ''
    AND coalesce(arr_flights >= 0, true)
    AND coalesce(arr_del15 >= 0, true)
    AND coalesce(carrier_ct >= 0, true)
    AND coalesce(weather_ct >= 0, true)
    AND coalesce(nas_ct >= 0, true)
    AND coalesce(security_ct >= 0, true)
    AND coalesce(late_aircraft_ct >= 0, true)
    AND coalesce(arr_cancelled >= 0, true)
    AND coalesce(arr_diverted >= 0, true)
    AND coalesce(arr_delay >= 0, true)
    AND coalesce(carrier_delay >= 0, true)
    AND coalesce(weather_delay >= 0, true)
    AND coalesce(nas_delay >= 0, true)
    AND coalesce(security_delay >= 0, true)
    AND coalesce(late_aircraft_delay >= 0, true)
), loads AS (
  SELECT year, month, carrier, airport, loaded_at AS valid_from, max(arr_delay) AS arr_delay
  FROM accepted WHERE year NOT IN (2020, 2021, 2022) GROUP BY ALL
), versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY year, month, carrier, airport ORDER BY valid_from) AS valid_to,
         year * 12 + month AS m
  FROM loads
), counting AS (
  SELECT * FROM versions WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)
), current_rows AS (
  SELECT *, make_timestamptz(year, month, 1, 0, 0, 0.0) AS t FROM counting WHERE valid_to IS NULL
), known AS (
  SELECT r.year, r.month, r.carrier, r.airport, v.carrier = r.carrier AS own, v.m AS known_m, r.m AS row_m, v.arr_delay
  FROM current_rows r JOIN counting v
    ON v.airport = r.airport AND v.m < r.m AND v.valid_from <= r.t AND (v.valid_to IS NULL OR v.valid_to > r.t)
), summed AS (
  SELECT year, month, carrier, airport, count(*) FILTER (own) AS known_reports, avg(arr_delay) FILTER (own) AS mean_delay,
         max_by(arr_delay, known_m) FILTER (own) AS last_delay,
         max(arr_delay) FILTER (own AND known_m = row_m - 12) AS year_ago_delay, avg(arr_delay) AS airport_mean_delay
  FROM known GROUP BY ALL
)
SELECT year, month, carrier, airport, r.arr_delay, coalesce(known_reports, 0) AS known_reports,
       mean_delay, last_delay, year_ago_delay, airport_mean_delay
FROM current_rows r LEFT JOIN summed USING (year, month, carrier, airport)
