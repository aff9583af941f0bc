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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, carrier, airport
                               ORDER BY loaded_at DESC NULLS LAST, arr_delay DESC NULLS LAST, carrier_name DESC NULLS LAST, airport_name DESC NULLS LAST, arr_flights DESC NULLS LAST, arr_del15 DESC NULLS LAST, carrier_ct DESC NULLS LAST, weather_ct DESC NULLS LAST, nas_ct DESC NULLS LAST, security_ct DESC NULLS LAST, late_aircraft_ct DESC NULLS LAST, arr_cancelled DESC NULLS LAST, arr_diverted DESC NULLS LAST, carrier_delay DESC NULLS LAST, weather_delay DESC NULLS LAST, nas_delay DESC NULLS LAST, security_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST) AS rn
  FROM accepted
), current_rows AS (
  SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, loaded_at FROM ranked WHERE rn = 1
), cells AS (
  SELECT airport, carrier, year, sum(arr_flights) AS f, sum(arr_delay) / sum(arr_flights) AS r
  FROM current_rows WHERE arr_flights > 0 AND arr_delay IS NOT NULL AND NOT isnan(arr_delay) GROUP BY ALL
), airports AS (
  SELECT airport, year, sum(f) AS f, sum(f * r) / sum(f) AS r FROM cells GROUP BY ALL
), years AS (
  SELECT a.airport, a.year, b.f AS f0_all, a.f AS f1_all, b.r AS r0_all, a.r AS r1_all
  FROM airports a JOIN airports b ON a.airport = b.airport AND a.year = b.year + 1
), carriers AS (
  SELECT airport, carrier, year FROM cells UNION SELECT airport, carrier, year + 1 FROM cells
), pairs AS (
  SELECT y.*, coalesce(b.f, 0) AS f0, coalesce(a.f, 0) AS f1, coalesce(b.r, r0_all) AS r0, coalesce(a.r, b.r, r0_all) AS r1
  FROM years y JOIN carriers c USING (airport, year)
  LEFT JOIN cells a ON a.airport = y.airport AND a.year = y.year AND a.carrier = c.carrier
  LEFT JOIN cells b ON b.airport = y.airport AND b.year = y.year - 1 AND b.carrier = c.carrier
)
SELECT airport, year, round(any_value(f1_all * r1_all - f0_all * r0_all), 3) AS change,
       round(any_value((f1_all - f0_all) * r0_all), 3) AS traffic,
       round(sum((f1 - f0 * f1_all / f0_all) * r0), 3) AS mix, round(sum(f1 * (r1 - r0)), 3) AS service
FROM pairs GROUP BY airport, year
