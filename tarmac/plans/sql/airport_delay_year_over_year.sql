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
)
, y AS (
  SELECT airport, year, coalesce(sum(arr_delay), 0.0) AS minutes FROM current_rows GROUP BY airport, year
)
SELECT a.airport, a.year, a.minutes, b.minutes AS prev_minutes, a.minutes - b.minutes AS change,
       CASE WHEN b.minutes <> 0 THEN (a.minutes - b.minutes) / b.minutes END AS pct_change
FROM y a LEFT JOIN y b ON b.airport = a.airport AND b.year = a.year - 1
