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
),
valid AS (
  SELECT * FROM delay_causes
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND trim(carrier) <> '' AND trim(airport) <> ''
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
), late AS (
  SELECT count(*) AS n FROM delay_causes
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    AND epoch_us(loaded_at) - epoch_us(CAST(make_date(year, 1, 1) + to_months(month) AS TIMESTAMP)) > 365 * 86400000000
)
SELECT 'rows' AS finding, count(*) AS n FROM delay_causes
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM delay_causes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delay_causes))
UNION ALL SELECT 'rejected', (SELECT count(*) FROM delay_causes) - (SELECT count(*) FROM valid)
UNION ALL SELECT 'superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) - (SELECT count(*) FROM current_rows)
UNION ALL SELECT 'all_measures_null', (SELECT count(*) FROM delay_causes WHERE arr_flights IS NULL AND arr_del15 IS NULL AND carrier_ct IS NULL AND weather_ct IS NULL AND nas_ct IS NULL AND security_ct IS NULL AND late_aircraft_ct IS NULL AND arr_cancelled IS NULL AND arr_diverted IS NULL AND arr_delay IS NULL AND carrier_delay IS NULL AND weather_delay IS NULL AND nas_delay IS NULL AND security_delay IS NULL AND late_aircraft_delay IS NULL)
UNION ALL SELECT 'cause_mismatch', (SELECT count(*) FROM valid WHERE arr_delay IS NOT NULL AND (carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay) IS NOT NULL AND abs(arr_delay - (carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay)) > 0.5)
UNION ALL SELECT 'late_load', (SELECT n FROM late)
