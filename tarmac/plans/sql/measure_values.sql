WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT year, 'arr_delay' AS measure, arr_delay AS value FROM kept WHERE arr_delay IS NOT NULL AND NOT isnan(arr_delay)
UNION ALL
SELECT year, 'carrier_delay' AS measure, carrier_delay AS value FROM kept WHERE carrier_delay IS NOT NULL AND NOT isnan(carrier_delay)
UNION ALL
SELECT year, 'weather_delay' AS measure, weather_delay AS value FROM kept WHERE weather_delay IS NOT NULL AND NOT isnan(weather_delay)
UNION ALL
SELECT year, 'nas_delay' AS measure, nas_delay AS value FROM kept WHERE nas_delay IS NOT NULL AND NOT isnan(nas_delay)
UNION ALL
SELECT year, 'security_delay' AS measure, security_delay AS value FROM kept WHERE security_delay IS NOT NULL AND NOT isnan(security_delay)
UNION ALL
SELECT year, 'late_aircraft_delay' AS measure, late_aircraft_delay AS value FROM kept WHERE late_aircraft_delay IS NOT NULL AND NOT isnan(late_aircraft_delay)
