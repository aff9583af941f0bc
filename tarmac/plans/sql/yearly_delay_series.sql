WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT year, 'arr_delay' AS measure, avg(arr_delay) AS avg_minutes FROM kept GROUP BY year
UNION ALL
SELECT year, 'carrier_delay' AS measure, avg(carrier_delay) AS avg_minutes FROM kept GROUP BY year
UNION ALL
SELECT year, 'weather_delay' AS measure, avg(weather_delay) AS avg_minutes FROM kept GROUP BY year
UNION ALL
SELECT year, 'nas_delay' AS measure, avg(nas_delay) AS avg_minutes FROM kept GROUP BY year
UNION ALL
SELECT year, 'security_delay' AS measure, avg(security_delay) AS avg_minutes FROM kept GROUP BY year
UNION ALL
SELECT year, 'late_aircraft_delay' AS measure, avg(late_aircraft_delay) AS avg_minutes FROM kept GROUP BY year
