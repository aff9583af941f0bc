WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT year, avg(arr_delay) AS avg_arr_delay, avg(carrier_delay) AS avg_carrier_delay, avg(weather_delay) AS avg_weather_delay, avg(nas_delay) AS avg_nas_delay, avg(security_delay) AS avg_security_delay, avg(late_aircraft_delay) AS avg_late_aircraft_delay FROM kept GROUP BY year
