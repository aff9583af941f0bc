WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT month, sum(arr_del15) AS total_delays FROM kept GROUP BY month ORDER BY month
