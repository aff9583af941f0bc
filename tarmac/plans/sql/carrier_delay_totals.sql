WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT carrier, coalesce(sum(arr_delay), 0.0) AS arr_delay FROM kept WHERE carrier IS NOT NULL GROUP BY carrier
