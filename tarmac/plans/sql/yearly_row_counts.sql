WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022))
SELECT year, count(*) AS count FROM kept GROUP BY year
