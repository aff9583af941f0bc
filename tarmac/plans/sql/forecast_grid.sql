WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)),
ta AS (
  SELECT airport, count(*) AS rows FROM kept
  WHERE airport IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
  GROUP BY airport
)
SELECT CAST(2026 AS BIGINT) AS year, CAST(m.i AS BIGINT) AS month, airport FROM ta CROSS JOIN range(1, 13) m(i)
