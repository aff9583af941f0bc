WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)),
airport_year AS (
  SELECT airport, year, coalesce(sum(arr_delay), 0.0) AS total_arr_delay
  FROM kept WHERE airport IS NOT NULL GROUP BY airport, year
), airport_all AS (
  SELECT airport, sum(total_arr_delay) AS total_arr_delay FROM airport_year GROUP BY airport
), ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY total_arr_delay DESC, airport) AS INTEGER) AS rank,
         airport, total_arr_delay
  FROM airport_all
)
SELECT rank, airport, total_arr_delay FROM ranking
