WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)),
train AS (
  SELECT carrier, month, arr_delay FROM kept
  WHERE carrier IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
), dict AS (
  SELECT carrier, count(*) AS rows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS INTEGER) AS carrier_index
  FROM train GROUP BY carrier
)
SELECT carrier, rows, carrier_index FROM dict
