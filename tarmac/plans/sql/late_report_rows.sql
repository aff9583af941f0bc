WITH r AS (
  SELECT year, month, carrier, airport, loaded_at,
         epoch_us(loaded_at) - epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_us
  FROM delay_causes WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
)
SELECT year, month, carrier, airport, loaded_at, CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late
FROM r WHERE late_us > 365 * 86400000000
