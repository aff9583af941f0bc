WITH r AS (
  SELECT "YEAR", "ORIGIN", "DEST", sum("PASSENGERS") AS passengers
  FROM flight_segments GROUP BY "YEAR", "ORIGIN", "DEST"
), k AS (
  SELECT *, row_number() OVER (PARTITION BY "YEAR" ORDER BY passengers DESC, "ORIGIN", "DEST") AS rn FROM r
)
SELECT "YEAR", CAST(rn AS INTEGER) AS rank, "ORIGIN", "DEST", passengers FROM k WHERE rn <= 20
