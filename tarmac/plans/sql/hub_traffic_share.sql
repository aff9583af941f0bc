WITH d AS (SELECT DISTINCT * FROM flight_segments),
o AS (SELECT "YEAR", "ORIGIN", sum("DEPARTURES_PERFORMED") AS departures FROM d GROUP BY "YEAR", "ORIGIN")
SELECT "YEAR", "ORIGIN", departures,
       CASE WHEN sum(departures) OVER (PARTITION BY "YEAR") <> 0 THEN departures / sum(departures) OVER (PARTITION BY "YEAR") END AS share,
       CAST(row_number() OVER (PARTITION BY "YEAR" ORDER BY departures DESC, "ORIGIN") AS INTEGER) AS rank
FROM o
