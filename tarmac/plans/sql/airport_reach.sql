WITH RECURSIVE e AS (
  SELECT DISTINCT "YEAR" AS y, "ORIGIN" AS o, "DEST" AS d FROM flight_segments WHERE "DEPARTURES_PERFORMED" > 0
), walk(y, hub, airport, hops) AS (
  SELECT y, o, d, 1 FROM e WHERE o IN ('JFK', 'BOS', 'ABE', 'HXA', 'KRM', 'TQV', 'LPZ', 'WDN', 'CYF', 'MUB')
  UNION
  SELECT w.y, w.hub, e.d, w.hops + 1 FROM walk w JOIN e ON e.y = w.y AND e.o = w.airport WHERE w.hops < 3
)
SELECT y AS "YEAR", hub, airport, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE airport <> hub
GROUP BY y, hub, airport
