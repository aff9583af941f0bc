WITH d AS (
  SELECT carrier, year, coalesce(sum(arr_delay), 0.0) AS arr_delay, coalesce(sum(arr_flights), 0.0) AS arr_flights
  FROM delay_causes WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year
), s AS (
  SELECT "CARRIER" AS carrier, "YEAR" AS year, sum("DEPARTURES_PERFORMED") AS departures, sum("PASSENGERS") AS passengers
  FROM flight_segments WHERE "CARRIER" IS NOT NULL GROUP BY "CARRIER", "YEAR"
)
SELECT carrier, year, d.arr_delay, d.arr_flights, s.departures, s.passengers,
       CASE WHEN s.departures <> 0 THEN d.arr_delay / s.departures END AS minutes_per_departure
FROM d FULL OUTER JOIN s USING (carrier, year)
