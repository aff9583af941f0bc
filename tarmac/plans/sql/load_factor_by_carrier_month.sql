WITH d AS (SELECT DISTINCT * FROM flight_segments WHERE "CARRIER" IS NOT NULL)
SELECT "CARRIER", "YEAR", "MONTH", sum("DEPARTURES_PERFORMED") AS departures, sum("SEATS") AS seats,
       sum("PASSENGERS") AS passengers, sum("PASSENGERS" * "DISTANCE") AS revenue_miles,
       sum("SEATS" * "DISTANCE") AS seat_miles,
       CASE WHEN sum("SEATS" * "DISTANCE") <> 0 THEN sum("PASSENGERS" * "DISTANCE") / sum("SEATS" * "DISTANCE") END AS load_factor
FROM d GROUP BY "CARRIER", "YEAR", "MONTH"
