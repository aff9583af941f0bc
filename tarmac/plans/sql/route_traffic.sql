SELECT "ORIGIN" AS origin, "DEST" AS dest, "YEAR" AS year, sum("DEPARTURES_PERFORMED") AS departures,
       sum("SEATS") AS seats, sum("PASSENGERS") AS passengers, count(DISTINCT "CARRIER") AS carriers,
       CASE WHEN sum("SEATS") <> 0 THEN sum("PASSENGERS") / sum("SEATS") END AS load_factor
FROM flight_segments GROUP BY "ORIGIN", "DEST", "YEAR"
