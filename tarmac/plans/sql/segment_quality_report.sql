WITH d AS (SELECT *, count(*) AS copies FROM flight_segments GROUP BY ALL),
f AS (
  SELECT "YEAR", 'exact_repeat' AS finding, sum(copies - 1) AS n FROM d GROUP BY "YEAR"
  UNION ALL SELECT "YEAR", 'null_carrier', count(*) FROM flight_segments WHERE "CARRIER" IS NULL GROUP BY "YEAR"
  UNION ALL SELECT "YEAR", 'null_aircraft_type', count(*) FROM flight_segments WHERE "AIRCRAFT_TYPE" IS NULL GROUP BY "YEAR"
  UNION ALL SELECT "YEAR", 'unknown_aircraft_type', count(*) FROM flight_segments s
            WHERE "AIRCRAFT_TYPE" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aircraft_types t WHERE t."AC_TYPEID" = s."AIRCRAFT_TYPE")
            GROUP BY "YEAR"
  UNION ALL SELECT "YEAR", 'passengers_over_seats', count(*) FROM flight_segments WHERE "PASSENGERS" > "SEATS" GROUP BY "YEAR"
  UNION ALL SELECT "YEAR", 'performed_without_schedule', count(*) FROM flight_segments
            WHERE "DEPARTURES_SCHEDULED" = 0 AND "DEPARTURES_PERFORMED" > 0 GROUP BY "YEAR"
)
SELECT "YEAR", finding, CAST(n AS BIGINT) AS n FROM f WHERE n > 0
