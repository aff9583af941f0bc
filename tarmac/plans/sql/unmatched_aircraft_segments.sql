SELECT "CARRIER" AS carrier, "AIRCRAFT_TYPE" AS aircraft_type, count(*) AS rows,
       sum("DEPARTURES_PERFORMED") AS departures
FROM flight_segments s
WHERE "AIRCRAFT_TYPE" IS NULL
   OR NOT EXISTS (SELECT 1 FROM aircraft_types t WHERE t."AC_TYPEID" = s."AIRCRAFT_TYPE")
GROUP BY "CARRIER", "AIRCRAFT_TYPE"
