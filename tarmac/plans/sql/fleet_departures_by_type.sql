WITH lookup AS (SELECT DISTINCT "AC_TYPEID", "SSD_NAME" FROM aircraft_types)
SELECT s."CARRIER" AS carrier, s."YEAR" AS year, t."SSD_NAME" AS ssd_name,
       sum(s."DEPARTURES_PERFORMED") AS departures, sum(s."SEATS") AS seats, sum(s."PASSENGERS") AS passengers
FROM flight_segments s JOIN lookup t ON s."AIRCRAFT_TYPE" = t."AC_TYPEID"
WHERE s."CARRIER" IS NOT NULL AND t."SSD_NAME" IS NOT NULL
GROUP BY s."CARRIER", s."YEAR", t."SSD_NAME"
