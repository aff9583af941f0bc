SELECT s."CARRIER" AS carrier, t."SSD_NAME" AS ssd_name, count(*) AS num_flights
FROM flight_segments s JOIN aircraft_types t ON s."AIRCRAFT_TYPE" = t."AC_TYPEID"
WHERE s."CARRIER" IS NOT NULL AND t."SSD_NAME" IS NOT NULL
GROUP BY s."CARRIER", t."SSD_NAME"
