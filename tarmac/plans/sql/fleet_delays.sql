WITH kept AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)),
fleet AS (
  SELECT s."CARRIER" AS carrier, t."SSD_NAME" AS ssd_name, count(*) AS num_flights
  FROM flight_segments s JOIN aircraft_types t ON s."AIRCRAFT_TYPE" = t."AC_TYPEID"
  WHERE s."CARRIER" IS NOT NULL AND t."SSD_NAME" IS NOT NULL
  GROUP BY s."CARRIER", t."SSD_NAME"
), totals AS (
  SELECT carrier, coalesce(sum(arr_delay), 0.0) AS arr_delay FROM kept WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT f.carrier, f.ssd_name, f.num_flights, coalesce(t.arr_delay, 0.0) AS arr_delay
FROM fleet f LEFT JOIN totals t USING (carrier)
