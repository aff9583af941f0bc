WITH d AS (SELECT DISTINCT * FROM aircraft_types)
SELECT "AC_TYPEID" AS ac_typeid, "AC_GROUP" AS ac_group, "SSD_NAME" AS ssd_name, "MANUFACTURER" AS manufacturer,
       "LONG_NAME" AS long_name, "SHORT_NAME" AS short_name, "BEGIN_DATE" AS begin_date, "END_DATE" AS end_date,
       count(*) OVER (PARTITION BY "AC_TYPEID") > 1 AS conflicting
FROM d
