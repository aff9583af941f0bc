WITH d AS (SELECT DISTINCT * FROM aircraft_types),
r AS (SELECT *, row_number() OVER (PARTITION BY "AC_TYPEID" ORDER BY "BEGIN_DATE" DESC NULLS LAST,
                                   "SSD_NAME" NULLS LAST, "LONG_NAME" NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY "AC_TYPEID") AS k FROM d)
SELECT "AC_TYPEID", "AC_GROUP", "SSD_NAME", "MANUFACTURER", "LONG_NAME", "SHORT_NAME", "BEGIN_DATE", "END_DATE",
       k > 1 AS conflict
FROM r WHERE rn = 1
