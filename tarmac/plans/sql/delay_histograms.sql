WITH vals AS (
  SELECT 'arr_delay' AS measure, arr_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
  UNION ALL SELECT 'carrier_delay' AS measure, carrier_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND carrier_delay IS NOT NULL AND NOT isnan(carrier_delay)
  UNION ALL SELECT 'weather_delay' AS measure, weather_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND weather_delay IS NOT NULL AND NOT isnan(weather_delay)
  UNION ALL SELECT 'nas_delay' AS measure, nas_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND nas_delay IS NOT NULL AND NOT isnan(nas_delay)
  UNION ALL SELECT 'security_delay' AS measure, security_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND security_delay IS NOT NULL AND NOT isnan(security_delay)
  UNION ALL SELECT 'late_aircraft_delay' AS measure, late_aircraft_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND late_aircraft_delay IS NOT NULL AND NOT isnan(late_aircraft_delay)
), st AS (
  SELECT measure, min(v) AS mn, max(v) AS mx FROM vals GROUP BY measure
), rng AS (
  SELECT p.measure,
         CASE WHEN st.mn IS NULL THEN 0.0 WHEN st.mn = st.mx THEN st.mn - 0.5 ELSE st.mn END AS lo,
         CASE WHEN st.mx IS NULL THEN 1.0 WHEN st.mn = st.mx THEN st.mx + 0.5 ELSE st.mx END AS hi
  FROM (VALUES ('arr_delay'), ('carrier_delay'), ('weather_delay'), ('nas_delay'), ('security_delay'), ('late_aircraft_delay')) p(measure) LEFT JOIN st USING (measure)
), grid AS (
  SELECT measure, CAST(b.i AS INTEGER) AS bin,
         lo + b.i * ((hi - lo) / 50.0) AS bin_lo,
         CASE WHEN b.i = 49 THEN hi ELSE lo + (b.i + 1) * ((hi - lo) / 50.0) END AS bin_hi
  FROM rng CROSS JOIN range(50) b(i)
)
SELECT g.measure, g.bin, g.bin_lo, g.bin_hi,
       (SELECT count(*) FROM vals x
        WHERE x.measure = g.measure AND x.v >= g.bin_lo
          AND (x.v < g.bin_hi OR (g.bin = 49 AND x.v <= g.bin_hi))) AS frequency
FROM grid g
