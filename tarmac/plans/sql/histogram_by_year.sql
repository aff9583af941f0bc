WITH vals AS (SELECT year, arr_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
st AS (SELECT min(v) AS mn, max(v) AS mx FROM vals),
rng AS (
  SELECT 
         CASE WHEN mn IS NULL THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mx IS NULL THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM st
), grid AS (
  SELECT p.year, CAST(b.i AS INTEGER) AS bin,
         lo + b.i * ((hi - lo) / 50.0) AS bin_lo,
         CASE WHEN b.i = 49 THEN hi ELSE lo + (b.i + 1) * ((hi - lo) / 50.0) END AS bin_hi
  FROM (SELECT DISTINCT year FROM vals) p CROSS JOIN rng
  CROSS JOIN range(50) b(i)
)
SELECT g.year, g.bin, g.bin_lo, g.bin_hi,
       (SELECT count(*) FROM vals x
        WHERE x.year = g.year AND x.v >= g.bin_lo
          AND (x.v < g.bin_hi OR (g.bin = 49 AND x.v <= g.bin_hi))) AS frequency
FROM grid g
