WITH vals AS (SELECT arr_delay AS v FROM delay_causes WHERE year NOT IN (2020, 2021, 2022) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)),
st AS (SELECT min(v) AS mn, max(v) AS mx FROM vals),
cand AS (SELECT m * pow(10.0, k) AS c FROM (VALUES (1.0), (2.0), (5.0)) t(m), range(-12, 20) r(k)),
width AS (
  SELECT mn, mx, CASE WHEN mx = mn THEN 1.0
                      ELSE (SELECT min(c) FROM cand WHERE c >= (mx - mn) / 50.0) END AS w
  FROM st WHERE mn IS NOT NULL
), grid AS (
  SELECT b.i AS bin, b.i * w AS bin_lo, (b.i + 1) * w AS bin_hi
  FROM width CROSS JOIN range(CAST(floor(mn / w) AS BIGINT) - 1, CAST(floor(mx / w) AS BIGINT) + 2) b(i)
  WHERE b.i * w <= mx AND (b.i + 1) * w > mn
)
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM vals WHERE v >= bin_lo AND v < bin_hi) AS frequency
FROM grid
