WITH src AS (SELECT * FROM delay_causes WHERE year NOT IN (2020, 2021, 2022)),
train AS (
  SELECT carrier, month, arr_delay FROM src
  WHERE carrier IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
), dict AS (
  SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS x
  FROM train GROUP BY carrier
), xy AS (
  SELECT d.x, CAST(t.month AS DOUBLE) AS m, t.arr_delay AS y FROM train t JOIN dict d USING (carrier)
), mom AS (
  SELECT var_pop(x) AS a, var_pop(m) AS b, covar_pop(x, m) AS c,
         covar_pop(x, y) AS p, covar_pop(m, y) AS q, avg(x) AS mx, avg(m) AS mm, avg(y) AS my
  FROM xy
), coef AS (
  SELECT (p * b - q * c) / (a * b - c * c) AS b1, (q * a - p * c) / (a * b - c * c) AS b2, mx, mm, my
  FROM mom
), s AS (SELECT * FROM (VALUES (6, '9E'), (6, 'AA'), (6, 'AS'), (7, '9E'), (7, 'AA'), (7, 'AS'), (8, '9E'), (8, 'AA'), (8, 'AS')) v(month, carrier))
SELECT s.carrier, CAST(s.month AS INTEGER) AS month,
       (my - b1 * mx - b2 * mm) + b1 * d.x + b2 * s.month AS prediction, CASE s.month WHEN 6 THEN 'Iunie' WHEN 7 THEN 'Iulie' WHEN 8 THEN 'August' END AS month_name
FROM s JOIN dict d USING (carrier) CROSS JOIN coef
