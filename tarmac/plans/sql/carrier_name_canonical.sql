WITH pairs AS (
  SELECT upper(trim(carrier)) AS carrier, trim(carrier_name) AS name FROM delay_causes
  WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL
  UNION ALL
  SELECT upper(trim("CARRIER")), trim("CARRIER_NAME") FROM flight_segments
  WHERE "CARRIER" IS NOT NULL AND "CARRIER_NAME" IS NOT NULL
), c AS (SELECT carrier, name, count(*) AS n FROM pairs GROUP BY carrier, name),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY n DESC, name) AS rn,
             count(*) OVER (PARTITION BY carrier) AS v FROM c)
SELECT carrier, name, CAST(v AS INTEGER) AS variants FROM r WHERE rn = 1
