WITH counts AS (
  SELECT Marketing_Airline_Network, Year, Month, nullif(CancellationCode, '') AS CancellationCode, count(*) AS cancellations
  FROM aircraft_legs WHERE Cancelled = 1 GROUP BY ALL)
SELECT * EXCLUDE total, (cancellations::HUGEINT * 20000 + total) // (2 * total) / 100.0 AS share_pct
FROM (SELECT *, sum(cancellations) OVER (PARTITION BY Marketing_Airline_Network, Year, Month) AS total FROM counts) AS t
