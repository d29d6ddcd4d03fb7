WITH counts AS (
  SELECT Origin, Dest, Year, Month, count(*) AS flights, count(*) FILTER (Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) AS n,
    count(*) FILTER (Cancelled = 0 AND Diverted = 0 AND ArrDelay <= 15) AS k
  FROM flight_records GROUP BY ALL),
rates AS (SELECT *, CASE WHEN n > 0 THEN (k * 20000 + n) // (2 * n) END AS rate FROM counts)
SELECT a.Origin, a.Dest, a.Year, a.Month, a.flights, a.rate / 10000.0 AS on_time_rate, (a.rate - b.rate) / 10000.0 AS rate_change, a.rate < b.rate AS worsening
FROM rates a LEFT JOIN rates b ON a.Origin = b.Origin AND a.Dest = b.Dest AND b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1
