WITH history AS (
  SELECT upper(trim(Origin)) AS o, upper(trim(Dest)) AS d, ArrDelay, Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL AS arrived
  FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
routes AS (
  SELECT o, d, count(*) FILTER (arrived) AS n, count(*) FILTER (arrived AND ArrDelay <= 15) AS k FROM history GROUP BY ALL),
rated AS (SELECT o, d, (k * 20000 + n) // (2 * n) AS rate FROM routes WHERE n > 0),
asked AS (
  SELECT request_id, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
options AS (
  SELECT request_id, a.d AS via, a.rate AS r1, b.rate AS r2,
    row_number() OVER (PARTITION BY request_id ORDER BY a.rate * b.rate DESC, a.d COLLATE "C") AS rec_rank
  FROM asked JOIN rated a ON a.o = asked.o JOIN rated b ON b.o = a.d AND b.d = asked.d
  WHERE asked.o <> asked.d AND a.d NOT IN (asked.o, asked.d)
    AND NOT EXISTS (SELECT 1 FROM routes WHERE routes.o = asked.o AND routes.d = asked.d))
SELECT request_id, rec_rank::INT AS rec_rank, via, r1 / 10000.0 AS first_rate, r2 / 10000.0 AS second_rate, r1 * r2 / 1e8 AS connection_rate
FROM options WHERE rec_rank <= 3
