WITH clocks AS (
  SELECT *, CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END AS clock FROM flight_records WHERE FlightDate IS NOT NULL),
hours AS (
  SELECT *, count(*) OVER (PARTITION BY Origin, FlightDate, clock // 100) AS departures_in_hour FROM clocks
  WHERE clock BETWEEN 0 AND 2359 AND clock % 100 < 60),
sums AS (
  SELECT Origin, departures_in_hour, count(*) AS n, count(*) FILTER (Cancelled = 1) AS c,
    sum(DepDelay)::HUGEINT AS d, count(DepDelay)::HUGEINT AS dn, sum(TaxiOut)::HUGEINT AS t, count(TaxiOut)::HUGEINT AS tn
  FROM hours GROUP BY ALL)
SELECT Origin, departures_in_hour, n // departures_in_hour AS airport_hours, n AS flights,
  CASE WHEN dn > 0 THEN sign(d) * ((abs(d) * 200 + dn) // (2 * dn)) / 100.0 END AS avg_dep_delay,
  CASE WHEN tn > 0 THEN sign(t) * ((abs(t) * 200 + tn) // (2 * tn)) / 100.0 END AS avg_taxi_out,
  ((c::HUGEINT * 20000 + n) // (2 * n)) / 100.0 AS cancelled_pct
FROM sums
