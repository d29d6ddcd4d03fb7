SELECT 'all' AS scope, count_if(DepDelay > 0 AND ArrDelay > 0) AS delayed_rows,
  count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL) AS unattributed_rows,
  coalesce((CASE WHEN (count_if(DepDelay > 0 AND ArrDelay > 0)) = 0 THEN NULL ELSE sign(100 * (count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL))) * ((abs((100 * (count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL)))::HUGEINT) * 200 + (count_if(DepDelay > 0 AND ArrDelay > 0))) // (2 * (count_if(DepDelay > 0 AND ArrDelay > 0))::HUGEINT)) / 100.0 END), 0.0) AS unattributed_pct
FROM flight_records
UNION ALL SELECT 'completed', count_if(DepDelay > 0 AND ArrDelay > 0), count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL),
  coalesce((CASE WHEN (count_if(DepDelay > 0 AND ArrDelay > 0)) = 0 THEN NULL ELSE sign(100 * (count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL))) * ((abs((100 * (count_if(DepDelay > 0 AND ArrDelay > 0 AND CarrierDelay IS NULL)))::HUGEINT) * 200 + (count_if(DepDelay > 0 AND ArrDelay > 0))) // (2 * (count_if(DepDelay > 0 AND ArrDelay > 0))::HUGEINT)) / 100.0 END), 0.0)
FROM flight_records WHERE (Cancelled = 0 AND Diverted = 0)
