WITH r AS (SELECT 'all' AS scope, * FROM flight_records UNION ALL SELECT 'completed', * FROM flight_records WHERE (Cancelled = 0 AND Diverted = 0))
SELECT scope, floor(CRSDepTime / 100)::INT AS hour, count(*) AS flights, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay,
  count_if(DepDel15 = 1) AS delayed_flights FROM r GROUP BY 1, 2
