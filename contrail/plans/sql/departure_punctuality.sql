SELECT count(*) AS flights, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay, min(DepDelay) AS min_dep_delay, max(DepDelay) AS max_dep_delay,
  count_if(DepDel15 = 1) AS delayed_flights, count_if(DepDel15 = 0) AS ontime_flights,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(DepDel15 = 1))) * ((abs((100 * (count_if(DepDel15 = 1)))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS delayed_pct, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(DepDel15 = 0))) * ((abs((100 * (count_if(DepDel15 = 0)))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS ontime_pct,
  count_if(DepDelay < 0) AS early_departures FROM flight_records WHERE (Cancelled = 0 AND Diverted = 0)
