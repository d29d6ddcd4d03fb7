SELECT OriginState, count(*) AS flights, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(Cancelled = 1, false)))) * ((abs((100 * (count_if(coalesce(Cancelled = 1, false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS cancelled_pct, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(Diverted = 1, false)))) * ((abs((100 * (count_if(coalesce(Diverted = 1, false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS diverted_pct
FROM flight_records GROUP BY 1
