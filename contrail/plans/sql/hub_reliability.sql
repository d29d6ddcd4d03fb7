WITH hubs AS (SELECT Origin FROM flight_records GROUP BY 1 HAVING count(*) >= 500 ORDER BY count(*) DESC, Origin COLLATE "C" LIMIT 10)
SELECT Origin, Marketing_Airline_Network, count(*) AS flights, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(DepDel15 = 1, false)))) * ((abs((100 * (count_if(coalesce(DepDel15 = 1, false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS dep_del15_pct FROM flight_records WHERE Origin IN (SELECT Origin FROM hubs) GROUP BY 1, 2
