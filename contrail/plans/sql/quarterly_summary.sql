SELECT Year, Quarter, count(*) AS flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay,
  (CASE WHEN (count(Cancelled)) = 0 THEN NULL ELSE sign(100 * (sum(Cancelled))) * ((abs((100 * (sum(Cancelled)))::HUGEINT) * 200 + (count(Cancelled))) // (2 * (count(Cancelled))::HUGEINT)) / 100.0 END) AS cancelled_pct FROM flight_records GROUP BY 1, 2
