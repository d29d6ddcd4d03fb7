SELECT role, carrier, count(*) AS flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay,
  (CASE WHEN (count(ArrDel15)) = 0 THEN NULL ELSE sign(100 * (sum(ArrDel15))) * ((abs((100 * (sum(ArrDel15)))::HUGEINT) * 200 + (count(ArrDel15))) // (2 * (count(ArrDel15))::HUGEINT)) / 100.0 END) AS arr_del15_pct, (CASE WHEN (count(Cancelled)) = 0 THEN NULL ELSE sign(100 * (sum(Cancelled))) * ((abs((100 * (sum(Cancelled)))::HUGEINT) * 200 + (count(Cancelled))) // (2 * (count(Cancelled))::HUGEINT)) / 100.0 END) AS cancelled_pct,
  (CASE WHEN (count(Cancelled)) = 0 THEN NULL ELSE sign(sum(Cancelled)) * ((abs((sum(Cancelled))::HUGEINT) * 20000 + (count(Cancelled))) // (2 * (count(Cancelled))::HUGEINT)) / 10000.0 END) AS cancel_rate FROM (SELECT 'marketing' AS role, Marketing_Airline_Network AS carrier, * FROM flight_records
            UNION ALL SELECT 'operating', Operating_Airline, * FROM flight_records) r GROUP BY 1, 2
