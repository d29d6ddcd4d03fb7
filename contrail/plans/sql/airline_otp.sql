SELECT role, carrier, count(*) AS total_flights, count_if(coalesce((ArrDel15 = 0 OR (ArrDel15 IS NULL AND Cancelled = 0)), false)) AS ontime_flights, count_if(coalesce(ArrDel15 = 1, false)) AS delayed_flights,
  sum(Cancelled)::BIGINT AS cancelled_flights, sum(Diverted)::BIGINT AS diverted_flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce((ArrDel15 = 0 OR (ArrDel15 IS NULL AND Cancelled = 0)), false)))) * ((abs((100 * (count_if(coalesce((ArrDel15 = 0 OR (ArrDel15 IS NULL AND Cancelled = 0)), false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS ontime_pct, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(ArrDel15 = 1, false)))) * ((abs((100 * (count_if(coalesce(ArrDel15 = 1, false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS delayed_pct,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (sum(Cancelled))) * ((abs((100 * (sum(Cancelled)))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS cancel_pct, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (sum(Diverted))) * ((abs((100 * (sum(Diverted)))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS divert_pct
FROM (SELECT 'marketing' AS role, Marketing_Airline_Network AS carrier, * FROM flight_records
            UNION ALL SELECT 'operating', Operating_Airline, * FROM flight_records) r GROUP BY 1, 2
