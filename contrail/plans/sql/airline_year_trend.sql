WITH top AS (SELECT Marketing_Airline_Network FROM flight_records WHERE Marketing_Airline_Network IS NOT NULL GROUP BY 1
             ORDER BY count(*) DESC, Marketing_Airline_Network COLLATE "C" LIMIT 6)
SELECT Marketing_Airline_Network, Year, count(*) AS flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(ArrDel15 = 1, false)))) * ((abs((100 * (count_if(coalesce(ArrDel15 = 1, false))))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS delayed_pct FROM flight_records WHERE Marketing_Airline_Network IN (SELECT * FROM top) GROUP BY 1, 2
