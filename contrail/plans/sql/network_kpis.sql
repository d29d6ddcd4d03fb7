SELECT count(*) AS total_flights, count_if(Cancelled = 1) AS cancelled_flights, count_if(Diverted = 1) AS diverted_flights,
  count_if(DepDel15 = 1) AS dep_delayed_flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay, min(ArrDelay) AS min_arr_delay,
  max(ArrDelay) AS max_arr_delay, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay, min(DepDelay) AS min_dep_delay,
  max(DepDelay) AS max_dep_delay, (CASE WHEN (count(AirTime)) = 0 THEN NULL ELSE sign(sum(AirTime)) * ((abs((sum(AirTime))::HUGEINT) * 200 + (count(AirTime))) // (2 * (count(AirTime))::HUGEINT)) / 100.0 END) AS avg_air_time FROM flight_records
