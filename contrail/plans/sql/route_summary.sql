SELECT Origin, Dest, count(*) AS flights, (CASE WHEN (count(Distance)) = 0 THEN NULL ELSE sign(sum(Distance)) * ((abs((sum(Distance))::HUGEINT) * 200 + (count(Distance))) // (2 * (count(Distance))::HUGEINT)) / 100.0 END) AS avg_distance, (CASE WHEN (count(AirTime)) = 0 THEN NULL ELSE sign(sum(AirTime)) * ((abs((sum(AirTime))::HUGEINT) * 200 + (count(AirTime))) // (2 * (count(AirTime))::HUGEINT)) / 100.0 END) AS avg_air_time,
  (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay FROM flight_records GROUP BY 1, 2
