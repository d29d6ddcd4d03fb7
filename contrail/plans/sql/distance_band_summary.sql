SELECT CASE WHEN Distance < 500 THEN 'Short' WHEN Distance < 1500 THEN 'Medium' ELSE 'Long' END AS band, count(*) AS flights,
  (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay,
  (CASE WHEN (count(ArrDelay)::HUGEINT * sum(Distance)) = 0 THEN NULL ELSE sign(100 * sum(ArrDelay)::HUGEINT * count(Distance)) * ((abs((100 * sum(ArrDelay)::HUGEINT * count(Distance))::HUGEINT) * 20000 + (count(ArrDelay)::HUGEINT * sum(Distance))) // (2 * (count(ArrDelay)::HUGEINT * sum(Distance))::HUGEINT)) / 10000.0 END) AS delay_per_100_miles,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * (count_if(ArrDel15 = 1))) * ((abs((100 * (count_if(ArrDel15 = 1)))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) AS delayed_pct, (CASE WHEN (count(AirTime)) = 0 THEN NULL ELSE sign(sum(AirTime)) * ((abs((sum(AirTime))::HUGEINT) * 200 + (count(AirTime))) // (2 * (count(AirTime))::HUGEINT)) / 100.0 END) AS avg_air_time, (CASE WHEN (count(Distance)) = 0 THEN NULL ELSE sign(sum(Distance)) * ((abs((sum(Distance))::HUGEINT) * 200 + (count(Distance))) // (2 * (count(Distance))::HUGEINT)) / 100.0 END) AS avg_distance
FROM flight_records GROUP BY 1
