WITH d AS (SELECT Origin AS airport, count(*) AS departures, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay FROM flight_records GROUP BY 1),
a AS (SELECT Dest AS airport, count(*) AS arrivals, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_arr_delay FROM flight_records GROUP BY 1)
SELECT d.airport, departures, avg_dep_delay, arrivals, avg_arr_delay,
  (CASE WHEN (100) = 0 THEN NULL ELSE sign(round(avg_dep_delay * 100)::BIGINT - round(avg_arr_delay * 100)::BIGINT) * ((abs((round(avg_dep_delay * 100)::BIGINT - round(avg_arr_delay * 100)::BIGINT)::HUGEINT) * 200 + (100)) // (2 * (100)::HUGEINT)) / 100.0 END) AS dep_minus_arr
FROM d LEFT JOIN a USING (airport) WHERE departures >= 1000
