SELECT Origin, OriginState, count(*) AS departures, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay, (CASE WHEN (count(TaxiOut)) = 0 THEN NULL ELSE sign(sum(TaxiOut)) * ((abs((sum(TaxiOut))::HUGEINT) * 200 + (count(TaxiOut))) // (2 * (count(TaxiOut))::HUGEINT)) / 100.0 END) AS avg_taxi_out
FROM flight_records GROUP BY 1, 2
