WITH d AS (SELECT FlightDate, count(*) AS n FROM flight_records WHERE FlightDate IS NOT NULL GROUP BY 1)
SELECT (CASE WHEN (count(Distance)) = 0 THEN NULL ELSE sign(sum(Distance)) * ((abs((sum(Distance))::HUGEINT) * 200 + (count(Distance))) // (2 * (count(Distance))::HUGEINT)) / 100.0 END) AS avg_distance, (CASE WHEN (count(TaxiOut)) = 0 THEN NULL ELSE sign(sum(TaxiOut)) * ((abs((sum(TaxiOut))::HUGEINT) * 200 + (count(TaxiOut))) // (2 * (count(TaxiOut))::HUGEINT)) / 100.0 END) AS avg_taxi_out, (CASE WHEN (count(TaxiIn)) = 0 THEN NULL ELSE sign(sum(TaxiIn)) * ((abs((sum(TaxiIn))::HUGEINT) * 200 + (count(TaxiIn))) // (2 * (count(TaxiIn))::HUGEINT)) / 100.0 END) AS avg_taxi_in,
  (SELECT count(*) FROM d) AS operating_days, (SELECT (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(n)) * ((abs((sum(n))::HUGEINT) * 200 + (count(*))) // (2 * (count(*))::HUGEINT)) / 100.0 END) FROM d) AS avg_flights_per_day,
  (SELECT max(n) FROM d) AS max_flights_per_day, (SELECT min(n) FROM d) AS min_flights_per_day,
  max(Distance) AS longest_distance, min(Distance) AS shortest_distance FROM flight_records
