WITH g AS (SELECT Marketing_Airline_Network, count(*) AS flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_delay FROM flight_records
           WHERE Marketing_Airline_Network IS NOT NULL GROUP BY 1)
SELECT Marketing_Airline_Network, flights, avg_delay,
  row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, Marketing_Airline_Network)::INT AS delay_rank FROM g
