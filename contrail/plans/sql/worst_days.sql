WITH d AS (SELECT FlightDate, count(*) AS flights, avg(DepDelay) AS avg_dep_delay FROM flight_records
           WHERE (Cancelled = 0 AND Diverted = 0) AND FlightDate IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY avg_dep_delay DESC, FlightDate)::INT AS day_rank, FlightDate, flights, avg_dep_delay
FROM d WHERE avg_dep_delay IS NOT NULL ORDER BY 1 LIMIT 20
