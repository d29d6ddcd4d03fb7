SELECT FlightDate, count(*) AS flights, avg(DepDelay) AS avg_dep_delay FROM flight_records
  WHERE (Cancelled = 0 AND Diverted = 0) AND FlightDate IS NOT NULL GROUP BY 1
