SELECT count(*) AS total_flights, count_if(Cancelled = 1) AS cancelled_flights,
  (count(*) - count_if(Cancelled = 1)) / count(*) AS completion_rate FROM flight_records
