SELECT Cancelled, Diverted, count(*) AS flights, count_if(DepDelay IS NULL) AS null_dep_delay,
  count_if(ArrDelay IS NULL) AS null_arr_delay, count_if(AirTime IS NULL) AS null_air_time,
  count_if(TaxiOut IS NULL) AS null_taxi_out, count_if(TaxiIn IS NULL) AS null_taxi_in FROM flight_records GROUP BY 1, 2
