SELECT Marketing_Airline_Network AS carrier, count(*) AS flights FROM flight_records
  WHERE Marketing_Airline_Network = Operating_Airline GROUP BY 1
