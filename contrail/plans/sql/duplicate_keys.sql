SELECT FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime, count(*) AS occurrences FROM flight_records GROUP BY ALL HAVING count(*) > 1
