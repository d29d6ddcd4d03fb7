SELECT concat_ws('|', strftime(FlightDate, '%Y-%m-%d'), coalesce(Marketing_Airline_Network, 'UNK'),
  coalesce(Flight_Number_Marketing_Airline::VARCHAR, 'UNK'), coalesce(Origin, 'UNK'), coalesce(Dest, 'UNK'),
  lpad(coalesce(CRSDepTime::VARCHAR, '0000'), 4, '0')) AS FlightKey, FlightDate, ArrDel15,
  avg(ArrDel15) OVER (PARTITION BY Marketing_Airline_Network ORDER BY FlightDate
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS AirlineRecentDelayRate,
  avg(ArrDel15) OVER (PARTITION BY Origin ORDER BY FlightDate
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS OriginRecentDelayRate,
  avg(ArrDel15) OVER (PARTITION BY Dest ORDER BY FlightDate
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS DestRecentDelayRate,
  avg(ArrDel15) OVER (PARTITION BY Origin, Dest ORDER BY FlightDate
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS RouteRecentDelayRate
FROM flight_records WHERE Cancelled = 0 AND Diverted = 0 AND ArrDel15 IS NOT NULL AND FlightDate IS NOT NULL
