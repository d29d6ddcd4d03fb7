SELECT concat_ws('|', strftime(FlightDate, '%Y-%m-%d'), coalesce(Marketing_Airline_Network, 'UNK'),
  coalesce(Flight_Number_Marketing_Airline::VARCHAR, 'UNK'), coalesce(Origin, 'UNK'), coalesce(Dest, 'UNK'),
  lpad(coalesce(CRSDepTime::VARCHAR, '0000'), 4, '0')) AS FlightKey, strftime(FlightDate, '%Y%m%d')::INT AS DateKey,
  sha256(coalesce(Marketing_Airline_Network, 'UNK')) AS MarketingAirlineKey, sha256(coalesce(Operating_Airline, 'UNK')) AS OperatingAirlineKey,
  sha256(coalesce(Origin, 'UNK')) AS OriginAirportKey, sha256(coalesce(Dest, 'UNK')) AS DestAirportKey, sha256(concat_ws('-', Origin, Dest)) AS RouteKey
FROM flight_records
