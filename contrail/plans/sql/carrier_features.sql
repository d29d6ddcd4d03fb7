SELECT Marketing_Airline_Network, Operating_Airline, Operated_or_Branded_Code_Share_Partners,
  CASE WHEN upper(Operated_or_Branded_Code_Share_Partners) LIKE '%CODESHARE%' OR (Marketing_Airline_Network IS NOT NULL AND Operating_Airline IS NOT NULL AND Marketing_Airline_Network <> Operating_Airline) THEN 1 ELSE 0 END AS CodeshareFlag,
  coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[Marketing_Airline_Network], 'Unknown Airline') AS MarketingAirlineName, coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[Operating_Airline], 'Unknown Airline') AS OperatingAirlineName,
  concat_ws(' - ', Marketing_Airline_Network, coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[Marketing_Airline_Network], 'Unknown Airline')) AS MarketingAirlineLabel,
  concat_ws(' - ', Operating_Airline, coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[Operating_Airline], 'Unknown Airline')) AS OperatingAirlineLabel FROM flight_records
