WITH v AS (SELECT DISTINCT 'Marketing_Airline_Network' AS column_name, Marketing_Airline_Network::VARCHAR AS value, NULL::DOUBLE AS num FROM flight_records WHERE Marketing_Airline_Network IS NOT NULL UNION ALL SELECT DISTINCT 'Operating_Airline' AS column_name, Operating_Airline::VARCHAR AS value, NULL::DOUBLE AS num FROM flight_records WHERE Operating_Airline IS NOT NULL UNION ALL SELECT DISTINCT 'Operated_or_Branded_Code_Share_Partners' AS column_name, Operated_or_Branded_Code_Share_Partners::VARCHAR AS value, NULL::DOUBLE AS num FROM flight_records WHERE Operated_or_Branded_Code_Share_Partners IS NOT NULL UNION ALL SELECT DISTINCT 'OriginState' AS column_name, OriginState::VARCHAR AS value, NULL::DOUBLE AS num FROM flight_records WHERE OriginState IS NOT NULL UNION ALL SELECT DISTINCT 'DestState' AS column_name, DestState::VARCHAR AS value, NULL::DOUBLE AS num FROM flight_records WHERE DestState IS NOT NULL UNION ALL SELECT DISTINCT 'Year' AS column_name, Year::VARCHAR AS value, Year::DOUBLE AS num FROM flight_records WHERE Year IS NOT NULL UNION ALL SELECT DISTINCT 'Month' AS column_name, Month::VARCHAR AS value, Month::DOUBLE AS num FROM flight_records WHERE Month IS NOT NULL UNION ALL SELECT DISTINCT 'Cancelled' AS column_name, Cancelled::VARCHAR AS value, Cancelled::DOUBLE AS num FROM flight_records WHERE Cancelled IS NOT NULL UNION ALL SELECT DISTINCT 'Diverted' AS column_name, Diverted::VARCHAR AS value, Diverted::DOUBLE AS num FROM flight_records WHERE Diverted IS NOT NULL)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY num, value COLLATE "C")::INT AS ordinal FROM v
