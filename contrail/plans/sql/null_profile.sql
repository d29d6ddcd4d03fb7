WITH n AS (SELECT 1 AS position, 'Year' AS column_name, count_if(Year IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 2 AS position, 'Quarter' AS column_name, count_if(Quarter IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 3 AS position, 'Month' AS column_name, count_if(Month IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 4 AS position, 'DayofMonth' AS column_name, count_if(DayofMonth IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 5 AS position, 'DayOfWeek' AS column_name, count_if(DayOfWeek IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 6 AS position, 'FlightDate' AS column_name, count_if(FlightDate IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 7 AS position, 'Marketing_Airline_Network' AS column_name, count_if(Marketing_Airline_Network IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 8 AS position, 'Operating_Airline' AS column_name, count_if(Operating_Airline IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 9 AS position, 'Operated_or_Branded_Code_Share_Partners' AS column_name, count_if(Operated_or_Branded_Code_Share_Partners IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 10 AS position, 'Flight_Number_Marketing_Airline' AS column_name, count_if(Flight_Number_Marketing_Airline IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 11 AS position, 'Origin' AS column_name, count_if(Origin IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 12 AS position, 'OriginCityName' AS column_name, count_if(OriginCityName IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 13 AS position, 'OriginState' AS column_name, count_if(OriginState IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 14 AS position, 'OriginStateName' AS column_name, count_if(OriginStateName IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 15 AS position, 'Dest' AS column_name, count_if(Dest IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 16 AS position, 'DestCityName' AS column_name, count_if(DestCityName IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 17 AS position, 'DestState' AS column_name, count_if(DestState IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 18 AS position, 'DestStateName' AS column_name, count_if(DestStateName IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 19 AS position, 'CRSDepTime' AS column_name, count_if(CRSDepTime IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 20 AS position, 'CRSArrTime' AS column_name, count_if(CRSArrTime IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 21 AS position, 'DepDelay' AS column_name, count_if(DepDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 22 AS position, 'ArrDelay' AS column_name, count_if(ArrDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 23 AS position, 'DepDel15' AS column_name, count_if(DepDel15 IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 24 AS position, 'ArrDel15' AS column_name, count_if(ArrDel15 IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 25 AS position, 'CarrierDelay' AS column_name, count_if(CarrierDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 26 AS position, 'WeatherDelay' AS column_name, count_if(WeatherDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 27 AS position, 'NASDelay' AS column_name, count_if(NASDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 28 AS position, 'SecurityDelay' AS column_name, count_if(SecurityDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 29 AS position, 'LateAircraftDelay' AS column_name, count_if(LateAircraftDelay IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 30 AS position, 'Cancelled' AS column_name, count_if(Cancelled IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 31 AS position, 'Diverted' AS column_name, count_if(Diverted IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 32 AS position, 'Distance' AS column_name, count_if(Distance IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 33 AS position, 'AirTime' AS column_name, count_if(AirTime IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 34 AS position, 'TaxiOut' AS column_name, count_if(TaxiOut IS NULL) AS null_count, count(*) AS rows FROM flight_records UNION ALL SELECT 35 AS position, 'TaxiIn' AS column_name, count_if(TaxiIn IS NULL) AS null_count, count(*) AS rows FROM flight_records)
SELECT column_name, null_count, coalesce((CASE WHEN (rows) = 0 THEN NULL ELSE sign(100 * (null_count)) * ((abs((100 * (null_count))::HUGEINT) * 200 + (rows)) // (2 * (rows)::HUGEINT)) / 100.0 END), 0.0) AS null_pct,
  row_number() OVER (ORDER BY null_count DESC, position)::INT AS null_rank FROM n
