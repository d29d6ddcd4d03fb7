SELECT 'Year' AS column_name, count(DISTINCT Year) AS distinct_count, count(DISTINCT Year) + max(CASE WHEN Year IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Year) + max(CASE WHEN Year IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Quarter' AS column_name, count(DISTINCT Quarter) AS distinct_count, count(DISTINCT Quarter) + max(CASE WHEN Quarter IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Quarter) + max(CASE WHEN Quarter IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Month' AS column_name, count(DISTINCT Month) AS distinct_count, count(DISTINCT Month) + max(CASE WHEN Month IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Month) + max(CASE WHEN Month IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DayofMonth' AS column_name, count(DISTINCT DayofMonth) AS distinct_count, count(DISTINCT DayofMonth) + max(CASE WHEN DayofMonth IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DayofMonth) + max(CASE WHEN DayofMonth IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DayOfWeek' AS column_name, count(DISTINCT DayOfWeek) AS distinct_count, count(DISTINCT DayOfWeek) + max(CASE WHEN DayOfWeek IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DayOfWeek) + max(CASE WHEN DayOfWeek IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'FlightDate' AS column_name, count(DISTINCT FlightDate) AS distinct_count, count(DISTINCT FlightDate) + max(CASE WHEN FlightDate IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT FlightDate) + max(CASE WHEN FlightDate IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Marketing_Airline_Network' AS column_name, count(DISTINCT Marketing_Airline_Network) AS distinct_count, count(DISTINCT Marketing_Airline_Network) + max(CASE WHEN Marketing_Airline_Network IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Marketing_Airline_Network) + max(CASE WHEN Marketing_Airline_Network IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Operating_Airline' AS column_name, count(DISTINCT Operating_Airline) AS distinct_count, count(DISTINCT Operating_Airline) + max(CASE WHEN Operating_Airline IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Operating_Airline) + max(CASE WHEN Operating_Airline IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Operated_or_Branded_Code_Share_Partners' AS column_name, count(DISTINCT Operated_or_Branded_Code_Share_Partners) AS distinct_count, count(DISTINCT Operated_or_Branded_Code_Share_Partners) + max(CASE WHEN Operated_or_Branded_Code_Share_Partners IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Operated_or_Branded_Code_Share_Partners) + max(CASE WHEN Operated_or_Branded_Code_Share_Partners IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS column_name, count(DISTINCT Flight_Number_Marketing_Airline) AS distinct_count, count(DISTINCT Flight_Number_Marketing_Airline) + max(CASE WHEN Flight_Number_Marketing_Airline IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Flight_Number_Marketing_Airline) + max(CASE WHEN Flight_Number_Marketing_Airline IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Origin' AS column_name, count(DISTINCT Origin) AS distinct_count, count(DISTINCT Origin) + max(CASE WHEN Origin IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Origin) + max(CASE WHEN Origin IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'OriginCityName' AS column_name, count(DISTINCT OriginCityName) AS distinct_count, count(DISTINCT OriginCityName) + max(CASE WHEN OriginCityName IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT OriginCityName) + max(CASE WHEN OriginCityName IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'OriginState' AS column_name, count(DISTINCT OriginState) AS distinct_count, count(DISTINCT OriginState) + max(CASE WHEN OriginState IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT OriginState) + max(CASE WHEN OriginState IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'OriginStateName' AS column_name, count(DISTINCT OriginStateName) AS distinct_count, count(DISTINCT OriginStateName) + max(CASE WHEN OriginStateName IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT OriginStateName) + max(CASE WHEN OriginStateName IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Dest' AS column_name, count(DISTINCT Dest) AS distinct_count, count(DISTINCT Dest) + max(CASE WHEN Dest IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Dest) + max(CASE WHEN Dest IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DestCityName' AS column_name, count(DISTINCT DestCityName) AS distinct_count, count(DISTINCT DestCityName) + max(CASE WHEN DestCityName IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DestCityName) + max(CASE WHEN DestCityName IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DestState' AS column_name, count(DISTINCT DestState) AS distinct_count, count(DISTINCT DestState) + max(CASE WHEN DestState IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DestState) + max(CASE WHEN DestState IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DestStateName' AS column_name, count(DISTINCT DestStateName) AS distinct_count, count(DISTINCT DestStateName) + max(CASE WHEN DestStateName IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DestStateName) + max(CASE WHEN DestStateName IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'CRSDepTime' AS column_name, count(DISTINCT CRSDepTime) AS distinct_count, count(DISTINCT CRSDepTime) + max(CASE WHEN CRSDepTime IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT CRSDepTime) + max(CASE WHEN CRSDepTime IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'CRSArrTime' AS column_name, count(DISTINCT CRSArrTime) AS distinct_count, count(DISTINCT CRSArrTime) + max(CASE WHEN CRSArrTime IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT CRSArrTime) + max(CASE WHEN CRSArrTime IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DepDelay' AS column_name, count(DISTINCT DepDelay) AS distinct_count, count(DISTINCT DepDelay) + max(CASE WHEN DepDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DepDelay) + max(CASE WHEN DepDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'ArrDelay' AS column_name, count(DISTINCT ArrDelay) AS distinct_count, count(DISTINCT ArrDelay) + max(CASE WHEN ArrDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT ArrDelay) + max(CASE WHEN ArrDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'DepDel15' AS column_name, count(DISTINCT DepDel15) AS distinct_count, count(DISTINCT DepDel15) + max(CASE WHEN DepDel15 IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT DepDel15) + max(CASE WHEN DepDel15 IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'ArrDel15' AS column_name, count(DISTINCT ArrDel15) AS distinct_count, count(DISTINCT ArrDel15) + max(CASE WHEN ArrDel15 IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT ArrDel15) + max(CASE WHEN ArrDel15 IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'CarrierDelay' AS column_name, count(DISTINCT CarrierDelay) AS distinct_count, count(DISTINCT CarrierDelay) + max(CASE WHEN CarrierDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT CarrierDelay) + max(CASE WHEN CarrierDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'WeatherDelay' AS column_name, count(DISTINCT WeatherDelay) AS distinct_count, count(DISTINCT WeatherDelay) + max(CASE WHEN WeatherDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT WeatherDelay) + max(CASE WHEN WeatherDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'NASDelay' AS column_name, count(DISTINCT NASDelay) AS distinct_count, count(DISTINCT NASDelay) + max(CASE WHEN NASDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT NASDelay) + max(CASE WHEN NASDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'SecurityDelay' AS column_name, count(DISTINCT SecurityDelay) AS distinct_count, count(DISTINCT SecurityDelay) + max(CASE WHEN SecurityDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT SecurityDelay) + max(CASE WHEN SecurityDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'LateAircraftDelay' AS column_name, count(DISTINCT LateAircraftDelay) AS distinct_count, count(DISTINCT LateAircraftDelay) + max(CASE WHEN LateAircraftDelay IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT LateAircraftDelay) + max(CASE WHEN LateAircraftDelay IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Cancelled' AS column_name, count(DISTINCT Cancelled) AS distinct_count, count(DISTINCT Cancelled) + max(CASE WHEN Cancelled IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Cancelled) + max(CASE WHEN Cancelled IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Diverted' AS column_name, count(DISTINCT Diverted) AS distinct_count, count(DISTINCT Diverted) + max(CASE WHEN Diverted IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Diverted) + max(CASE WHEN Diverted IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'Distance' AS column_name, count(DISTINCT Distance) AS distinct_count, count(DISTINCT Distance) + max(CASE WHEN Distance IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT Distance) + max(CASE WHEN Distance IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'AirTime' AS column_name, count(DISTINCT AirTime) AS distinct_count, count(DISTINCT AirTime) + max(CASE WHEN AirTime IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT AirTime) + max(CASE WHEN AirTime IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'TaxiOut' AS column_name, count(DISTINCT TaxiOut) AS distinct_count, count(DISTINCT TaxiOut) + max(CASE WHEN TaxiOut IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT TaxiOut) + max(CASE WHEN TaxiOut IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records UNION ALL SELECT 'TaxiIn' AS column_name, count(DISTINCT TaxiIn) AS distinct_count, count(DISTINCT TaxiIn) + max(CASE WHEN TaxiIn IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, count(*) - (count(DISTINCT TaxiIn) + max(CASE WHEN TaxiIn IS NULL THEN 1 ELSE 0 END)) AS surplus FROM flight_records
UNION ALL SELECT 'business_key', (SELECT count(*) FROM (SELECT DISTINCT FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime FROM flight_records WHERE FlightDate IS NOT NULL AND Marketing_Airline_Network IS NOT NULL AND Flight_Number_Marketing_Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL)),
  (SELECT count(*) FROM (SELECT DISTINCT FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime FROM flight_records)),
  (SELECT count(*) FROM flight_records) - (SELECT count(*) FROM (SELECT DISTINCT FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime FROM flight_records))
