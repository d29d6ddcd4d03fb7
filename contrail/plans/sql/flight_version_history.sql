WITH typed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(FlightDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?') THEN try_cast(substr(FlightDate, 1, 10) AS DATE) END AS FlightDate,
    trunc(try_cast(trim(Year) AS DECIMAL(38, 9)))::INT AS Year,
    trunc(try_cast(trim(Quarter) AS DECIMAL(38, 9)))::INT AS Quarter,
    trunc(try_cast(trim(Month) AS DECIMAL(38, 9)))::INT AS Month,
    trunc(try_cast(trim(DayofMonth) AS DECIMAL(38, 9)))::INT AS DayofMonth,
    trunc(try_cast(trim(DayOfWeek) AS DECIMAL(38, 9)))::INT AS DayOfWeek,
    trunc(try_cast(trim(Flight_Number_Marketing_Airline) AS DECIMAL(38, 9)))::INT AS Flight_Number_Marketing_Airline,
    trunc(try_cast(trim(CRSDepTime) AS DECIMAL(38, 9)))::INT AS CRSDepTime,
    trunc(try_cast(trim(CRSArrTime) AS DECIMAL(38, 9)))::INT AS CRSArrTime,
    trunc(try_cast(trim(DepDelay) AS DECIMAL(38, 9)))::INT AS DepDelay,
    trunc(try_cast(trim(ArrDelay) AS DECIMAL(38, 9)))::INT AS ArrDelay,
    trunc(try_cast(trim(DepDel15) AS DECIMAL(38, 9)))::INT AS DepDel15,
    trunc(try_cast(trim(ArrDel15) AS DECIMAL(38, 9)))::INT AS ArrDel15,
    trunc(try_cast(trim(CarrierDelay) AS DECIMAL(38, 9)))::INT AS CarrierDelay,
    trunc(try_cast(trim(WeatherDelay) AS DECIMAL(38, 9)))::INT AS WeatherDelay,
    trunc(try_cast(trim(NASDelay) AS DECIMAL(38, 9)))::INT AS NASDelay,
    trunc(try_cast(trim(SecurityDelay) AS DECIMAL(38, 9)))::INT AS SecurityDelay,
    trunc(try_cast(trim(LateAircraftDelay) AS DECIMAL(38, 9)))::INT AS LateAircraftDelay,
    trunc(try_cast(trim(Cancelled) AS DECIMAL(38, 9)))::INT AS Cancelled,
    trunc(try_cast(trim(Diverted) AS DECIMAL(38, 9)))::INT AS Diverted,
    trunc(try_cast(trim(Distance) AS DECIMAL(38, 9)))::INT AS Distance,
    trunc(try_cast(trim(AirTime) AS DECIMAL(38, 9)))::INT AS AirTime,
    trunc(try_cast(trim(TaxiOut) AS DECIMAL(38, 9)))::INT AS TaxiOut,
    trunc(try_cast(trim(TaxiIn) AS DECIMAL(38, 9)))::INT AS TaxiIn)
  FROM flight_feed),
counting AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime, _ingested_at
    ORDER BY _source_file DESC NULLS LAST, Year DESC NULLS LAST, Quarter DESC NULLS LAST, Month DESC NULLS LAST, DayofMonth DESC NULLS LAST, DayOfWeek DESC NULLS LAST, Operating_Airline DESC NULLS LAST, Operated_or_Branded_Code_Share_Partners DESC NULLS LAST, OriginCityName DESC NULLS LAST, OriginState DESC NULLS LAST, OriginStateName DESC NULLS LAST, DestCityName DESC NULLS LAST, DestState DESC NULLS LAST, DestStateName DESC NULLS LAST, CRSArrTime DESC NULLS LAST, DepDelay DESC NULLS LAST, ArrDelay DESC NULLS LAST, DepDel15 DESC NULLS LAST, ArrDel15 DESC NULLS LAST, CarrierDelay DESC NULLS LAST, WeatherDelay DESC NULLS LAST, NASDelay DESC NULLS LAST, SecurityDelay DESC NULLS LAST, LateAircraftDelay DESC NULLS LAST, Cancelled DESC NULLS LAST, Diverted DESC NULLS LAST, Distance DESC NULLS LAST, AirTime DESC NULLS LAST, TaxiOut DESC NULLS LAST, TaxiIn DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row(Year, Quarter, Month, DayofMonth, DayOfWeek, Operating_Airline, Operated_or_Branded_Code_Share_Partners, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, CRSArrTime, DepDelay, ArrDelay, DepDel15, ArrDel15, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, Diverted, Distance, AirTime, TaxiOut, TaxiIn)::VARCHAR AS content FROM counting),
versions AS (
  SELECT * FROM compared QUALIFY lag(content) OVER (PARTITION BY FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime ORDER BY _ingested_at) IS DISTINCT FROM content)
SELECT Year, Quarter, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network, Operating_Airline, Operated_or_Branded_Code_Share_Partners, Flight_Number_Marketing_Airline, Origin, OriginCityName, OriginState, OriginStateName, Dest, DestCityName, DestState, DestStateName, CRSDepTime, CRSArrTime, DepDelay, ArrDelay, DepDel15, ArrDel15, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, Diverted, Distance, AirTime, TaxiOut, TaxiIn,
  (row_number() OVER w)::INT AS version, _ingested_at::TIMESTAMP AS valid_from, lead(_ingested_at::TIMESTAMP) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime ORDER BY _ingested_at)
