WITH places AS (
  SELECT Origin AS airport, OriginCityName AS CityName, OriginState AS State, OriginStateName AS StateName FROM flight_records
  UNION ALL SELECT Dest, DestCityName, DestState, DestStateName FROM flight_records),
CityNames AS (
  SELECT airport, CityName FROM places WHERE trim(CityName) <> '' GROUP BY airport, CityName
  QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, CityName) = 1),
States AS (
  SELECT airport, State FROM places WHERE trim(State) <> '' GROUP BY airport, State
  QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, State) = 1),
StateNames AS (
  SELECT airport, StateName FROM places WHERE trim(StateName) <> '' GROUP BY airport, StateName
  QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, StateName) = 1),
distances AS (
  SELECT Origin, Dest, Distance FROM flight_records WHERE Distance IS NOT NULL GROUP BY Origin, Dest, Distance
  QUALIFY row_number() OVER (PARTITION BY Origin, Dest ORDER BY count(*) DESC, Distance) = 1),
filled AS (
  SELECT f.Year, f.Quarter, f.Month, f.DayofMonth, f.DayOfWeek, 
  CASE WHEN f.FlightDate IS NULL THEN coalesce(try_cast(printf('%04d-%02d-%02d', f.Year, f.Month, f.DayofMonth) AS DATE), f.FlightDate) ELSE f.FlightDate END AS FlightDate, f.Marketing_Airline_Network, f.Operating_Airline, f.Operated_or_Branded_Code_Share_Partners, f.Flight_Number_Marketing_Airline, f.Origin, 
  CASE WHEN coalesce(trim(f.OriginCityName), '') = '' THEN coalesce(o_CityName.CityName, f.OriginCityName) ELSE f.OriginCityName END AS OriginCityName, 
  CASE WHEN coalesce(trim(f.OriginState), '') = '' THEN coalesce(o_State.State, f.OriginState) ELSE f.OriginState END AS OriginState, 
  CASE WHEN coalesce(trim(f.OriginStateName), '') = '' THEN coalesce(o_StateName.StateName, f.OriginStateName) ELSE f.OriginStateName END AS OriginStateName, f.Dest, 
  CASE WHEN coalesce(trim(f.DestCityName), '') = '' THEN coalesce(d_CityName.CityName, f.DestCityName) ELSE f.DestCityName END AS DestCityName, 
  CASE WHEN coalesce(trim(f.DestState), '') = '' THEN coalesce(d_State.State, f.DestState) ELSE f.DestState END AS DestState, 
  CASE WHEN coalesce(trim(f.DestStateName), '') = '' THEN coalesce(d_StateName.StateName, f.DestStateName) ELSE f.DestStateName END AS DestStateName, f.CRSDepTime, f.CRSArrTime, f.DepDelay, f.ArrDelay, 
  CASE WHEN f.DepDel15 IS NULL THEN coalesce((f.DepDelay >= 15)::INT, f.DepDel15) ELSE f.DepDel15 END AS DepDel15, 
  CASE WHEN f.ArrDel15 IS NULL THEN coalesce((f.ArrDelay >= 15)::INT, f.ArrDel15) ELSE f.ArrDel15 END AS ArrDel15, f.CarrierDelay, f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay, f.Cancelled, f.Diverted, 
  CASE WHEN f.Distance IS NULL THEN coalesce(d.Distance, f.Distance) ELSE f.Distance END AS Distance, f.AirTime, f.TaxiOut, f.TaxiIn,
  [CASE WHEN f.FlightDate IS NULL AND try_cast(printf('%04d-%02d-%02d', f.Year, f.Month, f.DayofMonth) AS DATE) IS NOT NULL THEN 'FlightDate' END,
    CASE WHEN coalesce(trim(f.OriginCityName), '') = '' AND o_CityName.CityName IS NOT NULL THEN 'OriginCityName' END,
    CASE WHEN coalesce(trim(f.OriginState), '') = '' AND o_State.State IS NOT NULL THEN 'OriginState' END,
    CASE WHEN coalesce(trim(f.OriginStateName), '') = '' AND o_StateName.StateName IS NOT NULL THEN 'OriginStateName' END,
    CASE WHEN coalesce(trim(f.DestCityName), '') = '' AND d_CityName.CityName IS NOT NULL THEN 'DestCityName' END,
    CASE WHEN coalesce(trim(f.DestState), '') = '' AND d_State.State IS NOT NULL THEN 'DestState' END,
    CASE WHEN coalesce(trim(f.DestStateName), '') = '' AND d_StateName.StateName IS NOT NULL THEN 'DestStateName' END,
    CASE WHEN f.DepDel15 IS NULL AND (f.DepDelay >= 15)::INT IS NOT NULL THEN 'DepDel15' END,
    CASE WHEN f.ArrDel15 IS NULL AND (f.ArrDelay >= 15)::INT IS NOT NULL THEN 'ArrDel15' END,
    CASE WHEN f.Distance IS NULL AND d.Distance IS NOT NULL THEN 'Distance' END] AS names
  FROM flight_records f LEFT JOIN distances d ON d.Origin = f.Origin AND d.Dest = f.Dest
  LEFT JOIN CityNames o_CityName ON o_CityName.airport = f.Origin
  LEFT JOIN States o_State ON o_State.airport = f.Origin
  LEFT JOIN StateNames o_StateName ON o_StateName.airport = f.Origin
  LEFT JOIN CityNames d_CityName ON d_CityName.airport = f.Dest
  LEFT JOIN States d_State ON d_State.airport = f.Dest
  LEFT JOIN StateNames d_StateName ON d_StateName.airport = f.Dest)
SELECT * EXCLUDE names, list_filter(names, lambda name: name IS NOT NULL) AS repaired FROM filled
