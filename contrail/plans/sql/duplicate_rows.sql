WITH g AS (SELECT count(*) AS c FROM flight_records GROUP BY Year, Quarter, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network, Operating_Airline, Operated_or_Branded_Code_Share_Partners, Flight_Number_Marketing_Airline, Origin, OriginCityName, OriginState, OriginStateName, Dest, DestCityName, DestState, DestStateName, CRSDepTime, CRSArrTime, DepDelay, ArrDelay, DepDel15, ArrDel15, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, Diverted, Distance, AirTime, TaxiOut, TaxiIn)
SELECT sum(c)::BIGINT AS total_rows, count_if(c > 1) AS duplicate_groups, (sum(c) - count(*))::BIGINT AS surplus_rows,
  coalesce((CASE WHEN (sum(c)) = 0 THEN NULL ELSE sign(100 * (sum(c) - count(*))) * ((abs((100 * (sum(c) - count(*)))::HUGEINT) * 200 + (sum(c))) // (2 * (sum(c))::HUGEINT)) / 100.0 END), 0.0) AS surplus_pct FROM g
