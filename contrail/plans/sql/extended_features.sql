SELECT FlightDate, weekofyear(FlightDate)::INT AS WeekOfYear, monthname(FlightDate) AS MonthName, dayname(FlightDate) AS DayName,
  AirTime / 60.0 AS AirTimeHours,
  CASE WHEN AirTime IS NULL THEN NULL WHEN AirTime < 90 THEN 'Short' WHEN AirTime < 180 THEN 'Medium' ELSE 'Long' END AS AirTimeCategory,
  Distance * 1.60934::DOUBLE AS DistanceKM, (TaxiOut + TaxiIn)::INT AS GroundTime,
  CASE WHEN AirTime > 180 THEN 1 ELSE 0 END AS LongFlightFlag, CASE WHEN Distance > 1500 THEN 1 ELSE 0 END AS LongHaulFlag,
  CASE WHEN TaxiOut + TaxiIn > 30 THEN 1 ELSE 0 END AS TaxiDelay FROM flight_records
