SELECT Distance, AirTime, TaxiOut, TaxiIn,
  CASE WHEN AirTime IS NOT NULL AND TaxiOut IS NOT NULL AND TaxiIn IS NOT NULL THEN 1 ELSE 0 END AS FlightTimeCompleteFlag,
  (CASE WHEN AirTime IS NOT NULL AND TaxiOut IS NOT NULL AND TaxiIn IS NOT NULL THEN AirTime + TaxiOut + TaxiIn END)::INT AS TotalFlightTimeMinutes,
  CASE WHEN (CASE WHEN AirTime IS NOT NULL AND TaxiOut IS NOT NULL AND TaxiIn IS NOT NULL THEN AirTime + TaxiOut + TaxiIn END) IS NULL THEN 'Not Available' WHEN (CASE WHEN AirTime IS NOT NULL AND TaxiOut IS NOT NULL AND TaxiIn IS NOT NULL THEN AirTime + TaxiOut + TaxiIn END) < 120 THEN 'Short' WHEN (CASE WHEN AirTime IS NOT NULL AND TaxiOut IS NOT NULL AND TaxiIn IS NOT NULL THEN AirTime + TaxiOut + TaxiIn END) < 240 THEN 'Medium' ELSE 'Long' END AS FlightDurationCategory,
  CASE WHEN Distance IS NOT NULL AND AirTime > 0 THEN (CASE WHEN (AirTime) = 0 THEN NULL ELSE sign(Distance * 60) * ((abs((Distance * 60)::HUGEINT) * 200 + (AirTime)) // (2 * (AirTime)::HUGEINT)) / 100.0 END) END AS AverageFlightSpeedMph,
  CASE WHEN Distance IS NULL THEN 'Not Available' WHEN Distance < 500 THEN 'Short Haul' WHEN Distance < 1500 THEN 'Medium Haul' ELSE 'Long Haul' END AS DistanceCategory
FROM flight_records
