SELECT Year, count(*) AS attributed_flights FROM flight_records
  WHERE CarrierDelay IS NOT NULL AND WeatherDelay IS NOT NULL AND NASDelay IS NOT NULL AND SecurityDelay IS NOT NULL AND LateAircraftDelay IS NOT NULL GROUP BY 1
