SELECT * REPLACE (coalesce(CarrierDelay, 0) AS CarrierDelay, coalesce(WeatherDelay, 0) AS WeatherDelay, coalesce(NASDelay, 0) AS NASDelay, coalesce(SecurityDelay, 0) AS SecurityDelay, coalesce(LateAircraftDelay, 0) AS LateAircraftDelay) FROM flight_records
