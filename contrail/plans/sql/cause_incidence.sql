WITH r AS (SELECT 'all' AS scope, NULL::VARCHAR AS scope_value, * FROM flight_records
  UNION ALL SELECT 'season', (CASE WHEN Month IN (12,1,2) THEN 'Winter' WHEN Month IN (3,4,5) THEN 'Spring' WHEN Month IN (6,7,8) THEN 'Summer' WHEN Month IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END), * FROM flight_records
  UNION ALL SELECT 'month', Month::VARCHAR, * FROM flight_records
  UNION ALL SELECT 'day_type', CASE WHEN DayOfWeek IN (6, 7) THEN 'weekend' ELSE 'weekday' END, * FROM flight_records)
SELECT scope, scope_value, count(*) AS flights, count_if(CarrierDelay > 0) AS carrier_flights, count_if(WeatherDelay > 0) AS weather_flights, count_if(NASDelay > 0) AS nas_flights, count_if(SecurityDelay > 0) AS security_flights, count_if(LateAircraftDelay > 0) AS late_aircraft_flights FROM r GROUP BY 1, 2
