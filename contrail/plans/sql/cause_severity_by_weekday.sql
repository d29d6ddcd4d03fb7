SELECT DayOfWeek, count(*) AS flights, (CASE WHEN (count(CarrierDelay) FILTER (WHERE CarrierDelay > 0)) = 0 THEN NULL ELSE sign(sum(CarrierDelay) FILTER (WHERE CarrierDelay > 0)) * ((abs((sum(CarrierDelay) FILTER (WHERE CarrierDelay > 0))::HUGEINT) * 200 + (count(CarrierDelay) FILTER (WHERE CarrierDelay > 0))) // (2 * (count(CarrierDelay) FILTER (WHERE CarrierDelay > 0))::HUGEINT)) / 100.0 END) AS avg_carrier, (CASE WHEN (count(WeatherDelay) FILTER (WHERE WeatherDelay > 0)) = 0 THEN NULL ELSE sign(sum(WeatherDelay) FILTER (WHERE WeatherDelay > 0)) * ((abs((sum(WeatherDelay) FILTER (WHERE WeatherDelay > 0))::HUGEINT) * 200 + (count(WeatherDelay) FILTER (WHERE WeatherDelay > 0))) // (2 * (count(WeatherDelay) FILTER (WHERE WeatherDelay > 0))::HUGEINT)) / 100.0 END) AS avg_weather, (CASE WHEN (count(NASDelay) FILTER (WHERE NASDelay > 0)) = 0 THEN NULL ELSE sign(sum(NASDelay) FILTER (WHERE NASDelay > 0)) * ((abs((sum(NASDelay) FILTER (WHERE NASDelay > 0))::HUGEINT) * 200 + (count(NASDelay) FILTER (WHERE NASDelay > 0))) // (2 * (count(NASDelay) FILTER (WHERE NASDelay > 0))::HUGEINT)) / 100.0 END) AS avg_nas, (CASE WHEN (count(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0)) = 0 THEN NULL ELSE sign(sum(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0)) * ((abs((sum(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0))::HUGEINT) * 200 + (count(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0))) // (2 * (count(LateAircraftDelay) FILTER (WHERE LateAircraftDelay > 0))::HUGEINT)) / 100.0 END) AS avg_late_aircraft FROM flight_records GROUP BY 1
