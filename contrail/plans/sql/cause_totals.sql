SELECT 'CarrierDelay' AS cause, coalesce(sum(CarrierDelay), 0)::BIGINT AS total_minutes, (CASE WHEN (count(CarrierDelay)) = 0 THEN NULL ELSE sign(sum(CarrierDelay)) * ((abs((sum(CarrierDelay))::HUGEINT) * 200 + (count(CarrierDelay))) // (2 * (count(CarrierDelay))::HUGEINT)) / 100.0 END) AS avg_minutes, count(CarrierDelay) AS attributed_rows FROM flight_records
UNION ALL SELECT 'WeatherDelay' AS cause, coalesce(sum(WeatherDelay), 0)::BIGINT AS total_minutes, (CASE WHEN (count(WeatherDelay)) = 0 THEN NULL ELSE sign(sum(WeatherDelay)) * ((abs((sum(WeatherDelay))::HUGEINT) * 200 + (count(WeatherDelay))) // (2 * (count(WeatherDelay))::HUGEINT)) / 100.0 END) AS avg_minutes, count(WeatherDelay) AS attributed_rows FROM flight_records
UNION ALL SELECT 'NASDelay' AS cause, coalesce(sum(NASDelay), 0)::BIGINT AS total_minutes, (CASE WHEN (count(NASDelay)) = 0 THEN NULL ELSE sign(sum(NASDelay)) * ((abs((sum(NASDelay))::HUGEINT) * 200 + (count(NASDelay))) // (2 * (count(NASDelay))::HUGEINT)) / 100.0 END) AS avg_minutes, count(NASDelay) AS attributed_rows FROM flight_records
UNION ALL SELECT 'SecurityDelay' AS cause, coalesce(sum(SecurityDelay), 0)::BIGINT AS total_minutes, (CASE WHEN (count(SecurityDelay)) = 0 THEN NULL ELSE sign(sum(SecurityDelay)) * ((abs((sum(SecurityDelay))::HUGEINT) * 200 + (count(SecurityDelay))) // (2 * (count(SecurityDelay))::HUGEINT)) / 100.0 END) AS avg_minutes, count(SecurityDelay) AS attributed_rows FROM flight_records
UNION ALL SELECT 'LateAircraftDelay' AS cause, coalesce(sum(LateAircraftDelay), 0)::BIGINT AS total_minutes, (CASE WHEN (count(LateAircraftDelay)) = 0 THEN NULL ELSE sign(sum(LateAircraftDelay)) * ((abs((sum(LateAircraftDelay))::HUGEINT) * 200 + (count(LateAircraftDelay))) // (2 * (count(LateAircraftDelay))::HUGEINT)) / 100.0 END) AS avg_minutes, count(LateAircraftDelay) AS attributed_rows FROM flight_records
