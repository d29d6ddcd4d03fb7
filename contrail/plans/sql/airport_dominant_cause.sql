WITH g AS (SELECT Origin, count(*) AS delayed_flights, (CASE WHEN (count(CarrierDelay)) = 0 THEN NULL ELSE sign(sum(CarrierDelay)) * ((abs((sum(CarrierDelay))::HUGEINT) * 200 + (count(CarrierDelay))) // (2 * (count(CarrierDelay))::HUGEINT)) / 100.0 END) AS avg_carrier, (CASE WHEN (count(WeatherDelay)) = 0 THEN NULL ELSE sign(sum(WeatherDelay)) * ((abs((sum(WeatherDelay))::HUGEINT) * 200 + (count(WeatherDelay))) // (2 * (count(WeatherDelay))::HUGEINT)) / 100.0 END) AS avg_weather,
        (CASE WHEN (count(NASDelay)) = 0 THEN NULL ELSE sign(sum(NASDelay)) * ((abs((sum(NASDelay))::HUGEINT) * 200 + (count(NASDelay))) // (2 * (count(NASDelay))::HUGEINT)) / 100.0 END) AS avg_nas, (CASE WHEN (count(SecurityDelay)) = 0 THEN NULL ELSE sign(sum(SecurityDelay)) * ((abs((sum(SecurityDelay))::HUGEINT) * 200 + (count(SecurityDelay))) // (2 * (count(SecurityDelay))::HUGEINT)) / 100.0 END) AS avg_security, (CASE WHEN (count(LateAircraftDelay)) = 0 THEN NULL ELSE sign(sum(LateAircraftDelay)) * ((abs((sum(LateAircraftDelay))::HUGEINT) * 200 + (count(LateAircraftDelay))) // (2 * (count(LateAircraftDelay))::HUGEINT)) / 100.0 END) AS avg_late_aircraft
      FROM flight_records WHERE ArrDel15 = 1 GROUP BY 1),
u AS (SELECT Origin, v, name FROM g, (VALUES (1)) t(x), LATERAL (SELECT unnest([avg_carrier, avg_weather, avg_nas, avg_security, avg_late_aircraft]) AS v,
        unnest(['CarrierDelay', 'WeatherDelay', 'NASDelay', 'SecurityDelay', 'LateAircraftDelay']) AS name)),
b AS (SELECT Origin, arg_max(name, (v, name)) FILTER (WHERE v IS NOT NULL) AS dominant_cause FROM u GROUP BY 1)
SELECT g.*, b.dominant_cause FROM g LEFT JOIN b USING (Origin) WHERE delayed_flights >= 1000
