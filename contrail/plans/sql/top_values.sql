WITH v AS (SELECT 'Marketing_Airline_Network' AS column_name, Marketing_Airline_Network::VARCHAR AS value FROM flight_records UNION ALL SELECT 'Operating_Airline' AS column_name, Operating_Airline::VARCHAR AS value FROM flight_records UNION ALL SELECT 'Origin' AS column_name, Origin::VARCHAR AS value FROM flight_records UNION ALL SELECT 'Dest' AS column_name, Dest::VARCHAR AS value FROM flight_records UNION ALL SELECT 'OriginState' AS column_name, OriginState::VARCHAR AS value FROM flight_records UNION ALL SELECT 'DestState' AS column_name, DestState::VARCHAR AS value FROM flight_records),
g AS (SELECT column_name, value, count(*) AS value_count FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC NULLS FIRST) AS value_rank,
        sum(value_count) OVER (PARTITION BY column_name) AS tot FROM g)
SELECT column_name, value_rank::INT AS value_rank, value, value_count, (CASE WHEN (tot) = 0 THEN NULL ELSE sign(100 * (value_count)) * ((abs((100 * (value_count))::HUGEINT) * 200 + (tot)) // (2 * (tot)::HUGEINT)) / 100.0 END) AS pct FROM r WHERE value_rank <= 10
