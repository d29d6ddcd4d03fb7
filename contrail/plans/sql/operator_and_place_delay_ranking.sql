WITH cells AS (
  SELECT 'operating_airline' AS grouping, Operating_Airline AS name, NULL AS state_name, ArrDelay AS delay FROM flight_records
  UNION ALL SELECT 'origin_state', OriginState, NULL, DepDelay FROM flight_records
  UNION ALL SELECT 'origin_city', OriginCityName, OriginStateName, ArrDelay FROM flight_records),
means AS (
  SELECT grouping, name, state_name, count(*) AS flights, sum(delay)::HUGEINT AS s, count(delay)::HUGEINT AS k FROM cells GROUP BY ALL),
rounded AS (
  SELECT grouping, name, state_name, flights, CASE WHEN k > 0 THEN sign(s) * ((abs(s) * 200 + k) // (2 * k)) / 100.0 END AS avg_delay FROM means)
SELECT *, row_number() OVER (PARTITION BY grouping ORDER BY avg_delay DESC NULLS LAST, name COLLATE "C" NULLS LAST, state_name COLLATE "C" NULLS LAST)::INT AS delay_rank
FROM rounded
