WITH p AS (SELECT 'state' AS level, OriginState AS origin, DestState AS destination FROM flight_records
           UNION ALL SELECT 'city', OriginCityName, DestCityName FROM flight_records),
g AS (SELECT level, origin, destination, count(*) AS flights FROM p
      WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY flights DESC, origin, destination) AS pair_rank FROM g)
SELECT level, pair_rank::INT AS pair_rank, origin, destination, flights FROM r WHERE pair_rank <= 10
