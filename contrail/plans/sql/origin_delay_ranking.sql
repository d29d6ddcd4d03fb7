WITH g AS (SELECT Origin, count(*) AS flights, (CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) AS avg_dep_delay FROM flight_records GROUP BY 1)
SELECT Origin, flights, avg_dep_delay, row_number() OVER (ORDER BY avg_dep_delay DESC NULLS LAST, Origin)::INT AS delay_rank FROM g
