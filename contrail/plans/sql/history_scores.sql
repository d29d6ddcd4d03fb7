WITH h AS (SELECT * FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
e AS (SELECT 'airline' AS entity_type, Marketing_Airline_Network AS entity, * FROM h WHERE Marketing_Airline_Network IS NOT NULL
      UNION ALL SELECT 'route', concat_ws('-', Origin, Dest), * FROM h UNION ALL SELECT 'origin', Origin, * FROM h UNION ALL SELECT 'dest', Dest, * FROM h),
g AS (SELECT entity_type, entity, count(*) AS n, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)) AS a_on, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)) AS a_d,
        count_if(coalesce((Cancelled = 0 AND DepDelay IS NOT NULL) AND DepDelay <= 15, false)) AS d_on, count_if(coalesce((Cancelled = 0 AND DepDelay IS NOT NULL), false)) AS d_d, count_if(coalesce(Cancelled = 1, false)) AS c, count_if(coalesce(Diverted = 1, false)) AS v
      FROM e GROUP BY 1, 2)
SELECT entity_type, entity, n AS flights,
  CASE WHEN entity_type = 'origin' THEN (CASE WHEN (d_d)::HUGEINT > 0 THEN (CASE WHEN ((d_d)::HUGEINT*(n)::HUGEINT) = 0 THEN NULL ELSE sign(70*(d_on)::HUGEINT*(n)::HUGEINT + 20*(d_d)::HUGEINT*((n)::HUGEINT-(c)::HUGEINT) + 10*(d_d)::HUGEINT*((n)::HUGEINT-(v)::HUGEINT)) * ((abs((70*(d_on)::HUGEINT*(n)::HUGEINT + 20*(d_d)::HUGEINT*((n)::HUGEINT-(c)::HUGEINT) + 10*(d_d)::HUGEINT*((n)::HUGEINT-(v)::HUGEINT))::HUGEINT) * 200 + ((d_d)::HUGEINT*(n)::HUGEINT)) // (2 * ((d_d)::HUGEINT*(n)::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((n)::HUGEINT) = 0 THEN NULL ELSE sign(20*((n)::HUGEINT-(c)::HUGEINT) + 10*((n)::HUGEINT-(v)::HUGEINT)) * ((abs((20*((n)::HUGEINT-(c)::HUGEINT) + 10*((n)::HUGEINT-(v)::HUGEINT))::HUGEINT) * 200 + ((n)::HUGEINT)) // (2 * ((n)::HUGEINT)::HUGEINT)) / 100.0 END) END)
       WHEN entity_type = 'dest' THEN coalesce((CASE WHEN (a_d) = 0 THEN NULL ELSE sign(100*a_on) * ((abs((100*a_on)::HUGEINT) * 200 + (a_d)) // (2 * (a_d)::HUGEINT)) / 100.0 END), 0.0)
       ELSE (CASE WHEN (a_d)::HUGEINT > 0 THEN (CASE WHEN ((a_d)::HUGEINT*(n)::HUGEINT) = 0 THEN NULL ELSE sign(70*(a_on)::HUGEINT*(n)::HUGEINT + 20*(a_d)::HUGEINT*((n)::HUGEINT-(c)::HUGEINT) + 10*(a_d)::HUGEINT*((n)::HUGEINT-(v)::HUGEINT)) * ((abs((70*(a_on)::HUGEINT*(n)::HUGEINT + 20*(a_d)::HUGEINT*((n)::HUGEINT-(c)::HUGEINT) + 10*(a_d)::HUGEINT*((n)::HUGEINT-(v)::HUGEINT))::HUGEINT) * 200 + ((a_d)::HUGEINT*(n)::HUGEINT)) // (2 * ((a_d)::HUGEINT*(n)::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((n)::HUGEINT) = 0 THEN NULL ELSE sign(20*((n)::HUGEINT-(c)::HUGEINT) + 10*((n)::HUGEINT-(v)::HUGEINT)) * ((abs((20*((n)::HUGEINT-(c)::HUGEINT) + 10*((n)::HUGEINT-(v)::HUGEINT))::HUGEINT) * 200 + ((n)::HUGEINT)) // (2 * ((n)::HUGEINT)::HUGEINT)) / 100.0 END) END) END AS score FROM g
