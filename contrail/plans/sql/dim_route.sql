SELECT sha256(concat_ws('-', Origin, Dest)) AS RouteKey, concat_ws('-', Origin, Dest) AS Route, Origin, Dest, concat_ws('-', OriginState, DestState) AS StatePair,
  count(*)::BIGINT AS FlightCount, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS AverageDelay,
  (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false))) = 0 THEN NULL ELSE sign(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false))) * ((abs((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT) * 20000 + (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))) // (2 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT)) / 10000.0 END) AS OnTimeRate,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(coalesce(Cancelled = 1, false))) * ((abs((count_if(coalesce(Cancelled = 1, false)))::HUGEINT) * 20000 + (count(*))) // (2 * (count(*))::HUGEINT)) / 10000.0 END) AS CancellationRate, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(coalesce(Diverted = 1, false))) * ((abs((count_if(coalesce(Diverted = 1, false)))::HUGEINT) * 20000 + (count(*))) // (2 * (count(*))::HUGEINT)) / 10000.0 END) AS DiversionRate,
  (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT > 0 THEN (CASE WHEN ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT) = 0 THEN NULL ELSE sign(70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)) // (2 * ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((count(*))::HUGEINT) = 0 THEN NULL ELSE sign(20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)::HUGEINT)) / 100.0 END) END) AS ReliabilityScore
FROM flight_records GROUP BY 2, 3, 4, 5
