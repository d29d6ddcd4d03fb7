WITH d AS (
WITH m AS (SELECT Marketing_Airline_Network AS code, count(*) AS n, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)) AS on_n, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)) AS on_d,
      count_if(coalesce(Cancelled = 1, false)) AS c_n, count_if(coalesce(Diverted = 1, false)) AS v_n
           FROM flight_records WHERE Marketing_Airline_Network IS NOT NULL GROUP BY 1),
codes AS (SELECT Marketing_Airline_Network AS code FROM flight_records WHERE Marketing_Airline_Network IS NOT NULL
          UNION SELECT Operating_Airline FROM flight_records WHERE Operating_Airline IS NOT NULL)
SELECT sha256(codes.code) AS AirlineKey, codes.code AS AirlineCode, coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[codes.code], 'Unknown Airline') AS AirlineName,
  codes.code || ' - ' || coalesce(MAP {'AA': 'American Airlines', 'AS': 'Alaska Airlines', 'B6': 'JetBlue Airways', 'DL': 'Delta Air Lines', 'F9': 'Frontier Airlines', 'G4': 'Allegiant Air', 'HA': 'Hawaiian Airlines', 'NK': 'Spirit Airlines', 'UA': 'United Airlines', 'WN': 'Southwest Airlines', '9E': 'Endeavor Air', 'C5': 'CommutAir', 'G7': 'GoJet Airlines', 'MQ': 'Envoy Air', 'OH': 'PSA Airlines', 'OO': 'SkyWest Airlines', 'PT': 'Piedmont Airlines', 'QX': 'Horizon Air', 'YV': 'Mesa Airlines', 'YX': 'Republic Airways', 'ZW': 'Air Wisconsin'}[codes.code], 'Unknown Airline') AS AirlineLabel, coalesce(n, 0)::BIGINT AS FlightCount,
  (CASE WHEN (on_d) = 0 THEN NULL ELSE sign(on_n) * ((abs((on_n)::HUGEINT) * 20000 + (on_d)) // (2 * (on_d)::HUGEINT)) / 10000.0 END) AS OnTimeRate, (CASE WHEN (n) = 0 THEN NULL ELSE sign(c_n) * ((abs((c_n)::HUGEINT) * 20000 + (n)) // (2 * (n)::HUGEINT)) / 10000.0 END) AS CancellationRate, (CASE WHEN (n) = 0 THEN NULL ELSE sign(v_n) * ((abs((v_n)::HUGEINT) * 20000 + (n)) // (2 * (n)::HUGEINT)) / 10000.0 END) AS DiversionRate,
  (CASE WHEN (on_d)::HUGEINT > 0 THEN (CASE WHEN ((on_d)::HUGEINT*(n)::HUGEINT) = 0 THEN NULL ELSE sign(70*(on_n)::HUGEINT*(n)::HUGEINT + 20*(on_d)::HUGEINT*((n)::HUGEINT-(c_n)::HUGEINT) + 10*(on_d)::HUGEINT*((n)::HUGEINT-(v_n)::HUGEINT)) * ((abs((70*(on_n)::HUGEINT*(n)::HUGEINT + 20*(on_d)::HUGEINT*((n)::HUGEINT-(c_n)::HUGEINT) + 10*(on_d)::HUGEINT*((n)::HUGEINT-(v_n)::HUGEINT))::HUGEINT) * 200 + ((on_d)::HUGEINT*(n)::HUGEINT)) // (2 * ((on_d)::HUGEINT*(n)::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((n)::HUGEINT) = 0 THEN NULL ELSE sign(20*((n)::HUGEINT-(c_n)::HUGEINT) + 10*((n)::HUGEINT-(v_n)::HUGEINT)) * ((abs((20*((n)::HUGEINT-(c_n)::HUGEINT) + 10*((n)::HUGEINT-(v_n)::HUGEINT))::HUGEINT) * 200 + ((n)::HUGEINT)) // (2 * ((n)::HUGEINT)::HUGEINT)) / 100.0 END) END) AS ReliabilityScore
FROM codes LEFT JOIN m ON codes.code = m.code), r AS (
SELECT sha256(concat_ws('-', Origin, Dest)) AS RouteKey, concat_ws('-', Origin, Dest) AS Route, Origin, Dest, concat_ws('-', OriginState, DestState) AS StatePair,
  count(*)::BIGINT AS FlightCount, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS AverageDelay,
  (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false))) = 0 THEN NULL ELSE sign(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false))) * ((abs((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT) * 20000 + (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))) // (2 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT)) / 10000.0 END) AS OnTimeRate,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(coalesce(Cancelled = 1, false))) * ((abs((count_if(coalesce(Cancelled = 1, false)))::HUGEINT) * 20000 + (count(*))) // (2 * (count(*))::HUGEINT)) / 10000.0 END) AS CancellationRate, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(coalesce(Diverted = 1, false))) * ((abs((count_if(coalesce(Diverted = 1, false)))::HUGEINT) * 20000 + (count(*))) // (2 * (count(*))::HUGEINT)) / 10000.0 END) AS DiversionRate,
  (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT > 0 THEN (CASE WHEN ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT) = 0 THEN NULL ELSE sign(70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)) // (2 * ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((count(*))::HUGEINT) = 0 THEN NULL ELSE sign(20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)::HUGEINT)) / 100.0 END) END) AS ReliabilityScore
FROM flight_records GROUP BY 2, 3, 4, 5),
g AS (SELECT Year, Marketing_Airline_Network AS code, concat_ws('-', Origin, Dest) AS Route, concat_ws('-', OriginState, DestState) AS StatePair,
        count(DISTINCT Month) AS m FROM flight_records GROUP BY 1, 2, 3, 4),
j AS (SELECT g.Year, d.AirlineCode, d.AirlineName, d.AirlineLabel, g.Route, r.Origin AS RouteOrigin,
        r.Dest AS RouteDestination, g.StatePair, (g.m * r.FlightCount)::BIGINT AS TotalFlights, r.AverageDelay AS AvgDelay,
        (CASE WHEN (10000) = 0 THEN NULL ELSE sign(round(r.OnTimeRate * 10000)::BIGINT) * ((abs((round(r.OnTimeRate * 10000)::BIGINT)::HUGEINT) * 200 + (10000)) // (2 * (10000)::HUGEINT)) / 100.0 END) AS OnTimeRate,
        (CASE WHEN (10000) = 0 THEN NULL ELSE sign(round(r.CancellationRate * 10000)::BIGINT) * ((abs((round(r.CancellationRate * 10000)::BIGINT)::HUGEINT) * 200 + (10000)) // (2 * (10000)::HUGEINT)) / 100.0 END) AS CancellationRate,
        (CASE WHEN (10000) = 0 THEN NULL ELSE sign(round(r.DiversionRate * 10000)::BIGINT) * ((abs((round(r.DiversionRate * 10000)::BIGINT)::HUGEINT) * 200 + (10000)) // (2 * (10000)::HUGEINT)) / 100.0 END) AS DiversionRate,
        r.ReliabilityScore AS RouteReliabilityScore
      FROM g LEFT JOIN r ON g.Route = r.Route AND g.StatePair = r.StatePair LEFT JOIN d ON g.code = d.AirlineCode),
k AS (SELECT *, row_number() OVER (PARTITION BY Year, AirlineCode ORDER BY RouteReliabilityScore ASC,
        TotalFlights DESC, Route, StatePair) AS RouteRank FROM j)
SELECT Year, AirlineCode, AirlineName, AirlineLabel, Route, RouteOrigin, RouteDestination, StatePair, TotalFlights,
  AvgDelay, OnTimeRate, CancellationRate, DiversionRate, RouteReliabilityScore, RouteRank::INT AS RouteRank
FROM k WHERE RouteRank <= 20
