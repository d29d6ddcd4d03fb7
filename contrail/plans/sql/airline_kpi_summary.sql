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
FROM codes LEFT JOIN m ON codes.code = m.code),
g AS (SELECT Year, Marketing_Airline_Network AS code, count(*) AS TotalFlights, count_if(coalesce(ArrDel15 = 0, false)) AS OnTimeFlights,
        count_if(coalesce(ArrDel15 = 1, false)) AS DelayedFlights, count_if(coalesce(Cancelled = 1, false)) AS CancelledFlights, count_if(coalesce(Diverted = 1, false)) AS DivertedFlights,
        count(DISTINCT concat_ws('-', Origin, Dest)) AS ActiveRoutes FROM flight_records GROUP BY 1, 2)
SELECT Year, AirlineCode, AirlineName, AirlineLabel, TotalFlights, OnTimeFlights, DelayedFlights, CancelledFlights,
  DivertedFlights, ActiveRoutes, ReliabilityScore, OnTimeRate, CancellationRate, DiversionRate
FROM g LEFT JOIN d ON g.code = d.AirlineCode
