WITH roles AS (SELECT Origin AS code, OriginCityName AS city, OriginState AS st, OriginStateName AS stn FROM flight_records
               UNION ALL SELECT Dest, DestCityName, DestState, DestStateName FROM flight_records),
attrs AS (SELECT code, min(city) AS CityName, min(st) AS StateCode, min(stn) AS StateName FROM roles WHERE code IS NOT NULL GROUP BY code),
dep AS (SELECT Origin AS code, count(*) AS n, count_if(coalesce((Cancelled = 0 AND DepDelay IS NOT NULL) AND DepDelay <= 15, false)) AS on_n, count_if(coalesce((Cancelled = 0 AND DepDelay IS NOT NULL), false)) AS on_d,
        count_if(coalesce(Cancelled = 1, false)) AS c_n, count_if(coalesce(Diverted = 1, false)) AS v_n FROM flight_records GROUP BY 1),
arr AS (SELECT Dest AS code, count(*) AS n, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)) AS on_n, count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)) AS on_d,
        sum(ArrDelay) AS ds, count(ArrDelay) AS dn FROM flight_records GROUP BY 1)
SELECT sha256(a.code) AS AirportKey, a.code AS AirportCode, CityName, StateCode, StateName, (CASE WHEN StateCode IN ('CT', 'ME', 'MA', 'NH', 'RI', 'VT', 'NJ', 'NY', 'PA') THEN 'Northeast' WHEN StateCode IN ('IL', 'IN', 'MI', 'OH', 'WI', 'IA', 'KS', 'MN', 'MO', 'NE', 'ND', 'SD') THEN 'Midwest' WHEN StateCode IN ('DE', 'FL', 'GA', 'MD', 'NC', 'SC', 'VA', 'DC', 'WV', 'AL', 'KY', 'MS', 'TN', 'AR', 'LA', 'OK', 'TX') THEN 'South' WHEN StateCode IN ('AZ', 'CO', 'ID', 'MT', 'NV', 'NM', 'UT', 'WY', 'AK', 'CA', 'HI', 'OR', 'WA') THEN 'West' WHEN StateCode IN ('PR', 'VI', 'GU', 'TT') THEN 'Other' ELSE 'Unknown' END) AS Region,
  coalesce(dep.n, 0)::BIGINT AS DepartureFlightCount, coalesce(arr.n, 0)::BIGINT AS ArrivalFlightCount,
  (CASE WHEN (dep.on_d) = 0 THEN NULL ELSE sign(dep.on_n) * ((abs((dep.on_n)::HUGEINT) * 20000 + (dep.on_d)) // (2 * (dep.on_d)::HUGEINT)) / 10000.0 END) AS DepartureOnTimeRate, (CASE WHEN (arr.on_d) = 0 THEN NULL ELSE sign(arr.on_n) * ((abs((arr.on_n)::HUGEINT) * 20000 + (arr.on_d)) // (2 * (arr.on_d)::HUGEINT)) / 10000.0 END) AS ArrivalOnTimeRate,
  (CASE WHEN (dep.n) = 0 THEN NULL ELSE sign(dep.c_n) * ((abs((dep.c_n)::HUGEINT) * 20000 + (dep.n)) // (2 * (dep.n)::HUGEINT)) / 10000.0 END) AS DepartureCancellationRate, (CASE WHEN (dep.n) = 0 THEN NULL ELSE sign(dep.v_n) * ((abs((dep.v_n)::HUGEINT) * 20000 + (dep.n)) // (2 * (dep.n)::HUGEINT)) / 10000.0 END) AS DepartureDiversionRate,
  (CASE WHEN (arr.dn) = 0 THEN NULL ELSE sign(arr.ds) * ((abs((arr.ds)::HUGEINT) * 200 + (arr.dn)) // (2 * (arr.dn)::HUGEINT)) / 100.0 END) AS AverageArrivalDelay,
  (CASE WHEN (dep.on_d)::HUGEINT > 0 THEN (CASE WHEN ((dep.on_d)::HUGEINT*(dep.n)::HUGEINT) = 0 THEN NULL ELSE sign(70*(dep.on_n)::HUGEINT*(dep.n)::HUGEINT + 20*(dep.on_d)::HUGEINT*((dep.n)::HUGEINT-(dep.c_n)::HUGEINT) + 10*(dep.on_d)::HUGEINT*((dep.n)::HUGEINT-(dep.v_n)::HUGEINT)) * ((abs((70*(dep.on_n)::HUGEINT*(dep.n)::HUGEINT + 20*(dep.on_d)::HUGEINT*((dep.n)::HUGEINT-(dep.c_n)::HUGEINT) + 10*(dep.on_d)::HUGEINT*((dep.n)::HUGEINT-(dep.v_n)::HUGEINT))::HUGEINT) * 200 + ((dep.on_d)::HUGEINT*(dep.n)::HUGEINT)) // (2 * ((dep.on_d)::HUGEINT*(dep.n)::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((dep.n)::HUGEINT) = 0 THEN NULL ELSE sign(20*((dep.n)::HUGEINT-(dep.c_n)::HUGEINT) + 10*((dep.n)::HUGEINT-(dep.v_n)::HUGEINT)) * ((abs((20*((dep.n)::HUGEINT-(dep.c_n)::HUGEINT) + 10*((dep.n)::HUGEINT-(dep.v_n)::HUGEINT))::HUGEINT) * 200 + ((dep.n)::HUGEINT)) // (2 * ((dep.n)::HUGEINT)::HUGEINT)) / 100.0 END) END) AS DepartureReliabilityScore,
  CASE WHEN arr.n IS NULL THEN NULL ELSE coalesce((CASE WHEN (arr.on_d) = 0 THEN NULL ELSE sign(100*arr.on_n) * ((abs((100*arr.on_n)::HUGEINT) * 200 + (arr.on_d)) // (2 * (arr.on_d)::HUGEINT)) / 100.0 END), 0.0) END AS ArrivalReliabilityScore
FROM attrs a LEFT JOIN dep ON a.code = dep.code LEFT JOIN arr ON a.code = arr.code
