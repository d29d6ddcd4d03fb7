WITH clocked AS (
  SELECT *, CASE WHEN CRSDepTime = 2400 THEN 0 WHEN CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60 THEN CRSDepTime // 100 END AS dep,
    CASE WHEN CRSArrTime = 2400 THEN 0 WHEN CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60 THEN CRSArrTime // 100 END AS arr
  FROM flight_records WHERE Cancelled = 0 AND Diverted = 0 AND ArrDel15 IS NOT NULL),
inputs AS (
  SELECT *, CASE WHEN Month IN (12, 1, 2) THEN 'Winter' WHEN Month BETWEEN 3 AND 5 THEN 'Spring' WHEN Month BETWEEN 6 AND 8 THEN 'Summer' WHEN Month BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Unknown' END AS SeasonIndicator,
    CASE WHEN dep IS NULL THEN 'Unknown' WHEN dep BETWEEN 5 AND 11 THEN 'Morning' WHEN dep BETWEEN 12 AND 16 THEN 'Afternoon' WHEN dep BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS DeparturePeriod,
    CASE WHEN arr IS NULL THEN 'Unknown' WHEN arr BETWEEN 5 AND 11 THEN 'Morning' WHEN arr BETWEEN 12 AND 16 THEN 'Afternoon' WHEN arr BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS ArrivalPeriod,
    CASE WHEN Distance IS NULL THEN 'Not Available' WHEN Distance < 500 THEN 'Short Haul' WHEN Distance < 1500 THEN 'Medium Haul' ELSE 'Long Haul' END AS DistanceCategory
  FROM clocked),
cells AS (
  SELECT FlightDate <= DATE '2023-12-31' AS train, unnest([1, 2, 3, 4]) AS input,
    unnest([SeasonIndicator, DeparturePeriod, ArrivalPeriod, DistanceCategory]) AS value FROM inputs),
ranked AS (
  SELECT input, value, row_number() OVER (PARTITION BY input ORDER BY count(*) DESC, value) - 1 AS nth FROM cells WHERE train GROUP BY input, value),
blocks AS (
  SELECT i.input, count(r.value) AS seen, sum(count(r.value) + 1) OVER (ORDER BY i.input) - count(r.value) - 1 AS base
  FROM (SELECT unnest([1, 2, 3, 4]) AS input) i LEFT JOIN ranked r USING (input) GROUP BY i.input),
places AS (SELECT input, value, base + nth AS place FROM ranked JOIN blocks USING (input)),
other AS (SELECT list(base + seen ORDER BY input) AS o, (sum(seen) + 4)::INT AS size FROM blocks)
SELECT concat_ws('|', FlightDate::VARCHAR, coalesce(Marketing_Airline_Network, 'UNK'), coalesce(Flight_Number_Marketing_Airline::VARCHAR, 'UNK'), coalesce(Origin, 'UNK'), coalesce(Dest, 'UNK'), coalesce(lpad(CRSDepTime::VARCHAR, 4, '0'), '0000')) AS FlightKey,
  ArrDel15, size AS vector_size, [coalesce(a.place, o[1])::INT, coalesce(b.place, o[2])::INT, coalesce(c.place, o[3])::INT, coalesce(d.place, o[4])::INT] AS active_places
FROM inputs CROSS JOIN other
LEFT JOIN places a ON a.input = 1 AND a.value = SeasonIndicator LEFT JOIN places b ON b.input = 2 AND b.value = DeparturePeriod
LEFT JOIN places c ON c.input = 3 AND c.value = ArrivalPeriod LEFT JOIN places d ON d.input = 4 AND d.value = DistanceCategory
