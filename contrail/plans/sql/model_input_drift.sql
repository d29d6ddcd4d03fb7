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
  SELECT CASE WHEN FlightDate <= DATE '2023-12-31' THEN 'Train' WHEN year(FlightDate) = 2024 THEN 'Validation' WHEN year(FlightDate) = 2025 THEN 'Test' END AS split,
    unnest(['SeasonIndicator', 'DeparturePeriod', 'ArrivalPeriod', 'DistanceCategory', 'DepartureHour', 'Marketing_Airline_Network', 'Origin', 'Dest', 'ArrDel15']) AS column_name,
    unnest([SeasonIndicator, DeparturePeriod, ArrivalPeriod, DistanceCategory, dep::VARCHAR, Marketing_Airline_Network, Origin, Dest, ArrDel15::VARCHAR]) AS value
  FROM inputs),
counts AS (
  SELECT column_name, value, count(*) FILTER (split = 'Train') AS t, count(*) FILTER (split = 'Validation') AS v, count(*) FILTER (split = 'Test') AS e
  FROM cells WHERE split IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, t / sum(t) OVER c AS ts, v / sum(v) OVER c AS vs, e / sum(e) OVER c AS es FROM counts WINDOW c AS (PARTITION BY column_name))
SELECT 'Validation' AS split, column_name, sum(abs(vs - ts)) / 2 AS drift, sum(CASE WHEN t = 0 THEN vs ELSE 0 END) AS unseen_share FROM shares GROUP BY column_name
UNION ALL
SELECT 'Test', column_name, sum(abs(es - ts)) / 2, sum(CASE WHEN t = 0 THEN es ELSE 0 END) FROM shares GROUP BY column_name
