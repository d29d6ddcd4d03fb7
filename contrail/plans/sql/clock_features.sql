SELECT CRSDepTime, CRSArrTime, (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) AS DepartureHour, (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) AS DepartureMinute,
  (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN lpad(floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT::VARCHAR, 2, '0') || ':' || lpad((((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT::VARCHAR, 2, '0') END) AS DepartureTimeHHMM, (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) AS ArrivalHour, (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) AS ArrivalMinute,
  (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN lpad(floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT::VARCHAR, 2, '0') || ':' || lpad((((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT::VARCHAR, 2, '0') END) AS ArrivalTimeHHMM,
  (((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440)::INT AS ScheduledElapsedTimeMinutes
FROM flight_records
