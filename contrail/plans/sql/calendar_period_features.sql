SELECT Year, Month, DayOfWeek, CRSDepTime, CRSArrTime,
  CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS WeekendIndicator, (CASE WHEN Month IN (12,1,2) THEN 'Winter' WHEN Month IN (3,4,5) THEN 'Spring' WHEN Month IN (6,7,8) THEN 'Summer' WHEN Month IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END) AS SeasonIndicator,
  Year::VARCHAR || '-' || lpad(Month::VARCHAR, 2, '0') AS YearMonth,
  CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 THEN make_date(Year, Month, 1) END AS FlightYearMonth,
  (CASE WHEN (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) IS NULL THEN 'Unknown' WHEN (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) BETWEEN 5 AND 11 THEN 'Morning' WHEN (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) BETWEEN 12 AND 16 THEN 'Afternoon' WHEN (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END) AS DeparturePeriod, (CASE WHEN (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) IS NULL THEN 'Unknown' WHEN (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) BETWEEN 5 AND 11 THEN 'Morning' WHEN (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) BETWEEN 12 AND 16 THEN 'Afternoon' WHEN (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END) AS ArrivalPeriod,
  CASE WHEN (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) BETWEEN 6 AND 9 OR (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS PeakHourIndicator
FROM flight_records
