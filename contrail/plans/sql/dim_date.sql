SELECT DateKey, FlightDate, p.Year AS Year, p.Quarter AS Quarter, p.Month AS Month, p.DayofMonth AS DayofMonth, p.DayOfWeek AS DayOfWeek,
  CASE WHEN p.DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS WeekendIndicator,
  CASE WHEN p.Month IN (12,1,2) THEN 'Winter' WHEN p.Month IN (3,4,5) THEN 'Spring' WHEN p.Month IN (6,7,8) THEN 'Summer' WHEN p.Month IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END AS SeasonIndicator,
  p.Year::VARCHAR || '-' || lpad(p.Month::VARCHAR, 2, '0') AS YearMonth
FROM (SELECT strftime(FlightDate, '%Y%m%d')::INT AS DateKey, min(FlightDate) AS FlightDate,
        min({'Year': Year, 'Quarter': Quarter, 'Month': Month, 'DayofMonth': DayofMonth, 'DayOfWeek': DayOfWeek}) AS p
      FROM flight_records GROUP BY 1)
