SELECT min(FlightDate) AS first_date, max(FlightDate) AS last_date, count(DISTINCT FlightDate) AS operating_days,
  (SELECT count(*) FROM (SELECT DISTINCT Year, Month, DayofMonth FROM flight_records WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL)) AS distinct_ymd,
  count(DISTINCT FlightDate) = (SELECT count(*) FROM (SELECT DISTINCT Year, Month, DayofMonth FROM flight_records WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL)) AS dates_consistent,
  min(CRSDepTime) AS min_dep_time, max(CRSDepTime) AS max_dep_time FROM flight_records
