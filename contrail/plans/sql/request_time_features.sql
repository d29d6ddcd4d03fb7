WITH r AS (SELECT request_id, departure_ts, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
h AS (SELECT *, upper(trim(Marketing_Airline_Network)) AS ha, upper(trim(Origin)) AS ho, upper(trim(Dest)) AS hd
      FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
rt AS (SELECT concat_ws('-', ho, hd) AS route, (CASE WHEN (count((((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440))) = 0 THEN NULL ELSE sign(sum((((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440))) * ((abs((sum((((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440)))::HUGEINT) * 2 + (count((((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440)))) // (2 * (count((((CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT END) * 60 + (CASE WHEN (floor((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CRSArrTime END) % 100 + 100) % 100)::INT END) - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT END) * 60 - (CASE WHEN (floor((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) / 100)::INT BETWEEN 0 AND 23 AND (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT BETWEEN 0 AND 59) THEN (((CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CRSDepTime END) % 100 + 100) % 100)::INT END) + 1440) % 1440)))::HUGEINT)) / 1.0 END)::INT AS route_minutes FROM h GROUP BY 1),
x AS (SELECT r.request_id, r.departure_ts AS ts, rt.route_minutes FROM r LEFT JOIN rt ON concat_ws('-', r.o, r.d) = rt.route),
y AS (SELECT *, hour(ts) AS dh, ((floor((hour(ts) * 60 + minute(ts) + route_minutes) / 60))::INT % 24 + 24) % 24 AS ah FROM x)
SELECT request_id, year(ts) AS Year, quarter(ts) AS Quarter, month(ts) AS Month, day(ts) AS DayofMonth,
  isodow(ts) AS DayOfWeek, CASE WHEN isodow(ts) IN (6, 7) THEN 1 ELSE 0 END AS WeekendIndicator,
  CASE WHEN month(ts) IN (12,1,2) THEN 'Winter' WHEN month(ts) IN (3,4,5) THEN 'Spring' WHEN month(ts) IN (6,7,8) THEN 'Summer' WHEN month(ts) IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END AS SeasonIndicator,
  dh AS DepartureHour, (CASE WHEN dh IS NULL THEN 'Unknown' WHEN dh BETWEEN 5 AND 11 THEN 'Morning' WHEN dh BETWEEN 12 AND 16 THEN 'Afternoon' WHEN dh BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END) AS DeparturePeriod,
  CASE WHEN dh BETWEEN 6 AND 9 OR dh BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS PeakHourIndicator,
  route_minutes, ah AS ArrivalHour, (CASE WHEN ah IS NULL THEN 'Unknown' WHEN ah BETWEEN 5 AND 11 THEN 'Morning' WHEN ah BETWEEN 12 AND 16 THEN 'Afternoon' WHEN ah BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END) AS ArrivalPeriod FROM y
