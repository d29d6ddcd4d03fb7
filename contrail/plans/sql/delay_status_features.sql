SELECT DepDelay, ArrDelay, Cancelled, Diverted,
  CASE WHEN DepDelay IS NOT NULL THEN 1 ELSE 0 END AS HasDepDelay, CASE WHEN ArrDelay IS NOT NULL THEN 1 ELSE 0 END AS HasArrDelay,
  CASE WHEN ArrDelay IS NULL AND coalesce(Cancelled, 0) = 0 AND coalesce(Diverted, 0) = 0 THEN 1 ELSE 0 END AS ArrDelayNullExceptionFlag,
  CASE WHEN DepDelay IS NULL THEN 'Not Available' WHEN DepDelay < 0 THEN 'Early' WHEN DepDelay = 0 THEN 'On Time' ELSE 'Delayed' END AS DeparturePerformanceType,
  CASE WHEN ArrDelay IS NULL THEN 'Not Available' WHEN ArrDelay < 0 THEN 'Early' WHEN ArrDelay = 0 THEN 'On Time' ELSE 'Delayed' END AS ArrivalPerformanceType,
  CASE WHEN ArrDelay IS NULL THEN 'Not Available' WHEN ArrDelay <= 15 THEN 'On Time' WHEN ArrDelay <= 60 THEN 'Minor Delay' ELSE 'Major Delay' END AS DelayCategory,
  CASE WHEN Cancelled = 1 THEN 'Cancelled' WHEN Diverted = 1 THEN 'Diverted' WHEN Cancelled = 0 AND Diverted = 0 THEN 'Completed' ELSE 'Unknown' END AS FlightStatus,
  CASE WHEN Cancelled = 1 OR Diverted = 1 THEN 0 WHEN Cancelled = 0 AND Diverted = 0 THEN 1 ELSE 0 END AS CompletedFlightFlag
FROM flight_records
