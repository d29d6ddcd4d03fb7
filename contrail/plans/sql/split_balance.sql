SELECT CASE WHEN FlightDate <= DATE '2023-12-31' THEN 'Train' WHEN year(FlightDate) = 2024 THEN 'Validation'
            WHEN year(FlightDate) = 2025 THEN 'Test' ELSE 'OutsideConfiguredSplit' END AS DatasetSplit,
  ArrDel15, count(*) AS rows FROM flight_records WHERE ((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) GROUP BY 1, 2
