WITH g AS (SELECT ArrDel15, count(*) AS rows FROM flight_records WHERE ((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31' GROUP BY 1)
SELECT ArrDel15, rows, (SELECT sum(rows) FROM g) / ((SELECT count(*) FROM g) * rows) AS weight FROM g
