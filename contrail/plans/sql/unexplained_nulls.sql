SELECT * FROM flight_records WHERE (Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NULL
