WITH v AS (SELECT 'Marketing_Airline_Network' AS column_name, (Marketing_Airline_Network)::VARCHAR AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') UNION ALL SELECT 'Origin' AS column_name, (Origin)::VARCHAR AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') UNION ALL SELECT 'Dest' AS column_name, (Dest)::VARCHAR AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') UNION ALL SELECT 'Route' AS column_name, (concat_ws('-', Origin, Dest))::VARCHAR AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31')),
g AS (SELECT column_name, value, count(*) AS train_count FROM v GROUP BY 1, 2)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY train_count DESC, value COLLATE "C") - 1)::INT AS value_index, train_count
FROM g WHERE value IS NOT NULL
UNION ALL SELECT column_name, NULL, count_if(value IS NOT NULL)::INT, coalesce(sum(train_count) FILTER (WHERE value IS NULL), 0)::BIGINT FROM g GROUP BY 1
