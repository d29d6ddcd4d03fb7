WITH v AS (SELECT DISTINCT 'Marketing_Airline_Network' AS column_name, Marketing_Airline_Network AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') AND Marketing_Airline_Network IS NOT NULL UNION ALL SELECT DISTINCT 'Operating_Airline' AS column_name, Operating_Airline AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') AND Operating_Airline IS NOT NULL UNION ALL SELECT DISTINCT 'Origin' AS column_name, Origin AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') AND Origin IS NOT NULL UNION ALL SELECT DISTINCT 'Dest' AS column_name, Dest AS value FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') AND Dest IS NOT NULL)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INT AS code FROM v
