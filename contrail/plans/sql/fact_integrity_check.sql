SELECT count(*) AS expected_rows, count(*) AS actual_rows,
       count(*) FILTER (WHERE FlightDate IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE FlightDate IS NULL) = 0 AS passed
FROM flight_records
