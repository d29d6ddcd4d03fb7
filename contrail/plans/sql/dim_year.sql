SELECT DISTINCT Year FROM flight_records
