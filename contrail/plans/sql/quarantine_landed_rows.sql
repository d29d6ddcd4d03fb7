WITH cells AS (
  UNPIVOT (SELECT _source_file, FlightDate, Year, Quarter, Month, DayofMonth, DayOfWeek, Flight_Number_Marketing_Airline, CRSDepTime, CRSArrTime,
    DepDelay, ArrDelay, DepDel15, ArrDel15, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, Diverted,
    Distance, AirTime, TaxiOut, TaxiIn FROM flight_feed)
  ON COLUMNS(* EXCLUDE _source_file) INTO NAME column_name VALUE raw_value)
SELECT _source_file, column_name, raw_value, count(*) AS unreadable_rows
FROM cells
WHERE trim(raw_value) <> '' AND CASE WHEN column_name = 'FlightDate'
  THEN NOT regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?') OR try_cast(substr(raw_value, 1, 10) AS DATE) IS NULL
  ELSE try_cast(trunc(try_cast(trim(raw_value) AS DECIMAL(38, 9))) AS INT) IS NULL END
GROUP BY ALL
