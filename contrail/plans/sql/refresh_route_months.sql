WITH typed AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?') THEN try_cast(substr(FlightDate, 1, 10) AS DATE) END AS FlightDate,
    Marketing_Airline_Network, Origin, Dest, _ingested_at, _source_file,
    trunc(try_cast(trim(Flight_Number_Marketing_Airline) AS DECIMAL(38, 9)))::INT AS number,
    trunc(try_cast(trim(CRSDepTime) AS DECIMAL(38, 9)))::INT AS clock,
    trunc(try_cast(trim(ArrDelay) AS DECIMAL(38, 9)))::INT AS ArrDelay, trunc(try_cast(trim(ArrDel15) AS DECIMAL(38, 9)))::INT AS ArrDel15,
    trunc(try_cast(trim(Cancelled) AS DECIMAL(38, 9)))::INT AS Cancelled, trunc(try_cast(trim(Diverted) AS DECIMAL(38, 9)))::INT AS Diverted
  FROM flight_feed),
latest AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY FlightDate, Marketing_Airline_Network, number, Origin, Dest, clock
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, ArrDelay DESC NULLS LAST, ArrDel15 DESC NULLS LAST,
      Cancelled DESC NULLS LAST, Diverted DESC NULLS LAST) = 1),
counts AS (
  SELECT strftime(FlightDate, '%Y-%m') AS YearMonth, Marketing_Airline_Network, Origin, Dest, count(*) AS n,
    count(*) FILTER (Cancelled = 0 AND Diverted = 0) AS completed, count(*) FILTER (ArrDel15 = 0) AS ontime,
    count(*) FILTER (ArrDel15 = 1) AS delayed, count(*) FILTER (Cancelled = 1) AS cancelled,
    count(*) FILTER (Diverted = 1) AS diverted, sum(ArrDelay)::HUGEINT AS s, count(ArrDelay)::HUGEINT AS k
  FROM latest GROUP BY ALL)
SELECT YearMonth, Marketing_Airline_Network, Origin, Dest, n AS TotalFlights, completed AS CompletedFlights, ontime AS OnTimeFlights,
  delayed AS DelayedFlights, cancelled AS CancelledFlights, diverted AS DivertedFlights,
  CASE WHEN k > 0 THEN sign(s) * ((abs(s) * 200 + k) // (2 * k)) / 100.0 END AS AvgArrivalDelay,
  ((ontime::HUGEINT * 20000 + n) // (2 * n)) / 100.0 AS OnTimePercentage
FROM counts
