WITH g AS (SELECT count(*) AS c FROM flight_records GROUP BY FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline, Origin, Dest, CRSDepTime)
SELECT sum(c)::BIGINT AS total_rows, count(*) AS distinct_keys, (sum(c) - count(*))::BIGINT AS surplus,
  sum(c) = count(*) AS is_unique FROM g
