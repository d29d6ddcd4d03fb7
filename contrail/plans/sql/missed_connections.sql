WITH pairs AS (
  SELECT a.Dest AS airport, a.Marketing_Airline_Network AS carrier,
    coalesce(a.Cancelled = 1, false) OR coalesce(a.Diverted = 1, false) OR coalesce(b.Cancelled = 1, false) AS off,
    b.ActualDeparture - a.ActualArrival AS wait
  FROM aircraft_legs a JOIN aircraft_legs b ON b.Origin = a.Dest AND b.Marketing_Airline_Network = a.Marketing_Airline_Network
    AND b.ScheduledDeparture BETWEEN a.ScheduledArrival + INTERVAL 30 MINUTE AND a.ScheduledArrival + INTERVAL 180 MINUTE
  WHERE b.Dest IS DISTINCT FROM a.Origin
    AND NOT coalesce(upper(trim(a.Tail_Number)) = upper(trim(b.Tail_Number)) AND trim(a.Tail_Number) <> '', false)),
counts AS (
  SELECT airport, carrier, count(*) AS connections, count(*) FILTER (off) AS cancelled,
    count(*) FILTER (NOT off AND wait < INTERVAL 30 MINUTE) AS missed
  FROM pairs WHERE off OR wait IS NOT NULL GROUP BY ALL)
SELECT *, (((cancelled + missed)::HUGEINT * 20000 + connections) // (2 * connections)) / 100.0 AS broken_pct FROM counts
