WITH legs AS (
  SELECT * REPLACE (upper(trim(Tail_Number)) AS Tail_Number) FROM aircraft_legs
  WHERE Cancelled = 0 AND ActualDeparture IS NOT NULL AND trim(Tail_Number) <> ''),
counting AS (
  SELECT * FROM legs QUALIFY row_number() OVER (PARTITION BY Tail_Number, ActualDeparture ORDER BY leg_id DESC) = 1),
linked AS (
  SELECT leg_id, Tail_Number, Origin, ActualDeparture, DepDelay, lag(leg_id) OVER w AS p_id, lag(Dest) OVER w AS p_dest,
    lag(ActualArrival) OVER w AS p_arrival, lag(ArrDelay) OVER w AS p_delay
  FROM counting WINDOW w AS (PARTITION BY Tail_Number ORDER BY ActualDeparture))
SELECT leg_id, Tail_Number, CASE WHEN here THEN p_id END AS previous_leg_id,
  CASE WHEN here THEN (epoch_us(ActualDeparture) - epoch_us(p_arrival)) // 60000000 END AS turnaround_minutes,
  CASE WHEN here AND p_delay IS NOT NULL AND DepDelay IS NOT NULL THEN greatest(least(p_delay, DepDelay), 0) END AS carried_delay
FROM (SELECT *, p_dest = Origin AND p_arrival <= ActualDeparture AS here FROM linked)
