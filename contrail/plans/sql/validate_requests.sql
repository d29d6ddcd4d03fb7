WITH h AS (SELECT upper(trim(Marketing_Airline_Network)) AS a, upper(trim(Origin)) AS o, upper(trim(Dest)) AS d
           FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
r AS (SELECT request_id, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests)
SELECT request_id, CASE WHEN a NOT IN (SELECT a FROM h WHERE a IS NOT NULL) OR a IS NULL THEN 'unknown airline'
  WHEN o NOT IN (SELECT o FROM h WHERE o IS NOT NULL UNION SELECT d FROM h WHERE d IS NOT NULL) THEN 'unknown origin'
  WHEN d NOT IN (SELECT o FROM h WHERE o IS NOT NULL UNION SELECT d FROM h WHERE d IS NOT NULL) THEN 'unknown destination'
  WHEN (o || '-' || d) NOT IN (SELECT concat_ws('-', o, d) FROM h) THEN 'unknown route' END AS reason FROM r
