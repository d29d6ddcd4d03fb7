WITH r AS (SELECT request_id, departure_ts, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
h AS (SELECT *, upper(trim(Marketing_Airline_Network)) AS ha, upper(trim(Origin)) AS ho, upper(trim(Dest)) AS hd
      FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
rt AS (SELECT concat_ws('-', ho, hd) AS route, (CASE WHEN (count(Distance)) = 0 THEN NULL ELSE sign(sum(Distance)) * ((abs((sum(Distance))::HUGEINT) * 2 + (count(Distance))) // (2 * (count(Distance))::HUGEINT)) / 1.0 END)::INT AS distance FROM h GROUP BY 1)
SELECT request_id, distance, CASE WHEN distance IS NULL THEN 'N/A' ELSE format('{:,}', distance) || ' miles' END AS distance_text,
  CASE WHEN distance IS NULL THEN 'N/A' WHEN distance < 500 THEN 'Short Haul' WHEN distance < 1500 THEN 'Medium Haul' ELSE 'Long Haul' END AS distance_category
FROM r LEFT JOIN rt ON concat_ws('-', r.o, r.d) = rt.route
