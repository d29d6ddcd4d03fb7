WITH r AS (SELECT request_id, departure_ts, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
h AS (SELECT *, upper(trim(Marketing_Airline_Network)) AS ha, upper(trim(Origin)) AS ho, upper(trim(Dest)) AS hd
      FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
c AS (SELECT concat_ws('-', ho, hd) AS route, ha AS carrier, (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false))) = 0 THEN NULL ELSE sign(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false))) * ((abs((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT) * 20000 + (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))) // (2 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT)) / 10000.0 END) AS on_time_rate FROM h WHERE ha IS NOT NULL GROUP BY 1, 2),
j AS (SELECT r.request_id, c.carrier, c.on_time_rate FROM r JOIN c ON concat_ws('-', r.o, r.d) = c.route
      WHERE r.a IS NULL OR c.carrier <> r.a),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY on_time_rate DESC NULLS LAST, carrier COLLATE "C") AS rec_rank FROM j)
SELECT request_id, rec_rank::INT AS rec_rank, carrier, on_time_rate FROM k WHERE rec_rank <= 3
