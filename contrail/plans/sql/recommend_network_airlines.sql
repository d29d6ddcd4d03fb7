WITH r AS (SELECT request_id, departure_ts, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
h AS (SELECT *, upper(trim(Marketing_Airline_Network)) AS ha, upper(trim(Origin)) AS ho, upper(trim(Dest)) AS hd
      FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
c AS (SELECT ha AS carrier, (CASE WHEN (count(ArrDel15)) = 0 THEN NULL ELSE sign(sum(ArrDel15)) * ((abs((sum(ArrDel15))::HUGEINT) * 20000 + (count(ArrDel15))) // (2 * (count(ArrDel15))::HUGEINT)) / 10000.0 END) AS delay_rate,
        (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT > 0 THEN (CASE WHEN ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT) = 0 THEN NULL ELSE sign(70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((70*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL) AND ArrDelay <= 15, false)))::HUGEINT*(count(*))::HUGEINT + 20*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*(count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)) // (2 * ((count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDelay IS NOT NULL), false)))::HUGEINT*(count(*))::HUGEINT)::HUGEINT)) / 100.0 END) ELSE (CASE WHEN ((count(*))::HUGEINT) = 0 THEN NULL ELSE sign(20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT)) * ((abs((20*((count(*))::HUGEINT-(count_if(coalesce(Cancelled = 1, false)))::HUGEINT) + 10*((count(*))::HUGEINT-(count_if(coalesce(Diverted = 1, false)))::HUGEINT))::HUGEINT) * 200 + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)::HUGEINT)) / 100.0 END) END) AS score
      FROM h WHERE ha IS NOT NULL GROUP BY 1),
known AS (SELECT DISTINCT concat_ws('-', ho, hd) AS route FROM h),
orphan AS (SELECT * FROM r WHERE concat_ws('-', o, d) NOT IN (SELECT route FROM known)),
j AS (SELECT orphan.request_id, c.* FROM orphan, c WHERE c.delay_rate IS NOT NULL AND (orphan.a IS NULL OR c.carrier <> orphan.a)),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY delay_rate, score DESC, carrier COLLATE "C") AS rec_rank FROM j)
SELECT request_id, rec_rank::INT AS rec_rank, carrier, delay_rate, score FROM k WHERE rec_rank <= 3
