WITH r AS (SELECT request_id, departure_ts, upper(trim(airline)) AS a, upper(trim(origin)) AS o, upper(trim(dest)) AS d FROM delay_requests),
h AS (SELECT *, upper(trim(Marketing_Airline_Network)) AS ha, upper(trim(Origin)) AS ho, upper(trim(Dest)) AS hd
      FROM flight_records WHERE FlightDate <= DATE '2023-12-31'),
rt AS (SELECT ho, hd, (CASE WHEN (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL), false))) = 0 THEN NULL ELSE sign(100 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND ArrDel15 = 1, false)))) * ((abs((100 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND ArrDel15 = 1, false))))::HUGEINT) * 200 + (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL), false)))) // (2 * (count_if(coalesce(((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL), false)))::HUGEINT)) / 100.0 END) AS p FROM h GROUP BY 1, 2)
SELECT request_id, p AS delay_probability,
  CASE WHEN p IS NULL THEN NULL WHEN p < 15 THEN 'Low Risk' WHEN p < 25 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_tier,
  CASE WHEN p IS NULL THEN NULL WHEN p < 15 THEN 'Will Be On-Time' WHEN p < 25 THEN 'Could Be Delayed' ELSE 'Will Be Delayed' END AS risk_message
FROM r JOIN rt ON concat_ws('-', r.o, r.d) = concat_ws('-', rt.ho, rt.hd)
