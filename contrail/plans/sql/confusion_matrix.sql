WITH tr AS (SELECT Origin, Dest, avg(ArrDel15::DOUBLE) AS p FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31') GROUP BY 1, 2),
ov AS (SELECT avg(ArrDel15::DOUBLE) AS p FROM flight_records WHERE (((Cancelled = 0 AND Diverted = 0) AND ArrDel15 IS NOT NULL) AND FlightDate <= DATE '2023-12-31')),
s AS (SELECT f.*, coalesce(tr.p, (SELECT p FROM ov)) AS p FROM flight_records f LEFT JOIN tr
      ON f.Origin = tr.Origin AND f.Dest = tr.Dest
      WHERE f.Cancelled = 0 AND f.Diverted = 0 AND f.ArrDel15 IS NOT NULL AND year(f.FlightDate) = 2024),
sc AS (SELECT *, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS prediction, ArrDel15 AS label FROM s)
SELECT label, prediction, count(*) AS rows FROM sc GROUP BY 1, 2
