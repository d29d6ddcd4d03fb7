WITH s AS (SELECT CASE WHEN Cancelled = 1 THEN 'Cancelled' WHEN Diverted = 1 THEN 'Diverted'
                       WHEN ArrDel15 = 1 THEN 'Delayed' ELSE 'On-Time' END AS status FROM flight_records)
SELECT status, count(*) AS flights, (CASE WHEN ((SELECT count(*) FROM flight_records)) = 0 THEN NULL ELSE sign(100 * (count(*))) * ((abs((100 * (count(*)))::HUGEINT) * 200 + ((SELECT count(*) FROM flight_records))) // (2 * ((SELECT count(*) FROM flight_records))::HUGEINT)) / 100.0 END) AS pct FROM s GROUP BY 1
