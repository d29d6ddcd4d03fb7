WITH t AS (SELECT 'ArrDel15' AS flag, ArrDel15 AS value FROM flight_records UNION ALL SELECT 'DepDel15', DepDel15 FROM flight_records
           UNION ALL SELECT 'Cancelled', Cancelled FROM flight_records UNION ALL SELECT 'Diverted', Diverted FROM flight_records)
SELECT flag, value, count(*) AS flights, (CASE WHEN ((SELECT count(*) FROM flight_records)) = 0 THEN NULL ELSE sign(100 * (count(*))) * ((abs((100 * (count(*)))::HUGEINT) * 200 + ((SELECT count(*) FROM flight_records))) // (2 * ((SELECT count(*) FROM flight_records))::HUGEINT)) / 100.0 END) AS pct FROM t GROUP BY 1, 2
