WITH o AS (SELECT Origin AS a, count(*) AS n FROM flight_records GROUP BY 1), d AS (SELECT Dest AS a, count(*) AS n FROM flight_records GROUP BY 1)
SELECT o.a AS airport, 'origin_only' AS role, o.n AS flights FROM o WHERE o.a IS NOT NULL AND o.a NOT IN (SELECT a FROM d WHERE a IS NOT NULL)
UNION ALL SELECT d.a, 'destination_only', d.n FROM d WHERE d.a IS NOT NULL AND d.a NOT IN (SELECT a FROM o WHERE a IS NOT NULL)
