WITH g AS (SELECT Origin, Dest, count(*) AS flights, (CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) AS avg_delay FROM flight_records GROUP BY 1, 2)
SELECT Origin, Dest, flights, avg_delay,
  row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, Origin, Dest)::INT AS delay_rank FROM g WHERE flights >= 500
