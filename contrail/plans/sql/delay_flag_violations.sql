SELECT 'departure' AS measure, count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL) AS checked,
  count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL AND ((DepDelay >= 15 AND DepDel15 <> 1) OR (DepDelay < 15 AND DepDel15 <> 0))) AS violations,
  coalesce((CASE WHEN (count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL)) = 0 THEN NULL ELSE sign(100 * (count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL AND ((DepDelay >= 15 AND DepDel15 <> 1) OR (DepDelay < 15 AND DepDel15 <> 0))))) * ((abs((100 * (count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL AND ((DepDelay >= 15 AND DepDel15 <> 1) OR (DepDelay < 15 AND DepDel15 <> 0)))))::HUGEINT) * 200 + (count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL))) // (2 * (count_if(DepDelay IS NOT NULL AND DepDel15 IS NOT NULL))::HUGEINT)) / 100.0 END), 0.0) AS violation_pct
FROM flight_records
UNION ALL
SELECT 'arrival', count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL),
  count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL AND ((ArrDelay >= 15 AND ArrDel15 <> 1) OR (ArrDelay < 15 AND ArrDel15 <> 0))),
  coalesce((CASE WHEN (count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL)) = 0 THEN NULL ELSE sign(100 * (count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL AND ((ArrDelay >= 15 AND ArrDel15 <> 1) OR (ArrDelay < 15 AND ArrDel15 <> 0))))) * ((abs((100 * (count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL AND ((ArrDelay >= 15 AND ArrDel15 <> 1) OR (ArrDelay < 15 AND ArrDel15 <> 0)))))::HUGEINT) * 200 + (count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL))) // (2 * (count_if(ArrDelay IS NOT NULL AND ArrDel15 IS NOT NULL))::HUGEINT)) / 100.0 END), 0.0)
FROM flight_records
