WITH r AS (SELECT DayOfWeek, (CASE WHEN Month IN (12,1,2) THEN 'Winter' WHEN Month IN (3,4,5) THEN 'Spring' WHEN Month IN (6,7,8) THEN 'Summer' WHEN Month IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END) AS s, 'arrival' AS measure, ArrDelay AS v FROM flight_records
           UNION ALL SELECT DayOfWeek, (CASE WHEN Month IN (12,1,2) THEN 'Winter' WHEN Month IN (3,4,5) THEN 'Spring' WHEN Month IN (6,7,8) THEN 'Summer' WHEN Month IN (9,10,11) THEN 'Fall' ELSE 'Unknown' END), 'departure', DepDelay FROM flight_records)
SELECT DayOfWeek, measure, (CASE WHEN (count(v) FILTER (WHERE s = 'Winter')) = 0 THEN NULL ELSE sign(sum(v) FILTER (WHERE s = 'Winter')) * ((abs((sum(v) FILTER (WHERE s = 'Winter'))::HUGEINT) * 200 + (count(v) FILTER (WHERE s = 'Winter'))) // (2 * (count(v) FILTER (WHERE s = 'Winter'))::HUGEINT)) / 100.0 END) AS winter, (CASE WHEN (count(v) FILTER (WHERE s = 'Spring')) = 0 THEN NULL ELSE sign(sum(v) FILTER (WHERE s = 'Spring')) * ((abs((sum(v) FILTER (WHERE s = 'Spring'))::HUGEINT) * 200 + (count(v) FILTER (WHERE s = 'Spring'))) // (2 * (count(v) FILTER (WHERE s = 'Spring'))::HUGEINT)) / 100.0 END) AS spring, (CASE WHEN (count(v) FILTER (WHERE s = 'Summer')) = 0 THEN NULL ELSE sign(sum(v) FILTER (WHERE s = 'Summer')) * ((abs((sum(v) FILTER (WHERE s = 'Summer'))::HUGEINT) * 200 + (count(v) FILTER (WHERE s = 'Summer'))) // (2 * (count(v) FILTER (WHERE s = 'Summer'))::HUGEINT)) / 100.0 END) AS summer, (CASE WHEN (count(v) FILTER (WHERE s = 'Fall')) = 0 THEN NULL ELSE sign(sum(v) FILTER (WHERE s = 'Fall')) * ((abs((sum(v) FILTER (WHERE s = 'Fall'))::HUGEINT) * 200 + (count(v) FILTER (WHERE s = 'Fall'))) // (2 * (count(v) FILTER (WHERE s = 'Fall'))::HUGEINT)) / 100.0 END) AS fall FROM r GROUP BY 1, 2
