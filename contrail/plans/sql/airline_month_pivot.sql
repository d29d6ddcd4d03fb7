SELECT Marketing_Airline_Network, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 1)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 1)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 1))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 1))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 1))::HUGEINT)) / 100.0 END) AS m01, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 2)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 2)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 2))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 2))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 2))::HUGEINT)) / 100.0 END) AS m02, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 3)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 3)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 3))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 3))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 3))::HUGEINT)) / 100.0 END) AS m03, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 4)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 4)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 4))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 4))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 4))::HUGEINT)) / 100.0 END) AS m04, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 5)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 5)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 5))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 5))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 5))::HUGEINT)) / 100.0 END) AS m05, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 6)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 6)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 6))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 6))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 6))::HUGEINT)) / 100.0 END) AS m06, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 7)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 7)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 7))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 7))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 7))::HUGEINT)) / 100.0 END) AS m07, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 8)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 8)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 8))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 8))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 8))::HUGEINT)) / 100.0 END) AS m08, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 9)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 9)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 9))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 9))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 9))::HUGEINT)) / 100.0 END) AS m09, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 10)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 10)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 10))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 10))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 10))::HUGEINT)) / 100.0 END) AS m10, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 11)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 11)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 11))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 11))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 11))::HUGEINT)) / 100.0 END) AS m11, (CASE WHEN (count(ArrDelay) FILTER (WHERE Month = 12)) = 0 THEN NULL ELSE sign(sum(ArrDelay) FILTER (WHERE Month = 12)) * ((abs((sum(ArrDelay) FILTER (WHERE Month = 12))::HUGEINT) * 200 + (count(ArrDelay) FILTER (WHERE Month = 12))) // (2 * (count(ArrDelay) FILTER (WHERE Month = 12))::HUGEINT)) / 100.0 END) AS m12 FROM flight_records GROUP BY 1
