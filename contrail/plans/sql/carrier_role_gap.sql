WITH r AS (SELECT Marketing_Airline_Network AS carrier, 1 AS m, 0 AS o FROM flight_records
           UNION ALL SELECT Operating_Airline, 0, 1 FROM flight_records)
SELECT carrier, sum(m)::BIGINT AS marketed, sum(o)::BIGINT AS operated, abs(sum(m) - sum(o))::BIGINT AS gap
FROM r WHERE carrier IS NOT NULL GROUP BY 1
