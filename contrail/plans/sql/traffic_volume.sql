SELECT 'carrier' AS grouping, (Marketing_Airline_Network)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'origin' AS grouping, (Origin)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'origin_state' AS grouping, (OriginState)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'route' AS grouping, (concat_ws('-', Origin, Dest))::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'year' AS grouping, (Year)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'quarter' AS grouping, (Quarter)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'month' AS grouping, (Month)::VARCHAR AS key1, (NULL)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'year_carrier' AS grouping, (Year)::VARCHAR AS key1, (Marketing_Airline_Network)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
UNION ALL SELECT 'month_carrier' AS grouping, (Month)::VARCHAR AS key1, (Marketing_Airline_Network)::VARCHAR AS key2, count(*) AS flights FROM flight_records GROUP BY ALL
