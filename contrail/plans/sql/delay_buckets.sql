SELECT Year, Month, Marketing_Airline_Network, count(*) AS TotalFlights,
  count_if(coalesce(ArrDelay >= 0 AND ArrDelay < 15, false)) AS Delay_0_15, count_if(coalesce(ArrDelay >= 15 AND ArrDelay < 30, false)) AS Delay_15_30,
  count_if(coalesce(ArrDelay >= 30 AND ArrDelay < 60, false)) AS Delay_30_60, count_if(coalesce(ArrDelay >= 60 AND ArrDelay < 120, false)) AS Delay_60_120,
  count_if(coalesce(ArrDelay >= 120, false)) AS Delay_120_Plus
FROM flight_records GROUP BY 1, 2, 3
