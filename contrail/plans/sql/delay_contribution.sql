WITH g AS (SELECT Year, Month, Marketing_Airline_Network, (CASE WHEN coalesce(CarrierDelay,0)+coalesce(WeatherDelay,0)+coalesce(NASDelay,0)+coalesce(SecurityDelay,0)+coalesce(LateAircraftDelay,0) = 0 THEN 'None' WHEN coalesce(CarrierDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Carrier' WHEN coalesce(WeatherDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Weather' WHEN coalesce(NASDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'NAS' WHEN coalesce(SecurityDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Security' ELSE 'Late Aircraft' END) AS PrimaryDelayCause, (CASE WHEN ArrDelay IS NULL THEN 'Not Available' WHEN ArrDelay <= 15 THEN 'On Time' WHEN ArrDelay <= 60 THEN 'Minor Delay' ELSE 'Major Delay' END) AS DelayCategory,
        count_if(coalesce(ArrDel15 = 1, false)) AS DelayedFlights FROM flight_records GROUP BY 1, 2, 3, 4, 5)
SELECT *, coalesce((CASE WHEN (sum(DelayedFlights) OVER (PARTITION BY Year, Month, Marketing_Airline_Network)) = 0 THEN NULL ELSE sign(100 * (DelayedFlights)) * ((abs((100 * (DelayedFlights))::HUGEINT) * 200 + (sum(DelayedFlights) OVER (PARTITION BY Year, Month, Marketing_Airline_Network))) // (2 * (sum(DelayedFlights) OVER (PARTITION BY Year, Month, Marketing_Airline_Network))::HUGEINT)) / 100.0 END), 0.0) AS DelayContributionPercent FROM g
