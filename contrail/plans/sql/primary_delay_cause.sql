SELECT coalesce(CarrierDelay,0) AS CarrierDelayFilled, coalesce(WeatherDelay,0) AS WeatherDelayFilled,
  coalesce(NASDelay,0) AS NASDelayFilled, coalesce(SecurityDelay,0) AS SecurityDelayFilled, coalesce(LateAircraftDelay,0) AS LateAircraftDelayFilled,
  (coalesce(CarrierDelay,0)+coalesce(WeatherDelay,0)+coalesce(NASDelay,0)+coalesce(SecurityDelay,0)+coalesce(LateAircraftDelay,0))::INT AS TotalRecordedCauseDelay,
  CASE WHEN coalesce(CarrierDelay,0)+coalesce(WeatherDelay,0)+coalesce(NASDelay,0)+coalesce(SecurityDelay,0)+coalesce(LateAircraftDelay,0) > 0 THEN 1 ELSE 0 END AS DelayCauseFlag,
  (CASE WHEN coalesce(CarrierDelay,0)+coalesce(WeatherDelay,0)+coalesce(NASDelay,0)+coalesce(SecurityDelay,0)+coalesce(LateAircraftDelay,0) = 0 THEN 'None' WHEN coalesce(CarrierDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Carrier' WHEN coalesce(WeatherDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Weather' WHEN coalesce(NASDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'NAS' WHEN coalesce(SecurityDelay,0) = greatest(coalesce(CarrierDelay,0),coalesce(WeatherDelay,0),coalesce(NASDelay,0),coalesce(SecurityDelay,0),coalesce(LateAircraftDelay,0)) THEN 'Security' ELSE 'Late Aircraft' END) AS PrimaryDelayCause FROM flight_records
