SELECT *, (CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay)::INT AS cause_sum,
  (CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay - ArrDelay)::INT AS difference
FROM flight_records WHERE ArrDelay > 0 AND abs(CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay - ArrDelay) > 1
