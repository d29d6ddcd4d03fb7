SELECT count_if(Distance <= 0) AS distance_nonpositive, count_if(AirTime < 0) AS air_time_negative,
  count_if(AirTime <= 0) AS air_time_nonpositive, count_if(TaxiOut < 0) AS taxi_out_negative, count_if(TaxiIn < 0) AS taxi_in_negative,
  count_if((Cancelled IS NOT NULL AND Cancelled NOT IN (0, 1))) AS cancelled_bad, count_if((Diverted IS NOT NULL AND Diverted NOT IN (0, 1))) AS diverted_bad,
  count_if((DepDel15 IS NOT NULL AND DepDel15 NOT IN (0, 1)) OR (ArrDel15 IS NOT NULL AND ArrDel15 NOT IN (0, 1))) AS del15_bad, count_if(FlightDate IS NULL) AS null_flight_date,
  count_if((CRSDepTime IS NOT NULL AND NOT (CRSDepTime = 2400 OR (CRSDepTime >= 0 AND CRSDepTime // 100 BETWEEN 0 AND 23 AND CRSDepTime % 100 BETWEEN 0 AND 59))) OR (CRSArrTime IS NOT NULL AND NOT (CRSArrTime = 2400 OR (CRSArrTime >= 0 AND CRSArrTime // 100 BETWEEN 0 AND 23 AND CRSArrTime % 100 BETWEEN 0 AND 59)))) AS clock_bad FROM flight_records
