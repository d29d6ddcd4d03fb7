WITH mth AS (SELECT Year, Month, Marketing_Airline_Network AS code, concat_ws('-', Origin, Dest) AS route, concat_ws('-', OriginState, DestState) AS statepair,
        count(*) AS t, count_if(coalesce(ArrDel15 = 0, false)) AS o, count_if(coalesce(ArrDel15 = 1, false)) AS dl, count_if(coalesce(Cancelled = 1, false)) AS c,
        count_if(coalesce(Diverted = 1, false)) AS v, count_if(coalesce((Cancelled = 0 AND Diverted = 0), false)) AS cp,
        round((CASE WHEN (count(ArrDelay)) = 0 THEN NULL ELSE sign(sum(ArrDelay)) * ((abs((sum(ArrDelay))::HUGEINT) * 200 + (count(ArrDelay))) // (2 * (count(ArrDelay))::HUGEINT)) / 100.0 END) * 100)::BIGINT AS ah, round((CASE WHEN (count(DepDelay)) = 0 THEN NULL ELSE sign(sum(DepDelay)) * ((abs((sum(DepDelay))::HUGEINT) * 200 + (count(DepDelay))) // (2 * (count(DepDelay))::HUGEINT)) / 100.0 END) * 100)::BIGINT AS dh
      FROM flight_records GROUP BY 1, 2, 3, 4, 5),
y AS (SELECT Year AS year, code AS airlinecode, route, statepair, sum(t)::BIGINT AS totalflights, sum(o)::BIGINT AS ontimeflights,
        sum(dl)::BIGINT AS delayedflights, sum(c)::BIGINT AS cancelledflights, sum(v)::BIGINT AS divertedflights,
        sum(cp)::BIGINT AS completedflights, sum(ah) AS ahs, count(ah) AS ahn, sum(dh) AS dhs, count(dh) AS dhn
      FROM mth GROUP BY 1, 2, 3, 4),
s AS (SELECT *, coalesce((CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(100 * (ontimeflights)) * ((abs((100 * (ontimeflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END), 0.0) AS ontimepercentage, coalesce((CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(100 * (delayedflights)) * ((abs((100 * (delayedflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END), 0.0) AS delayrate,
        coalesce((CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(100 * (cancelledflights)) * ((abs((100 * (cancelledflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END), 0.0) AS cancellationrate, coalesce((CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(100 * (divertedflights)) * ((abs((100 * (divertedflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END), 0.0) AS diversionrate,
        coalesce((CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(100 * (completedflights)) * ((abs((100 * (completedflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END), 0.0) AS completionrate,
        (CASE WHEN (100 * ahn) = 0 THEN NULL ELSE sign(ahs) * ((abs((ahs)::HUGEINT) * 200 + (100 * ahn)) // (2 * (100 * ahn)::HUGEINT)) / 100.0 END) AS avgarrivaldelay, (CASE WHEN (100 * dhn) = 0 THEN NULL ELSE sign(dhs) * ((abs((dhs)::HUGEINT) * 200 + (100 * dhn)) // (2 * (100 * dhn)::HUGEINT)) / 100.0 END) AS avgdeparturedelay,
        (CASE WHEN (totalflights) = 0 THEN NULL ELSE sign(70 * ontimeflights + 20 * (totalflights - cancelledflights) + 10 * (totalflights - divertedflights)) * ((abs((70 * ontimeflights + 20 * (totalflights - cancelledflights) + 10 * (totalflights - divertedflights))::HUGEINT) * 200 + (totalflights)) // (2 * (totalflights)::HUGEINT)) / 100.0 END) AS reliabilityscore
      FROM y)
SELECT year, airlinecode, route, statepair, totalflights, ontimeflights, delayedflights, cancelledflights, divertedflights,
  completedflights, ontimepercentage, delayrate, cancellationrate, diversionrate, completionrate, avgarrivaldelay,
  avgdeparturedelay, reliabilityscore,
  dense_rank() OVER (PARTITION BY airlinecode, year ORDER BY reliabilityscore DESC)::INT AS reliability_rank,
  dense_rank() OVER (PARTITION BY airlinecode, year ORDER BY reliabilityscore ASC)::INT AS bottom_reliability_rank FROM s
