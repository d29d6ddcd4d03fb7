"""The ten reporting views published for SQL users.

Each view is computed from the flights and the all-time dimensions.  Flights are
aggregated on codes first and the small aggregates are then joined to the
dimensions, so no flight row is ever joined.  Rankings run over aggregated
route rows partitioned by (Year, airline), and the top-k filter lets Spark apply
its per-partition group limit before the window shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import count_when
from contrail.functions.rounding import pct_or_zero, ratio_round, scaled_int

C = F.col
STATUS_LABELS = ["On-Time Flights", "Delayed Flights", "Cancelled Flights", "Diverted Flights"]


def _airline_attrs(airlines: DataFrame, metrics=()) -> DataFrame:
    return airlines.select(C("AirlineCode").alias("_code"), "AirlineCode", "AirlineName",
                           "AirlineLabel", *metrics)


def _with_airline(grouped: DataFrame, airlines: DataFrame, metrics=()) -> DataFrame:
    """Attach the marketing carrier's dimension attributes to rows grouped by carrier code."""
    return grouped.join(_airline_attrs(airlines, metrics),
                        grouped["Marketing_Airline_Network"] == C("_code"), "left")


def _status_counts() -> list:
    return [
        F.count(F.lit(1)).alias("TotalFlights"),
        count_when(C("ArrDel15") == 0).alias("OnTimeFlights"),
        count_when(C("ArrDel15") == 1).alias("DelayedFlights"),
        count_when(C("Cancelled") == 1).alias("CancelledFlights"),
        count_when(C("Diverted") == 1).alias("DivertedFlights"),
    ]


def airline_kpi_summary(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per year and airline: status counts, distinct active routes and all-time airline metrics."""
    g = (flights.withColumn("Route", fx.route_name(C("Origin"), C("Dest")))
         .groupBy("Year", "Marketing_Airline_Network")
         .agg(*_status_counts(), F.countDistinct("Route").alias("ActiveRoutes")))
    out = _with_airline(g, airlines, ["ReliabilityScore", "OnTimeRate", "CancellationRate",
                                      "DiversionRate"])
    return out.select(
        "Year", "AirlineCode", "AirlineName", "AirlineLabel", "TotalFlights", "OnTimeFlights",
        "DelayedFlights", "CancelledFlights", "DivertedFlights", "ActiveRoutes",
        "ReliabilityScore", "OnTimeRate", "CancellationRate", "DiversionRate")


def _route_ranking(flights: DataFrame, airlines: DataFrame, routes: DataFrame,
                   ascending: bool, k: int) -> DataFrame:
    g = (flights.select("Year", "Month", "Marketing_Airline_Network",
                        fx.route_name(C("Origin"), C("Dest")).alias("Route"),
                        fx.route_name(C("OriginState"), C("DestState")).alias("StatePair"))
         .groupBy("Year", "Marketing_Airline_Network", "Route", "StatePair")
         .agg(F.countDistinct("Month").alias("months")))
    route_dim = routes.select(
        "Route", "StatePair", C("Origin").alias("RouteOrigin"), C("Dest").alias("RouteDestination"),
        "FlightCount", C("AverageDelay").alias("AvgDelay"),
        *[ratio_round(scaled_int(C(r), 4), 10000, 2).alias(r)
          for r in ["OnTimeRate", "CancellationRate", "DiversionRate"]],
        C("ReliabilityScore").alias("RouteReliabilityScore"))
    rows = _with_airline(g.join(route_dim, ["Route", "StatePair"], "left"), airlines)
    rows = rows.withColumn("TotalFlights", (C("months") * C("FlightCount")).cast("bigint"))
    score = C("RouteReliabilityScore").asc() if ascending else C("RouteReliabilityScore").desc()
    w = Window.partitionBy("Year", "AirlineCode").orderBy(
        score, C("TotalFlights").desc(), C("Route").asc(), C("StatePair").asc())
    ranked = rows.withColumn("RouteRank", F.row_number().over(w)).where(C("RouteRank") <= k)
    return ranked.select(
        "Year", "AirlineCode", "AirlineName", "AirlineLabel", "Route", "RouteOrigin",
        "RouteDestination", "StatePair", "TotalFlights", "AvgDelay", "OnTimeRate",
        "CancellationRate", "DiversionRate", "RouteReliabilityScore",
        C("RouteRank").cast("int").alias("RouteRank"))


def top_routes_per_airline_year(flights, airlines, routes, k: int = 20) -> DataFrame:
    """Each airline's k most reliable routes per year by all-time route score."""
    return _route_ranking(flights, airlines, routes, ascending=False, k=k)


def bottom_routes_per_airline_year(flights, airlines, routes, k: int = 20) -> DataFrame:
    """Each airline's k least reliable routes per year by all-time route score."""
    return _route_ranking(flights, airlines, routes, ascending=True, k=k)


def _status_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the four status counts into (FlightStatus, FlightCount) rows, zeros kept."""
    pairs = ", ".join(f"'{label}', {col}" for label, col in zip(
        STATUS_LABELS, ["OnTimeFlights", "DelayedFlights", "CancelledFlights", "DivertedFlights"]))
    return counts.selectExpr(*keys, f"stack(4, {pairs}) as (FlightStatus, FlightCount)")


def monthly_airline_status_trend(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Four status rows per year, month and airline for trend charts."""
    g = flights.groupBy("Year", "Month", "Marketing_Airline_Network").agg(*_status_counts())
    out = _with_airline(g, airlines)
    return _status_rows(out, ["Year", "Month", "AirlineCode", "AirlineName", "AirlineLabel"])


def dim_year(flights: DataFrame) -> DataFrame:
    """Distinct flight years."""
    return flights.select("Year").distinct()


def dim_airline_slicer(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Distinct marketing airlines with dimension name and label."""
    codes = flights.select("Marketing_Airline_Network").distinct()
    return _with_airline(codes, airlines).select("AirlineCode", "AirlineName", "AirlineLabel").distinct()


def dim_flight_status(spark) -> DataFrame:
    """The four status labels used by the status views."""
    return spark.createDataFrame([(s,) for s in STATUS_LABELS], "FlightStatus string")


def airline_reliability_status(flights: DataFrame, airlines: DataFrame,
                               weights=(0.7, 0.2, 0.1)) -> DataFrame:
    """Four status rows per airline-year with a 0-1 score and status rates (4 decimals).

    The score weights are (on-time, 1 - diversion rate, 1 - cancellation rate),
    diversion weighted 0.2 as published.
    """
    g = flights.groupBy("Year", "Marketing_Airline_Network").agg(*_status_counts())
    out = _with_airline(g, airlines, ["OnTimeRate", "CancellationRate", "DiversionRate"])
    ot, cr, dr = (scaled_int(C(c), 4) for c in ["OnTimeRate", "CancellationRate", "DiversionRate"])
    w_ot, w_dr, w_cr = (int(round(w * 10)) for w in weights)
    score = ratio_round(ot * w_ot + (10000 - dr) * w_dr + (10000 - cr) * w_cr, 100000, 4)
    out = out.withColumns({
        "ReliabilityScore": score,
        "r_on": ratio_round(ot, 10000, 4), "r_delay": ratio_round(10000 - ot, 10000, 4),
        "r_cancel": ratio_round(cr, 10000, 4), "r_divert": ratio_round(dr, 10000, 4),
    })
    pairs = ", ".join(f"'{label}', {cnt}, {rate}" for label, cnt, rate in zip(
        STATUS_LABELS, ["OnTimeFlights", "DelayedFlights", "CancelledFlights", "DivertedFlights"],
        ["r_on", "r_delay", "r_cancel", "r_divert"]))
    return out.selectExpr(
        "Year", "AirlineCode", "AirlineName", "AirlineLabel",
        f"stack(4, {pairs}) as (FlightStatus, FlightCount, StatusRate)", "ReliabilityScore",
    ).select("Year", "AirlineCode", "AirlineName", "AirlineLabel", "FlightStatus", "FlightCount",
             "ReliabilityScore", "StatusRate")


def airline_year_route_reliability(flights: DataFrame) -> DataFrame:
    """True per-year route reliability per airline with dense ranks from the top and bottom.

    Mean delays are the unweighted mean over months of each month's mean (itself
    rounded to 2 decimals); rounded monthly values are carried as exact
    hundredths so the second average is exact too.
    """
    keys = ["Year", "Marketing_Airline_Network", "Route", "StatePair"]
    monthly = (flights.select(
        "Year", "Month", "Marketing_Airline_Network", "ArrDel15", "Cancelled", "Diverted",
        "ArrDelay", "DepDelay",
        fx.route_name(C("Origin"), C("Dest")).alias("Route"),
        fx.route_name(C("OriginState"), C("DestState")).alias("StatePair"))
        .groupBy(*keys, "Month").agg(
            *_status_counts(),
            count_when(fx.is_completed()).alias("CompletedFlights"),
            F.sum("ArrDelay").alias("arr_s"), F.count("ArrDelay").alias("arr_n"),
            F.sum("DepDelay").alias("dep_s"), F.count("DepDelay").alias("dep_n"))
        .withColumns({
            "arr_h": scaled_int(ratio_round(C("arr_s"), C("arr_n"), 2), 2),
            "dep_h": scaled_int(ratio_round(C("dep_s"), C("dep_n"), 2), 2)}))
    counts = ["TotalFlights", "OnTimeFlights", "DelayedFlights", "CancelledFlights",
              "DivertedFlights", "CompletedFlights"]
    y = monthly.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum("arr_h").alias("arr_hs"), F.count("arr_h").alias("arr_hn"),
        F.sum("dep_h").alias("dep_hs"), F.count("dep_h").alias("dep_hn"))
    t = C("TotalFlights").cast("decimal(38,0)")
    score = ratio_round(C("OnTimeFlights").cast("decimal(38,0)") * 70
                        + (t - C("CancelledFlights")) * 20 + (t - C("DivertedFlights")) * 10, t, 2)
    out = y.select(
        C("Year").alias("year"), C("Marketing_Airline_Network").alias("airlinecode"),
        C("Route").alias("route"), C("StatePair").alias("statepair"),
        *[C(c).cast("bigint").alias(c.lower()) for c in counts],
        pct_or_zero(C("OnTimeFlights"), C("TotalFlights")).alias("ontimepercentage"),
        pct_or_zero(C("DelayedFlights"), C("TotalFlights")).alias("delayrate"),
        pct_or_zero(C("CancelledFlights"), C("TotalFlights")).alias("cancellationrate"),
        pct_or_zero(C("DivertedFlights"), C("TotalFlights")).alias("diversionrate"),
        pct_or_zero(C("CompletedFlights"), C("TotalFlights")).alias("completionrate"),
        ratio_round(C("arr_hs"), C("arr_hn") * 100, 2).alias("avgarrivaldelay"),
        ratio_round(C("dep_hs"), C("dep_hn") * 100, 2).alias("avgdeparturedelay"),
        score.alias("reliabilityscore"))
    part = Window.partitionBy("airlinecode", "year")
    return out.withColumns({
        "reliability_rank": F.dense_rank().over(part.orderBy(C("reliabilityscore").desc())).cast("int"),
        "bottom_reliability_rank": F.dense_rank().over(part.orderBy(C("reliabilityscore").asc())).cast("int"),
    })


def airport_performance_summary(mart: DataFrame) -> DataFrame:
    """Per year and origin airport: flight-weighted scores and rates from the reliability mart.

    Dimension metrics repeat on every mart row, so the summed departure and
    arrival counts are mart-row weighted, as the dashboard defines them.
    """
    dep_n, arr_n = C("OriginDepartureFlightCount"), C("OriginArrivalFlightCount")

    def weighted(metric, count):
        return F.sum(C(metric) * count)

    g = mart.groupBy("Year", "OriginAirportKey", C("OriginAirportCode"), "OriginCity",
                     "OriginState", "OriginRegion").agg(
        F.sum(dep_n).alias("DepartureFlights"), F.sum(arr_n).alias("ArrivalFlights"),
        weighted("OriginDepartureReliabilityScore", dep_n).alias("_dep_score"),
        weighted("OriginArrivalReliabilityScore", arr_n).alias("_arr_score"),
        weighted("OriginDepartureOnTimeRate", dep_n).alias("_dep_ot"),
        weighted("OriginArrivalOnTimeRate", arr_n).alias("_arr_ot"),
        weighted("OriginDepartureCancellationRate", dep_n).alias("_dep_cr"),
        weighted("OriginDepartureDiversionRate", dep_n).alias("_dep_dr"),
        F.avg("OriginAverageArrivalDelay").alias("_avg_arr"),
        *[F.sum(c).alias(c) for c in ["TotalFlights", "OnTimeFlights", "DelayedFlights",
                                      "CancelledFlights", "DivertedFlights"]])
    dep, arr = C("DepartureFlights"), C("ArrivalFlights")
    both = dep + arr
    return g.select(
        "Year", "OriginAirportKey", "OriginAirportCode", "OriginCity", "OriginState", "OriginRegion",
        "DepartureFlights", "ArrivalFlights",
        F.round(F.try_divide(C("_dep_score"), dep), 2).alias("DepartureReliabilityScore"),
        F.round(F.try_divide(C("_arr_score"), arr), 2).alias("ArrivalReliabilityScore"),
        F.round(F.try_divide(C("_dep_score") + C("_arr_score"), both), 2).alias("OverallReliabilityScore"),
        F.round(F.try_divide(C("_dep_ot"), dep), 4).alias("DepartureOnTimeRate"),
        F.round(F.try_divide(C("_arr_ot"), arr), 4).alias("ArrivalOnTimeRate"),
        F.round(F.try_divide(C("_dep_ot") + C("_arr_ot"), both), 4).alias("OverallOnTimeRate"),
        F.round(F.try_divide(C("_dep_cr"), dep), 4).alias("DepartureCancellationRate"),
        F.round(F.try_divide(C("_dep_dr"), dep), 4).alias("DepartureDiversionRate"),
        F.round(C("_avg_arr"), 2).alias("AvgArrivalDelay"),
        "TotalFlights", "OnTimeFlights", "DelayedFlights", "CancelledFlights", "DivertedFlights",
        ratio_round(C("OnTimeFlights"), C("TotalFlights"), 4).alias("OnTimeRate"),
        ratio_round(C("DelayedFlights"), C("TotalFlights"), 4).alias("DelayRate"),
        ratio_round(C("CancelledFlights"), C("TotalFlights"), 4).alias("CancellationRate"),
        ratio_round(C("DivertedFlights"), C("TotalFlights"), 4).alias("DiversionRate"),
    )
