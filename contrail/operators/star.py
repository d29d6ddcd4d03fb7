"""Star schema: row features, dimensions, fact table and dashboard marts.

Design notes for scale:
* Dimensions aggregate the flights first (partial aggregation on the map side,
  so a hub airport or a dominant carrier never concentrates rows in one task)
  and only then join the small aggregates to each other.
* Every dimension metric and mart measure is a sum of additive counters over
  a grouped "flight cube" (one row per key combination), persisted once: a
  dimension job scans the flights once, and the Gold build and the reliability
  mart derive all three dimensions and the mart facts from one scan.
* SHA-256 keys of codes are computed on the grouped rows, not per flight,
  wherever the fact row itself is not needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.lookups import airline_label, airline_name, region
from contrail.functions.measures import count_when, reliability_score
from contrail.functions.rounding import mean_round, pct_or_zero, ratio_round
from contrail.functions.schema import FLIGHT_COLUMNS
from contrail.operators.joins import attach, materialize

C = F.col


# ------------------------------------------------------------------ gold base
def gold_base(flights: DataFrame) -> DataFrame:
    """The 35 flight columns plus the 52 derived schedule, route, delay, status and key features.

    One output row per input row.  The features are plain expressions layered in
    three projections, which Catalyst collapses into one codegen stage.
    """
    missing = sorted(set(FLIGHT_COLUMNS) - set(flights.columns))
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    df = flights.select(*FLIGHT_COLUMNS)
    df = df.withColumns(fx.clock_columns())
    df = df.withColumns({
        "ScheduledElapsedTimeMinutes": fx.scheduled_elapsed(
            C("DepartureHour"), C("DepartureMinute"), C("ArrivalHour"), C("ArrivalMinute")),
        **fx.calendar_columns(),
        "DeparturePeriod": fx.day_period(C("DepartureHour")),
        "ArrivalPeriod": fx.day_period(C("ArrivalHour")),
        "PeakHourIndicator": fx.peak_hour(C("DepartureHour")),
        **fx.route_columns(),
        **fx.duration_distance_columns(),
        **fx.delay_status_columns(),
        **fx.cause_columns(),
        **fx.carrier_columns(),
        **fx.region_columns(),
    })
    return df.withColumns(fx.key_columns())


def fact_flights(base: DataFrame, extra: list[str] = ()) -> DataFrame:
    """55-column fact: seven dimension keys, partition columns and per-flight measures; EXTRA columns may follow."""
    return base.select(
        "FlightKey", "DateKey", "MarketingAirlineKey", "OperatingAirlineKey",
        "OriginAirportKey", "DestAirportKey", "RouteKey", "Year", "Month", "FlightDate",
        "Flight_Number_Marketing_Airline", "Operated_or_Branded_Code_Share_Partners",
        "CRSDepTime", "CRSArrTime", "ScheduledElapsedTimeMinutes", "DepartureHour",
        "ArrivalHour", "DeparturePeriod", "ArrivalPeriod", "PeakHourIndicator",
        "WeekendIndicator", "SeasonIndicator", "Distance", "AirTime", "TaxiOut", "TaxiIn",
        "DepDelay", "ArrDelay", "DepDel15", "ArrDel15", "HasDepDelay", "HasArrDelay",
        "ArrDelayNullExceptionFlag", "Cancelled", "Diverted", "CompletedFlightFlag",
        "FlightStatus", "DelayCategory", "DeparturePerformanceType", "ArrivalPerformanceType",
        "DistanceCategory", "FlightDurationCategory", "FlightTimeCompleteFlag",
        "TotalFlightTimeMinutes", "AverageFlightSpeedMph", "CarrierDelay", "WeatherDelay",
        "NASDelay", "SecurityDelay", "LateAircraftDelay", "PrimaryDelayCause",
        "TotalRecordedCauseDelay", "DelayCauseFlag", "CodeshareFlag", "IntraStateRouteFlag", *extra,
    )


FACT_KEYS = ["FlightKey", "DateKey", "MarketingAirlineKey", "OperatingAirlineKey",
             "OriginAirportKey", "DestAirportKey", "RouteKey"]


def fact_integrity(flights: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: expected rows, fact rows, fact rows with a NULL key, and whether all is well."""
    any_null = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | C(k).isNull()
    none = F.lit(None).cast("bigint")
    expected = flights.agg(F.count(F.lit(1)).alias("expected_rows")).select(
        "expected_rows", none.alias("actual_rows"), none.alias("null_key_rows"))
    actual = fact.agg(F.count(F.lit(1)).alias("actual_rows"),
                      F.count_if(any_null).alias("null_key_rows")).select(
        none.alias("expected_rows"), "actual_rows", "null_key_rows")
    # Two one-row aggregates stacked and folded into one row.
    out = expected.unionByName(actual).agg(
        *[F.max(c).alias(c) for c in ["expected_rows", "actual_rows", "null_key_rows"]])
    return out.withColumn(
        "passed", (C("actual_rows") == C("expected_rows")) & (C("null_key_rows") == 0))


def check_fact(flights: DataFrame, fact: DataFrame) -> DataFrame:
    """The integrity row, failing the job when executed if a condition does not hold.

    The failure is raised inside the plan (``raise_error``), so the check stays
    lazy and runs in the same job as whatever consumes it; the message names
    the failed condition.
    """
    report = fact_integrity(flights, fact)
    count_ok = C("actual_rows") == C("expected_rows")
    keys_ok = C("null_key_rows") == 0
    message = F.concat_ws(
        "; ",
        F.when(~count_ok, F.format_string("fact row count %d does not match input row count %d",
                                          C("actual_rows"), C("expected_rows"))),
        F.when(~keys_ok, F.format_string("%d fact rows have a NULL dimension key",
                                         C("null_key_rows"))))
    return report.withColumn(
        "passed", F.when(count_ok & keys_ok, F.lit(True)).otherwise(F.raise_error(message)))


# ------------------------------------------------------------------ dim_date
def dim_date(flights: DataFrame) -> DataFrame:
    """One row per observed DateKey (gaps are not filled); a NULL date forms one extra row."""
    parts = F.min(F.struct("Year", "Quarter", "Month", "DayofMonth", "DayOfWeek")).alias("p")
    grouped = (flights.groupBy(fx.date_key(C("FlightDate")).alias("DateKey"))
               .agg(F.min("FlightDate").alias("FlightDate"), parts))
    return grouped.select(
        "DateKey", "FlightDate", "p.Year", "p.Quarter", "p.Month", "p.DayofMonth", "p.DayOfWeek",
        fx.weekend(C("p.DayOfWeek")).alias("WeekendIndicator"),
        fx.season(C("p.Month")).alias("SeasonIndicator"),
        fx.year_month_text(C("p.Year"), C("p.Month")).alias("YearMonth"),
    )


# ------------------------------------------------------------- flight cube
CUBE_KEYS = ["Year", "Month", "Marketing_Airline_Network", "Operating_Airline",
             "Origin", "OriginCityName", "OriginState", "OriginStateName",
             "Dest", "DestCityName", "DestState", "DestStateName"]
SUMMED = ["ArrDelay", "DepDelay", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
          "LateAircraftDelay"]


def _counter_exprs() -> dict:
    arr_ok = fx.is_completed() & C("ArrDelay").isNotNull()
    dep_ok = (C("Cancelled") == 0) & C("DepDelay").isNotNull()
    exprs = {
        "n": F.count(F.lit(1)),
        "a_on": count_when(arr_ok & (C("ArrDelay") <= 15)), "a_den": count_when(arr_ok),
        "d_on": count_when(dep_ok & (C("DepDelay") <= 15)), "d_den": count_when(dep_ok),
        "cancelled": count_when(C("Cancelled") == 1), "diverted": count_when(C("Diverted") == 1),
        "ot15": count_when(C("ArrDel15") == 0), "dl15": count_when(C("ArrDel15") == 1),
        "completed": count_when(fx.is_completed()),
    }
    exprs.update({f"s_{c}": F.sum(c) for c in SUMMED})
    exprs.update({f"c_{c}": F.count(c) for c in SUMMED})
    return exprs


COUNTER_NAMES = (["n", "a_on", "a_den", "d_on", "d_den", "cancelled", "diverted", "ot15", "dl15",
                  "completed"] + [f"s_{c}" for c in SUMMED] + [f"c_{c}" for c in SUMMED])
AIRLINE_COUNTERS = ["n", "a_on", "a_den", "cancelled", "diverted"]
ROUTE_COUNTERS = AIRLINE_COUNTERS + ["s_ArrDelay", "c_ArrDelay"]
AIRPORT_COUNTERS = ROUTE_COUNTERS + ["d_on", "d_den"]


def flight_counters(names: list[str] | None = None) -> list:
    """Additive per-group counters from which every dimension metric and mart measure follows."""
    exprs = _counter_exprs()
    return [exprs[k].alias(k) for k in (names or COUNTER_NAMES)]


def summed(names=COUNTER_NAMES) -> list:
    return [F.sum(c).alias(c) for c in names]


def flight_cube(flights: DataFrame, keys: list[str] = CUBE_KEYS, counters: list[str] | None = None) -> DataFrame:
    """Counters per key combination (by default month, carrier pair and airport pair), persisted.

    One scan and one shuffle of the flights; every dimension and the reliability
    mart are then sums over this table, which has one row per distinct key
    combination (map-side partial aggregation absorbs hubs and big carriers).
    COUNTERS limits the computed counters, so the scan reads only their columns.
    """
    cube = materialize(flights.groupBy(*keys).agg(*flight_counters(counters)))
    return cube


def _airline_dim(cube: DataFrame) -> DataFrame:
    marketed = (cube.where(C("Marketing_Airline_Network").isNotNull())
                .groupBy(C("Marketing_Airline_Network").alias("AirlineCode"))
                .agg(*summed(["n", "a_on", "a_den", "cancelled", "diverted"])))
    codes = (cube.select(F.explode(F.array("Marketing_Airline_Network", "Operating_Airline"))
                         .alias("AirlineCode"))
             .where(C("AirlineCode").isNotNull()).distinct())
    return codes.join(marketed, "AirlineCode", "left").select(
        F.sha2(C("AirlineCode"), 256).alias("AirlineKey"), "AirlineCode",
        airline_name(C("AirlineCode")).alias("AirlineName"),
        airline_label(C("AirlineCode")).alias("AirlineLabel"),
        F.coalesce(C("n"), F.lit(0)).cast("bigint").alias("FlightCount"),
        ratio_round(C("a_on"), C("a_den"), 4).alias("OnTimeRate"),
        ratio_round(C("cancelled"), C("n"), 4).alias("CancellationRate"),
        ratio_round(C("diverted"), C("n"), 4).alias("DiversionRate"),
        reliability_score(C("a_on"), C("a_den"), C("cancelled"), C("diverted"), C("n")).alias("ReliabilityScore"),
    )


def _airport_dim(cube: DataFrame) -> DataFrame:
    departures = cube.groupBy(C("Origin").alias("AirportCode")).agg(
        F.sum("n").alias("d_n"), F.sum("d_on").alias("d_on"), F.sum("d_den").alias("d_den"),
        F.sum("cancelled").alias("d_cancelled"), F.sum("diverted").alias("d_diverted"))
    arrivals = cube.groupBy(C("Dest").alias("AirportCode")).agg(
        F.sum("n").alias("a_n"), F.sum("a_on").alias("a_on"), F.sum("a_den").alias("a_den"),
        F.sum("s_ArrDelay").alias("a_delay_sum"), F.sum("c_ArrDelay").alias("a_delay_n"))
    roles = cube.select(F.explode(F.array(
        F.struct(C("Origin").alias("code"), C("OriginCityName").alias("city"),
                 C("OriginState").alias("state"), C("OriginStateName").alias("state_name")),
        F.struct(C("Dest").alias("code"), C("DestCityName").alias("city"),
                 C("DestState").alias("state"), C("DestStateName").alias("state_name")),
    )).alias("r")).select("r.*").where(C("code").isNotNull())
    attrs = roles.groupBy(C("code").alias("AirportCode")).agg(
        F.min("city").alias("CityName"), F.min("state").alias("StateCode"),
        F.min("state_name").alias("StateName"))
    arr_present = C("a_n").isNotNull()
    return (attrs.join(departures, "AirportCode", "left").join(arrivals, "AirportCode", "left").select(
        F.sha2(C("AirportCode"), 256).alias("AirportKey"),
        "AirportCode", "CityName", "StateCode", "StateName", region(C("StateCode")).alias("Region"),
        F.coalesce(C("d_n"), F.lit(0)).cast("bigint").alias("DepartureFlightCount"),
        F.coalesce(C("a_n"), F.lit(0)).cast("bigint").alias("ArrivalFlightCount"),
        ratio_round(C("d_on"), C("d_den"), 4).alias("DepartureOnTimeRate"),
        ratio_round(C("a_on"), C("a_den"), 4).alias("ArrivalOnTimeRate"),
        ratio_round(C("d_cancelled"), C("d_n"), 4).alias("DepartureCancellationRate"),
        ratio_round(C("d_diverted"), C("d_n"), 4).alias("DepartureDiversionRate"),
        ratio_round(C("a_delay_sum"), C("a_delay_n"), 2).alias("AverageArrivalDelay"),
        reliability_score(C("d_on"), C("d_den"), C("d_cancelled"), C("d_diverted"), C("d_n"))
        .alias("DepartureReliabilityScore"),
        F.when(arr_present, F.coalesce(
            ratio_round(C("a_on").cast("decimal(38,0)") * 100, C("a_den"), 2), F.lit(0.0)))
        .alias("ArrivalReliabilityScore"),
    ))


def _route_dim(cube: DataFrame) -> DataFrame:
    routes = cube.select(
        fx.route_name(C("Origin"), C("Dest")).alias("Route"), "Origin", "Dest",
        fx.route_name(C("OriginState"), C("DestState")).alias("StatePair"), *ROUTE_COUNTERS)
    g = routes.groupBy("Route", "Origin", "Dest", "StatePair").agg(*summed(ROUTE_COUNTERS))
    return g.select(
        F.sha2(C("Route"), 256).alias("RouteKey"), "Route", "Origin", "Dest", "StatePair",
        C("n").cast("bigint").alias("FlightCount"),
        ratio_round(C("s_ArrDelay"), C("c_ArrDelay"), 2).alias("AverageDelay"),
        ratio_round(C("a_on"), C("a_den"), 4).alias("OnTimeRate"),
        ratio_round(C("cancelled"), C("n"), 4).alias("CancellationRate"),
        ratio_round(C("diverted"), C("n"), 4).alias("DiversionRate"),
        reliability_score(C("a_on"), C("a_den"), C("cancelled"), C("diverted"), C("n")).alias("ReliabilityScore"),
    )


def dimensions_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """Airline, airport and route dimensions as sums over a flight cube."""
    return {"dim_airline": _airline_dim(cube), "dim_airport": _airport_dim(cube), "dim_route": _route_dim(cube)}


# ------------------------------------------------------------ dimensions
AIRPORT_KEYS = ["Origin", "OriginCityName", "OriginState", "OriginStateName",
                "Dest", "DestCityName", "DestState", "DestStateName"]


def dim_airline(flights: DataFrame) -> DataFrame:
    """Carriers of either role with the arrival reliability of the flights they market."""
    return _airline_dim(flight_cube(flights, ["Marketing_Airline_Network", "Operating_Airline"],
                                    AIRLINE_COUNTERS))


def dim_airport(flights: DataFrame) -> DataFrame:
    """Airports of either role with attributes, departure and arrival reliability."""
    return _airport_dim(flight_cube(flights, AIRPORT_KEYS, AIRPORT_COUNTERS))


def dim_route(flights: DataFrame) -> DataFrame:
    """One row per directed route and state pair with arrival reliability."""
    return _route_dim(flight_cube(flights, ["Origin", "Dest", "OriginState", "DestState"], ROUTE_COUNTERS))


def assert_unique(df: DataFrame, keys: list[str], name: str) -> None:
    """Raise ValueError when KEYS do not identify rows of DF."""
    dupes = df.groupBy(*keys).count().where(C("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"{name}: key {keys} is not unique")


# ------------------------------------------------------------------ marts
def _status_counts() -> list:
    return [
        F.count(F.lit(1)).alias("TotalFlights"),
        count_when(C("ArrDel15") == 0).alias("OnTimeFlights"),
        count_when(C("ArrDel15") == 1).alias("DelayedFlights"),
        count_when(C("Cancelled") == 1).alias("CancelledFlights"),
        count_when(C("Diverted") == 1).alias("DivertedFlights"),
    ]


MEAN_MEASURES = [("ArrDelay", "AvgArrivalDelay"), ("DepDelay", "AvgDepartureDelay"),
                 ("CarrierDelay", "AvgCarrierDelay"), ("WeatherDelay", "AvgWeatherDelay"),
                 ("NASDelay", "AvgNASDelay"), ("SecurityDelay", "AvgSecurityDelay"),
                 ("LateAircraftDelay", "AvgLateAircraftDelay")]


def delay_buckets(flights: DataFrame, keys=("Year", "Month", "Marketing_Airline_Network")) -> DataFrame:
    """Counts of ArrDelay in [0,15), [15,30), [30,60), [60,120), [120,inf); early and NULL in none."""
    a = C("ArrDelay")
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("TotalFlights"),
        count_when((a >= 0) & (a < 15)).alias("Delay_0_15"),
        count_when((a >= 15) & (a < 30)).alias("Delay_15_30"),
        count_when((a >= 30) & (a < 60)).alias("Delay_30_60"),
        count_when((a >= 60) & (a < 120)).alias("Delay_60_120"),
        count_when(a >= 120).alias("Delay_120_Plus"),
    )


def delay_contribution(flights: DataFrame) -> DataFrame:
    """Each (primary cause, delay category) group's share of its airline-month's delayed flights."""
    keys = ["Year", "Month", "Marketing_Airline_Network"]
    g = (flights.select(*keys, "ArrDel15", "ArrDelay", *[c for c, _ in fx.CAUSE_NAMES])
         .withColumns({"PrimaryDelayCause": fx.cause_columns()["PrimaryDelayCause"],
                       "DelayCategory": fx.delay_category(C("ArrDelay"))})
         .groupBy(*keys, "PrimaryDelayCause", "DelayCategory")
         .agg(count_when(C("ArrDel15") == 1).alias("DelayedFlights")))
    # The window runs over already aggregated rows: at most causes x categories per airline-month.
    total = F.sum("DelayedFlights").over(Window.partitionBy(*keys))
    return g.withColumn("DelayContributionPercent", pct_or_zero(C("DelayedFlights"), total))


def _mart_rows(flights: DataFrame, extra: dict) -> DataFrame:
    cols = ["Year", "Month", "Marketing_Airline_Network", "ArrDel15", "Cancelled", "Diverted",
            *[src for src, _ in MEAN_MEASURES]]
    return flights.select(*cols, *[v.alias(k) for k, v in extra.items()])


def delay_mart(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Dashboard mart per year, month, airline, primary cause, delay category and season.

    Flights are grouped on the carrier code; its SHA-256 key and the airline
    names are attached to the grouped rows.
    """
    keys = ["Year", "Month", "Marketing_Airline_Network", "PrimaryDelayCause", "DelayCategory",
            "SeasonIndicator"]
    rows = _mart_rows(flights, {
        "PrimaryDelayCause": fx.cause_columns()["PrimaryDelayCause"],
        "DelayCategory": fx.delay_category(C("ArrDelay")), "SeasonIndicator": fx.season(C("Month"))})
    a = C("ArrDelay")
    g = rows.groupBy(*keys).agg(
        *_status_counts(),
        *[F.sum(src).alias(f"_s_{src}") for src, _ in MEAN_MEASURES],
        *[F.count(src).alias(f"_n_{src}") for src, _ in MEAN_MEASURES],
        count_when((a >= 0) & (a < 15)).alias("Delay_0_15"),
        count_when((a >= 15) & (a < 30)).alias("Delay_15_30"),
        count_when((a >= 30) & (a < 60)).alias("Delay_30_60"),
        count_when((a >= 60) & (a < 120)).alias("Delay_60_120"),
        count_when(a >= 120).alias("Delay_120_Plus"),
    )
    # The share window runs over grouped rows: causes x categories x seasons per airline-month.
    window = Window.partitionBy("Year", "Month", "Marketing_Airline_Network")
    out = g.select(
        "Year", "Month", "Marketing_Airline_Network",
        fx.hash_key(C("Marketing_Airline_Network")).alias("MarketingAirlineKey"),
        "PrimaryDelayCause", "DelayCategory", "SeasonIndicator",
        "TotalFlights", "OnTimeFlights", "DelayedFlights", "CancelledFlights", "DivertedFlights",
        *[ratio_round(C(f"_s_{src}"), C(f"_n_{src}"), 2).alias(name) for src, name in MEAN_MEASURES],
        *[F.coalesce(C(f"_s_{src}"), F.lit(0)).cast("bigint").alias(f"{src}Minutes")
          for src in ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]],
        F.coalesce(C("_s_ArrDelay"), F.lit(0)).cast("bigint").alias("TotalArrivalDelayMinutes"),
        F.coalesce(C("_s_DepDelay"), F.lit(0)).cast("bigint").alias("TotalDepartureDelayMinutes"),
        "Delay_0_15", "Delay_15_30", "Delay_30_60", "Delay_60_120", "Delay_120_Plus",
        fx.year_month_text(C("Year"), C("Month")).alias("YearMonth"),
        pct_or_zero(C("DelayedFlights"), C("TotalFlights")).alias("DelayRate"),
        pct_or_zero(C("OnTimeFlights"), C("TotalFlights")).alias("OnTimePercentage"),
        pct_or_zero(C("CancelledFlights"), C("TotalFlights")).alias("CancellationRate"),
        pct_or_zero(C("DivertedFlights"), C("TotalFlights")).alias("DiversionRate"),
        pct_or_zero(C("DelayedFlights"), F.sum("DelayedFlights").over(window))
        .alias("DelayContributionPercent"),
    )
    airlines = materialize(airlines)
    names = airlines.select(C("AirlineCode").alias("Marketing_Airline_Network"), "AirlineCode",
                            "AirlineName", "AirlineLabel")
    return attach(out, names, "Marketing_Airline_Network", "left", stored=True).drop(
        "Marketing_Airline_Network")


def reliability_mart(flights: DataFrame, airlines: DataFrame | None = None, airports: DataFrame | None = None,
                     routes: DataFrame | None = None, cube: DataFrame | None = None) -> DataFrame:
    """Mart per year, month, marketing airline and route, carrying all-time dimension metrics.

    Measures come from the flight cube (one scan of the flights); when no
    dimensions are given they are summed from the same cube.  Keys are hashed
    and the dimension lookups joined on grouped rows, one per group instead of
    one per flight.
    """
    keys = ["Year", "Month", "Marketing_Airline_Network", "Route", "StatePair", "Origin", "Dest"]
    cube = cube if cube is not None else flight_cube(flights)
    g = (cube.select(*CUBE_KEYS, fx.route_name(C("Origin"), C("Dest")).alias("Route"),
                     fx.route_name(C("OriginState"), C("DestState")).alias("StatePair"), *COUNTER_NAMES)
         .groupBy(*keys).agg(*summed()))
    causes = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    facts = g.select(
        *keys,
        fx.hash_key(C("Marketing_Airline_Network")).alias("MarketingAirlineKey"),
        F.sha2(C("Route"), 256).alias("RouteKey"),
        fx.hash_key(C("Origin")).alias("OriginAirportKey"), fx.hash_key(C("Dest")).alias("DestAirportKey"),
        C("n").alias("TotalFlights"), C("ot15").alias("OnTimeFlights"), C("dl15").alias("DelayedFlights"),
        C("cancelled").alias("CancelledFlights"), C("diverted").alias("DivertedFlights"),
        C("completed").alias("CompletedFlights"),
        *[ratio_round(C(f"s_{src}"), C(f"c_{src}"), 2).alias(name) for src, name in MEAN_MEASURES],
        *[F.coalesce(C(f"s_{c}"), F.lit(0)).cast("bigint").alias(f"{c}Minutes") for c in causes],
        pct_or_zero(C("dl15"), C("n")).alias("DelayRate"),
        pct_or_zero(C("ot15"), C("n")).alias("OnTimePercentage"),
        pct_or_zero(C("cancelled"), C("n")).alias("CalculatedCancellationRate"),
        pct_or_zero(C("diverted"), C("n")).alias("CalculatedDiversionRate"),
        pct_or_zero(C("completed"), C("n")).alias("CompletionRate"),
        fx.year_month_text(C("Year"), C("Month")).alias("YearMonth"),
    )
    if airlines is None:
        dims = dimensions_from_cube(cube)
        airlines, airports, routes = dims["dim_airline"], dims["dim_airport"], dims["dim_route"]
    airlines = materialize(airlines)
    airports = materialize(airports)
    routes = materialize(routes)
    airline_dim = airlines.select(
        C("AirlineCode").alias("Marketing_Airline_Network"), "AirlineCode", "AirlineName", "AirlineLabel",
        *[C(c).alias(f"Airline{c}") for c in ["FlightCount", "OnTimeRate", "CancellationRate",
                                               "DiversionRate", "ReliabilityScore"]])
    route_dim = routes.select(
        "Route", "StatePair",
        *[C(c).alias(f"Route{c}") for c in ["FlightCount", "AverageDelay", "OnTimeRate",
                                             "CancellationRate", "DiversionRate", "ReliabilityScore"]])
    airport_metrics = ["DepartureFlightCount", "ArrivalFlightCount", "DepartureOnTimeRate",
                       "ArrivalOnTimeRate", "DepartureCancellationRate", "DepartureDiversionRate",
                       "AverageArrivalDelay", "DepartureReliabilityScore", "ArrivalReliabilityScore"]

    def airport_side(prefix: str, code: str) -> DataFrame:
        return airports.select(
            C("AirportCode").alias(code), C("AirportCode").alias(f"{prefix}AirportCode"),
            C("CityName").alias(f"{prefix}City"), C("StateName").alias(f"{prefix}State"),
            C("StateCode").alias(f"{prefix}StateCode"), C("Region").alias(f"{prefix}Region"),
            *[C(m).alias(f"{prefix}{m}") for m in airport_metrics])

    out = attach(facts, airline_dim, "Marketing_Airline_Network", "left", stored=True)
    out = attach(out, route_dim, ["Route", "StatePair"], "left", stored=True)
    out = attach(out, airport_side("Origin", "Origin"), "Origin", "left", stored=True)
    out = attach(out, airport_side("Dest", "Dest"), "Dest", "left", stored=True)
    return out.drop("Marketing_Airline_Network", "Origin", "Dest")


def flights_enriched(fact: DataFrame, airlines: DataFrame, airports: DataFrame,
                     routes: DataFrame) -> DataFrame:
    """Every fact row with all attributes and metrics of its airline, origin, destination and route.

    FACT carries the row's StatePair besides its own columns: a route that is filed under
    two state pairs has a dimension row, and metrics, for each of them.  The airport
    dimension plays both roles.  Dimensions are stored once, so Spark knows their size.
    """
    def metrics(dimension: DataFrame, prefix: str, but: list[str]) -> list[Column]:
        return [C(c).alias(f"{prefix}{c}") for c in dimension.columns if c not in but]

    places = {"AirportCode": "AirportCode", "CityName": "City", "StateName": "State", "StateCode": "StateCode", "Region": "Region"}
    names = ["AirlineCode", "AirlineName", "AirlineLabel"]
    ends = ["RouteKey", "Route", "Origin", "Dest", "StatePair"]
    airports = materialize(airports)
    out = attach(fact, airlines.select(C("AirlineKey").alias("MarketingAirlineKey"), *names,
                                       *metrics(airlines, "Airline", ["AirlineKey", *names])), "MarketingAirlineKey")
    for role in ["Origin", "Dest"]:
        side = airports.select(C("AirportKey").alias(f"{role}AirportKey"),
                               *[C(c).alias(f"{role}{name}") for c, name in places.items()],
                               *metrics(airports, role, ["AirportKey", *places]))
        out = attach(out, side, f"{role}AirportKey", stored=True)
    route = routes.select("RouteKey", "StatePair", "Route", C("Origin").alias("RouteOrigin"), C("Dest").alias("RouteDestination"),
                          *metrics(routes, "Route", ends))
    return attach(out, route, ["RouteKey", "StatePair"])
