"""Star-schema, mart and reporting-view jobs over a folder of flight tables.

Each job takes (spark, base_dir), where base_dir holds ``flight_records.parquet``,
and returns a lazy DataFrame.  Dimensions are derived from the same flights the
report reads, so every result reflects one consistent input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.operators import star, views
from contrail.sources.tables import read_flights

C = F.col


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flights(spark, base_dir)


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights for jobs that return one row per flight."""
    return read_flights(spark, base_dir)


# ------------------------------------------------------------ row features
def clock_features(spark, base_dir):
    """Hour, minute, 'HH:MM' and scheduled duration from the HHMM schedule clocks."""
    df = _rows(spark, base_dir).select("CRSDepTime", "CRSArrTime").withColumns(fx.clock_columns())
    return df.select(
        "CRSDepTime", "CRSArrTime", "DepartureHour", "DepartureMinute", "DepartureTimeHHMM",
        "ArrivalHour", "ArrivalMinute", "ArrivalTimeHHMM",
        fx.scheduled_elapsed(C("DepartureHour"), C("DepartureMinute"), C("ArrivalHour"),
                             C("ArrivalMinute")).alias("ScheduledElapsedTimeMinutes"))


def calendar_period_features(spark, base_dir):
    """Weekend, season, month labels, day periods and peak-hour flag per flight."""
    df = _rows(spark, base_dir).select("Year", "Month", "DayOfWeek", "CRSDepTime", "CRSArrTime")
    dep_hour = fx.clock_parts(C("CRSDepTime"))[0]
    arr_hour = fx.clock_parts(C("CRSArrTime"))[0]
    return df.select(
        "Year", "Month", "DayOfWeek", "CRSDepTime", "CRSArrTime",
        *[v.alias(k) for k, v in fx.calendar_columns().items()],
        fx.day_period(dep_hour).alias("DeparturePeriod"),
        fx.day_period(arr_hour).alias("ArrivalPeriod"),
        fx.peak_hour(dep_hour).alias("PeakHourIndicator"))


def duration_distance_features(spark, base_dir):
    """Total flight time, speed, duration and distance categories per flight."""
    df = _rows(spark, base_dir).select("Distance", "AirTime", "TaxiOut", "TaxiIn")
    return df.withColumns(fx.duration_distance_columns())


def delay_status_features(spark, base_dir):
    """Delay presence flags, performance types, delay category and status per flight."""
    df = _rows(spark, base_dir).select("DepDelay", "ArrDelay", "Cancelled", "Diverted")
    return df.withColumns(fx.delay_status_columns())


def primary_delay_cause(spark, base_dir):
    """Filled cause minutes, their total, and the largest cause per flight."""
    cols = fx.cause_columns()
    return _rows(spark, base_dir).select(*[v.alias(k) for k, v in cols.items()])


def carrier_features(spark, base_dir):
    """Codeshare flag and carrier names and labels for both roles."""
    df = _rows(spark, base_dir).select(
        "Marketing_Airline_Network", "Operating_Airline", "Operated_or_Branded_Code_Share_Partners")
    return df.withColumns(fx.carrier_columns())


def route_region_features(spark, base_dir):
    """Route, state pair, intra-state flag and census regions per flight."""
    df = _rows(spark, base_dir).select("Origin", "Dest", "OriginState", "DestState")
    return df.withColumns({**fx.route_columns(), **fx.region_columns()})


def flight_keys(spark, base_dir):
    """Readable flight key, date key and hashed dimension keys per flight."""
    return _rows(spark, base_dir).select(*[v.alias(k) for k, v in fx.key_columns().items()])


def extended_features(spark, base_dir):
    """Exploratory calendar, air-time and ground-time features per flight."""
    df = _rows(spark, base_dir).select("FlightDate", "AirTime", "Distance", "TaxiOut", "TaxiIn")
    out = df.withColumns(fx.extended_columns())
    return out.select("FlightDate", "WeekOfYear", "MonthName", "DayName", "AirTimeHours",
                      "AirTimeCategory", "DistanceKM", "GroundTime", "LongFlightFlag",
                      "LongHaulFlag", "TaxiDelay")


def gold_base(spark, base_dir):
    """All 35 flight columns plus the 52 derived features."""
    return star.gold_base(_rows(spark, base_dir))


# --------------------------------------------------------------- star schema
def dim_date(spark, base_dir):
    """Date dimension over observed flight dates."""
    return star.dim_date(_flights(spark, base_dir))


def dim_airline(spark, base_dir):
    """Airline dimension with arrival reliability of marketed flights."""
    return star.dim_airline(_flights(spark, base_dir))


def dim_airport(spark, base_dir):
    """Airport dimension with departure and arrival reliability."""
    return star.dim_airport(_flights(spark, base_dir))


def dim_route(spark, base_dir):
    """Route dimension per directed route and state pair."""
    return star.dim_route(_flights(spark, base_dir))


def fact_flights(spark, base_dir):
    """55-column flight fact table."""
    return star.fact_flights(star.gold_base(_rows(spark, base_dir)))


def fact_integrity_check(spark, base_dir):
    """Fact rows against input rows, fact rows with a NULL dimension key, and whether Gold could be built from them all."""
    flights = _flights(spark, base_dir)
    return star.fact_integrity(flights, star.fact_flights(star.gold_base(flights)))


def delay_buckets(spark, base_dir):
    """Arrival-delay band counts per year, month and marketing carrier."""
    return star.delay_buckets(_flights(spark, base_dir))


def delay_contribution(spark, base_dir):
    """Share of each cause and category in its airline-month's delayed flights."""
    return star.delay_contribution(_flights(spark, base_dir))


def delay_mart(spark, base_dir):
    """Delay dashboard mart."""
    flights = _flights(spark, base_dir)
    return star.delay_mart(flights, star.dim_airline(flights))


def reliability_mart(spark, base_dir):
    """Reliability dashboard mart per year, month, airline and route."""
    return star.reliability_mart(_flights(spark, base_dir))


def flights_enriched(spark, base_dir):
    """Fact rows with the attributes and metrics of their airline, airports (both roles) and route."""
    fact = star.fact_flights(star.gold_base(_rows(spark, base_dir)), extra=["StatePair"])
    dims = star.dimensions_from_cube(star.flight_cube(_flights(spark, base_dir)))
    return star.flights_enriched(fact, dims["dim_airline"], dims["dim_airport"], dims["dim_route"])


# ------------------------------------------------------------------ views
def airline_kpi_summary(spark, base_dir):
    """Yearly airline KPIs with all-time reliability metrics."""
    flights = _flights(spark, base_dir)
    return views.airline_kpi_summary(flights, star.dim_airline(flights))


def top20_routes_per_airline_year(spark, base_dir):
    """Each airline's 20 most reliable routes per year."""
    flights = _flights(spark, base_dir)
    return views.top_routes_per_airline_year(flights, star.dim_airline(flights), star.dim_route(flights))


def bottom20_routes_per_airline_year(spark, base_dir):
    """Each airline's 20 least reliable routes per year."""
    flights = _flights(spark, base_dir)
    return views.bottom_routes_per_airline_year(flights, star.dim_airline(flights),
                                                star.dim_route(flights))


def monthly_airline_status_trend(spark, base_dir):
    """Four status rows per airline-month."""
    flights = _flights(spark, base_dir)
    return views.monthly_airline_status_trend(flights, star.dim_airline(flights))


def dim_year(spark, base_dir):
    """Distinct flight years."""
    return views.dim_year(_flights(spark, base_dir))


def dim_airline_slicer(spark, base_dir):
    """Distinct marketing airlines for report slicers."""
    flights = _flights(spark, base_dir)
    return views.dim_airline_slicer(flights, star.dim_airline(flights))


def airline_reliability_status(spark, base_dir):
    """Four status rows per airline-year with a 0-1 score."""
    flights = _flights(spark, base_dir)
    return views.airline_reliability_status(flights, star.dim_airline(flights))


def airline_year_route_reliability(spark, base_dir):
    """Per-year route reliability per airline with dense ranks."""
    return views.airline_year_route_reliability(_flights(spark, base_dir))


def airport_performance_summary(spark, base_dir):
    """Yearly origin-airport performance from the reliability mart."""
    return views.airport_performance_summary(reliability_mart(spark, base_dir))
