"""Profiling, data-quality and operational-analytics jobs over a folder of flight tables.

Each job takes (spark, base_dir) and applies one operator to
``base_dir/flight_records.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import analytics as an
from contrail.operators import cleaning
from contrail.operators import profiling as pr
from contrail.sources.tables import read_flights


def _job(operator: Callable[[DataFrame], DataFrame], name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return operator(read_flights(spark, base_dir))

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = (operator.__doc__ or name).strip().splitlines()[0]
    return job


# Cleaning
dedupe_flights = _job(cleaning.dedupe_flights, "dedupe_flights")
standardize_values = _job(cleaning.standardize_values, "standardize_values")
fill_cause_minutes = _job(cleaning.fill_causes, "fill_cause_minutes")

# Profiling and data quality
schema_profile = _job(pr.schema_profile, "schema_profile")
null_profile = _job(pr.null_profile, "null_profile")
cardinality_profile = _job(pr.cardinality_profile, "cardinality_profile")
approx_cardinality_profile = _job(pr.approx_cardinality_profile, "approx_cardinality_profile")
distinct_values = _job(pr.distinct_values, "distinct_values")
top_values = _job(pr.top_values, "top_values")
numeric_summary = _job(pr.numeric_summary, "numeric_summary")
positive_summary = _job(pr.positive_summary, "positive_summary")
distribution_shape = _job(pr.distribution_shape, "distribution_shape")
delay_histogram = _job(pr.histogram, "delay_histogram")
iqr_outliers = _job(pr.iqr_outliers, "iqr_outliers")
outlier_rows = _job(pr.outlier_rows, "outlier_rows")
pair_correlations = _job(pr.pair_correlations, "pair_correlations")
correlation_matrix = _job(pr.correlation_matrix, "correlation_matrix")
candidate_key_check = _job(pr.candidate_key_check, "candidate_key_check")
duplicate_keys = _job(pr.duplicate_keys, "duplicate_keys")
duplicate_rows = _job(pr.duplicate_rows, "duplicate_rows")
null_by_status = _job(pr.null_by_status, "null_by_status")
unexplained_nulls = _job(pr.unexplained_nulls, "unexplained_nulls")
delay_flag_violations = _job(pr.delay_flag_violations, "delay_flag_violations")
range_violations = _job(pr.range_violations, "range_violations")
cause_sum_violations = _job(pr.cause_sum_violations, "cause_sum_violations")
unattributed_delays = _job(pr.unattributed_delays, "unattributed_delays")
date_coverage = _job(pr.date_coverage, "date_coverage")
one_way_airports = _job(pr.one_way_airports, "one_way_airports")
target_balance = _job(pr.target_balance, "target_balance")

# Operational analytics
route_unreliability = _job(an.route_unreliability, "route_unreliability")
directional_gap = _job(an.directional_gap, "directional_gap")
distance_band_summary = _job(an.distance_band_summary, "distance_band_summary")
airline_month_pivot = _job(an.airline_month_pivot, "airline_month_pivot")
completion_rate = _job(an.completion_rate, "completion_rate")
carrier_role_gap = _job(an.carrier_role_gap, "carrier_role_gap")
same_carrier_flights = _job(an.same_carrier_flights, "same_carrier_flights")
traffic_volume = _job(an.traffic_volume, "traffic_volume")
busiest_pairs = _job(an.busiest_pairs, "busiest_pairs")
origin_delay_ranking = _job(an.origin_delay_ranking, "origin_delay_ranking")
status_split = _job(an.status_split, "status_split")
state_dashboard = _job(an.state_dashboard, "state_dashboard")
airport_delay_balance = _job(an.airport_delay_balance, "airport_delay_balance")
airport_dominant_cause = _job(an.airport_dominant_cause, "airport_dominant_cause")
airline_otp = _job(an.airline_otp, "airline_otp")
hub_reliability = _job(an.hub_reliability, "hub_reliability")
airline_year_trend = _job(an.airline_year_trend, "airline_year_trend")
weekday_season_pivot = _job(an.weekday_season_pivot, "weekday_season_pivot")
yearly_summary = _job(an.yearly_summary, "yearly_summary")
monthly_summary = _job(an.monthly_summary, "monthly_summary")
quarterly_summary = _job(an.quarterly_summary, "quarterly_summary")
weekday_summary = _job(an.weekday_summary, "weekday_summary")
airline_summary = _job(an.airline_summary, "airline_summary")
origin_summary = _job(an.origin_summary, "origin_summary")
route_summary = _job(an.route_summary, "route_summary")
cause_totals = _job(an.cause_totals, "cause_totals")
cause_incidence = _job(an.cause_incidence, "cause_incidence")
attributed_flights_by_year = _job(an.attributed_flights_by_year, "attributed_flights_by_year")
cause_severity_by_weekday = _job(an.cause_severity_by_weekday, "cause_severity_by_weekday")
daily_delay_trend = _job(an.daily_delay_trend, "daily_delay_trend")
worst_days = _job(an.worst_days, "worst_days")
hourly_profile = _job(an.hourly_profile, "hourly_profile")
departure_punctuality = _job(an.departure_punctuality, "departure_punctuality")
network_kpis = _job(an.network_kpis, "network_kpis")
operations_kpis = _job(an.operations_kpis, "operations_kpis")
operator_and_place_delay_ranking = _job(an.place_delay_ranking, "operator_and_place_delay_ranking")
route_delay_trend = _job(an.route_delay_trend, "route_delay_trend")
airport_congestion = _job(an.airport_congestion, "airport_congestion")


def route_delay_ranking(spark: SparkSession, base_dir: str, min_flights: int = 500) -> DataFrame:
    """Directed routes with at least MIN_FLIGHTS flights ranked by mean arrival delay."""
    return an.delay_ranking(read_flights(spark, base_dir), ["Origin", "Dest"], "ArrDelay",
                            min_flights=min_flights)


def carrier_delay_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing carriers ranked by mean arrival delay."""
    flights = read_flights(spark, base_dir).where(F.col("Marketing_Airline_Network").isNotNull())
    return an.delay_ranking(flights, ["Marketing_Airline_Network"], "ArrDelay")
