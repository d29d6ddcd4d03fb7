"""Physical plans: filters reach the Parquet scan, scans read only needed columns, bounded
sides are broadcast, and relational jobs run without Python workers."""

from __future__ import annotations

import contextlib
import io

import pytest

from contrail.plans.catalog import job


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, sf0001):
    text = plan(job("unexplained_nulls")(spark, sf0001))
    assert "IsNull(ArrDelay)" in text and "EqualTo(Cancelled,0)" in text and "EqualTo(Diverted,0)" in text
    text = plan(job("history_scores")(spark, sf0001))
    assert "LessThanOrEqual(FlightDate,2023-12-31)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(job("dim_route")(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("TaxiIn" not in s and "CarrierDelay" not in s for s in schemas)


def test_bounded_top_k_is_broadcast(spark, sf0001):
    assert "BroadcastExchange" in plan(job("hub_reliability")(spark, sf0001))
    assert "BroadcastExchange" in plan(job("airline_kpi_summary")(spark, sf0001))


@pytest.mark.parametrize("name", ["dim_airline", "dim_airport", "airline_kpi_summary", "delay_mart",
                                  "reliability_mart", "cardinality_profile", "traffic_volume",
                                  "airline_year_route_reliability", "validate_requests", "history_scores",
                                  "dedupe_flights"])
def test_no_python_workers(spark, sf0001, name):
    text = plan(job(name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
