"""Model, scoring and history laws on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import training
from contrail.plans import model_jobs


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return model_jobs.train_delay_model(spark, sf0001).collect()


def test_train_reports_both_splits(spark, sf0001, trained):
    flights = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    labelled = training.labelled(flights)
    for r in trained:
        year = 2024 if r.split == "Validation" else 2025
        assert r.rows == labelled.where(F.year("FlightDate") == year).count()
        assert 0 <= r.accuracy <= 1 and 0 <= r.delayed_recall <= 1


def longest_method(df) -> int:
    """Bytes of the longest Java method that Spark generates for DF; Java leaves those over 8000 uncompiled."""
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_shapley_sums_up_before_it_shuffles(spark, sf0001, trained):
    plan = model_jobs.shapley_attribution(spark, sf0001, samples=1)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan.partition("Exchange hashpartitioning")[2]


def test_importances_are_a_distribution(spark, sf0001, trained):
    imp = model_jobs.feature_importance(spark, sf0001).collect()
    assert all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1) < 1e-4
    assert len({r.feature for r in imp}) == len(imp)
    assert sorted(r.importance_rank for r in imp) == list(range(1, len(imp) + 1))


def test_scores_are_probabilities(spark, sf0001, trained):
    for r in model_jobs.score_flights(spark, sf0001).collect():
        assert abs(r.prob_ontime + r.prob_delayed - 1) < 1e-9
        assert r.prediction == (1 if r.prob_delayed > r.prob_ontime else 0)


def test_roundtrip_identical(spark, sf0001, trained):
    r = model_jobs.model_roundtrip(spark, sf0001).first()
    assert r.mismatches == 0 and r.rows_scored > 0


def test_request_scores(spark, sf0001, trained):
    out = model_jobs.score_delay_requests(spark, sf0001).collect()
    requests = spark.read.parquet(f"{sf0001}/delay_requests.parquet").count()
    assert len(out) == requests
    for r in out:
        if r.status == "ok":
            assert abs(r.delay_probability + r.ontime_probability - 100) <= 0.011
            assert r.confidence == max(r.delay_probability, r.ontime_probability)
            assert r.risk_tier == ("Low Risk" if r.delay_probability < 15 else
                                   "Medium Risk" if r.delay_probability < 25 else "High Risk")
        else:
            assert r.delay_probability is None


def test_recommendations_exclude_requested_airline(spark, sf0001):
    req = {r.request_id: (r.airline or "").strip().upper()
           for r in spark.read.parquet(f"{sf0001}/delay_requests.parquet").collect()}
    for job in (model_jobs.recommend_route_airlines, model_jobs.recommend_network_airlines):
        rows = job(spark, sf0001).collect()
        per = {}
        for r in rows:
            assert r.carrier != req[r.request_id]
            per.setdefault(r.request_id, []).append(r.rec_rank)
        assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per.values())


def test_history_ignores_outcomes_after_training_end(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    later = F.coalesce(F.col("FlightDate") > F.lit("2023-12-31").cast("date"), F.lit(False))
    shuffled = flights.withColumns({
        "ArrDelay": F.when(later, F.lit(500)).otherwise(F.col("ArrDelay")),
        "Cancelled": F.when(later, F.lit(1)).otherwise(F.col("Cancelled"))})
    a = training.history_scores(flights)
    b = training.history_scores(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_select_and_refit_is_consistent(spark, sf0001):
    rows = model_jobs.select_and_refit(spark, sf0001).collect()
    assert rows and all(r.kept == (r.screening_importance > 0.01) for r in rows)
    assert len({r.refit_auc for r in rows}) == 1


def test_retraining_compares_both_models_on_the_same_flights(spark, sf0001, trained):
    current, retrained = model_jobs.retrain_delay_model(spark, sf0001).orderBy("model").collect()
    quality = {r.split: r for r in trained}["Test"]
    flights = training.labelled(spark.read.parquet(f"{sf0001}/flight_records.parquet"))
    assert current.scored_rows == retrained.scored_rows == quality.rows
    assert math.isclose(current.auc, quality.auc, abs_tol=0.001)
    assert current.train_rows == flights.where("FlightDate <= '2023-12-31'").count()
    assert retrained.train_rows == flights.where("FlightDate <= '2024-12-31'").count()
    assert current.better != retrained.better and retrained.better == (retrained.auc > current.auc)
