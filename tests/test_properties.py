"""Jobs without reference SQL, checked against brute-force Python, round trips and laws."""

from __future__ import annotations

import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.functions.schema import  MEASURE_COLUMNS
from contrail.operators import profiling, training
from contrail.plans import flight_reports, model_jobs
from contrail.streaming import ingest


def pdf(path, table):
    return pd.read_parquet(os.path.join(path, f"{table}.parquet"))


def test_sample_is_reproducible_and_near_fraction(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_records.parquet")
    a = training.sample_rows(flights, 0.1, 42)
    b = training.sample_rows(flights.repartition(5), 0.1, 42)
    n = flights.count()
    got = a.count()
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(flights).count() == 0


def test_sample_splits_large_copy_groups(spark):
    # Made-up table: one row repeated 5,000 times plus 1,000 distinct rows.
    rows = [(1, "HOT")] * 5000 + [(i, "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = training.sample_rows(df, 0.1, 7, chunk=1000).collect()
    hot = sum(1 for r in got if r.v == "HOT")
    assert abs(hot - 500) <= 4 * math.sqrt(450) + 1


def test_stratified_split_shares(spark, sf001):
    out = model_jobs.stratified_split(spark, sf001).collect()
    for r in out:
        assert r.test_rows <= r.rows
        if r.rows >= 1000:
            assert abs(r.test_share - 0.25) <= 0.01
    flights = spark.read.parquet(f"{sf001}/flight_records.parquet")
    again = training.stratified_split(flights.repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out))


def test_histogram_brute_force(spark, sf001):
    got = flight_reports.delay_histogram(spark, sf001).orderBy("bin").collect()
    v = pdf(sf001, "flight_records")["ArrDelay"].dropna().astype(int).to_numpy()
    lo, hi = v.min(), v.max()
    bins = np.minimum((v - lo) * 50 // (hi - lo) + 1, 50)
    counts = np.bincount(bins, minlength=51)[1:]
    assert [r.flight_count for r in got] == counts.tolist()
    assert sum(r.flight_count for r in got) == len(v)


def test_quartiles_within_rank_bound(spark, sf001):
    got = {r.column_name: r for r in flight_reports.numeric_summary(spark, sf001).collect()}
    df = pdf(sf001, "flight_records")
    for c in MEASURE_COLUMNS:
        v = np.sort(df[c].dropna().astype(int).to_numpy())
        n = len(v)
        r = got[c]
        assert r.n == n and r.min == v.min() and r.max == v.max()
        assert math.isclose(r.mean, v.mean(), rel_tol=1e-9)
        for q, val in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            lo_rank = np.searchsorted(v, val, "left")
            hi_rank = np.searchsorted(v, val, "right")
            target = q * n
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1


def test_approx_cardinality_within_bound(spark, sf001):
    got = {r.column_name: r.approx_distinct for r in flight_reports.approx_cardinality_profile(spark, sf001).collect()}
    exact = {r.column_name: r.distinct_count for r in flight_reports.cardinality_profile(spark, sf001).collect()}
    for c, n in got.items():
        assert abs(n - exact[c]) <= 0.15 * exact[c] + 1


def test_correlations_match_numpy(spark, sf001):
    df = pdf(sf001, "flight_records")
    got = {r.feature: r.correlation for r in flight_reports.pair_correlations(spark, sf001).collect()}
    y = df["ArrDelay"].fillna(0).astype(float).to_numpy()
    for f, c in got.items():
        x = df[f].fillna(0).astype(float).to_numpy()
        want = None if x.std() == 0 or y.std() == 0 else np.corrcoef(x, y)[0, 1]
        assert (c is None and want is None) or math.isclose(c, want, rel_tol=1e-9, abs_tol=1e-12)
    mat = {(r.row_feature, r.col_feature): r.correlation for r in flight_reports.correlation_matrix(spark, sf001).collect()}
    full = df[MEASURE_COLUMNS].dropna().astype(float)
    want = full.corr()
    for (a, b), c in mat.items():
        w = want.loc[a, b]
        assert (c is None and (np.isnan(w))) or abs(c - round(w, 3)) < 1e-9 or abs(c - w) <= 0.0005 + 1e-12


def test_distribution_shape_matches_numpy(spark, sf001):
    df = pdf(sf001, "flight_records")
    for r in flight_reports.distribution_shape(spark, sf001).collect():
        v = df[r.column_name].dropna().astype(float).to_numpy()
        assert r.n == len(v)
        assert math.isclose(r.stddev, v.std(ddof=1), rel_tol=1e-9)
        m2 = ((v - v.mean()) ** 2).mean()
        m3 = ((v - v.mean()) ** 3).mean()
        assert (m2 == 0 and r.skewness is None) or math.isclose(r.skewness, m3 / m2 ** 1.5, rel_tol=1e-6)


def test_outliers_consistent_with_fences(spark, sf001):
    df = pdf(sf001, "flight_records")
    for r in flight_reports.iqr_outliers(spark, sf001).collect():
        v = df[r.column_name].dropna().astype(float).to_numpy()
        assert r.iqr == r.q3 - r.q1 and r.upper_fence == r.q3 + 1.5 * r.iqr
        assert r.outlier_count == int(((v < r.lower_fence) | (v > r.upper_fence)).sum())
    top = flight_reports.outlier_rows(spark, sf001).collect()
    fence = [r for r in flight_reports.iqr_outliers(spark, sf001).collect() if r.column_name == "ArrDelay"][0].upper_fence
    want = sorted(df["ArrDelay"].dropna()[df["ArrDelay"].dropna() > fence], reverse=True)[:20]
    assert [r.ArrDelay for r in top] == [int(x) for x in want]
    assert [r.outlier_rank for r in top] == list(range(1, len(top) + 1))


def test_replayed_batch_writes_nothing_twice(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/flight_feed.parquet")
    sink = str(tmp_path / "sink")
    ingest.append_batch(feed, sink)
    first = ingest.read_ingested(spark, sink).count()
    # The same batch delivered again, as after a failure between write and commit.
    ingest.append_batch(feed, sink)
    assert ingest.read_ingested(spark, sink).count() == first == feed.dropDuplicates().count()


@pytest.mark.parametrize("profile", [profiling.duplicate_rows, lambda df: profiling.cardinality_profile(df, ["a", "b"])])
def test_tasks_hold_a_digest_of_each_row(spark, profile):
    df = spark.range(5).select(F.col("id").alias("a"), F.col("id").alias("b"))
    assert "sha2" in profile(df)._jdf.queryExecution().optimizedPlan().toString()


def test_equal_rows_are_told_from_rows_with_the_same_values_elsewhere(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None), ("", "x"), (None, None)], "a string, b string")
    assert tuple(profiling.duplicate_rows(df).first()) == (5, 1, 1, 20.0)
    found = {r.column_name: tuple(r)[1:] for r in profiling.cardinality_profile(df, ["a", "b"]).collect()}
    assert found == {"a": (2, 3, 2), "b": (1, 2, 3), "business_key": (1, 4, 1)}
