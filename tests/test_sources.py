"""Reading archives, landed feeds and tables that change between two runs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from contrail.plans import star_reports
from contrail.streaming.ingest import with_row_hash


def test_results_follow_a_replaced_table(spark, sf0001, tmp_path):
    flights = pq.read_table(os.path.join(sf0001, "flight_records.parquet"))

    def airlines() -> list:
        return sorted(map(tuple, star_reports.dim_airline(spark, str(tmp_path)).collect()), key=str)

    pq.write_table(flights, tmp_path / "flight_records.parquet")
    before = airlines()
    (tmp_path / "new.parquet").write_bytes(b"")
    pq.write_table(flights.slice(0, 500), tmp_path / "new.parquet")
    os.replace(tmp_path / "new.parquet", tmp_path / "flight_records.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "flight_records.parquet"))
    assert airlines() != before
    assert spark._jsc.getPersistentRDDs().isEmpty()


def test_rows_one_microsecond_apart_differ(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = pa.table({"_ingested_at": pa.array([at, at + dt.timedelta(microseconds=1), at], pa.timestamp("us", "UTC"))})
    assert with_row_hash(spark.createDataFrame(rows)).select("_row_sha").distinct().count() == 2
