"""The Gold tables: what is written, what is set aside, and runs that a failed check stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import star
from contrail.plans import model_jobs, star_reports, warehouse

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def flights(spark, data_root):
    found = spark.read.parquet(os.path.join(data_root, "odd", "flight_records.parquet"))
    return found.unionByName(found.limit(1).withColumn("FlightDate", F.lit(None).cast("date")))


@pytest.fixture(scope="module")
def gold(spark, flights, tmp_path_factory):
    """A folder with Gold, written over the table of an earlier run, and the row counts that the run reported."""
    folder = str(tmp_path_factory.mktemp("gold"))
    spark.range(3).selectExpr("id", "1999 Year", "1 Month").write.partitionBy("Year", "Month").parquet(f"{folder}/fact_flights")
    return folder, dict(map(tuple, warehouse.silver_to_gold(spark, flights, folder).collect()))


def rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_gold_is_built_from_dated_flights(spark, flights, gold, tmp_path):
    folder, counts = gold
    flights.where("FlightDate is not null").write.parquet(f"{tmp_path}/flight_records.parquet")
    assert set(counts) == {*warehouse.GOLD_TABLES, warehouse.QUARANTINE}
    assert counts["fact_flights"] + counts[warehouse.QUARANTINE] == flights.count()
    aside = spark.read.parquet(f"{folder}/{warehouse.QUARANTINE}")
    assert_same_rows(rows(aside, flights.columns), rows(flights.where("FlightDate is null"), flights.columns))
    for name in warehouse.GOLD_TABLES:
        want = getattr(model_jobs if name == "ml_dataset" else star_reports, name)(spark, str(tmp_path))
        found, expected = rows(spark.read.parquet(f"{folder}/{name}"), want.columns), rows(want, want.columns)
        assert counts[name] == len(expected) > 0
        assert_same_rows(found, expected)


def test_gold_tables_are_found_by_name_and_partition(spark, flights, gold):
    folder, counts = gold
    assert dict(map(tuple, warehouse.register_gold(spark, folder, "gold_test").collect())).items() <= counts.items()
    month = flights.where("FlightDate is not null").groupBy("Year", "Month").count().orderBy("Year", "Month").first()
    found = spark.table("gold_test.fact_flights").where(f"Year = {month.Year} and Month = {month.Month}")
    assert found.count() == month["count"]


def test_a_failed_check_writes_no_gold_table(spark, flights, tmp_path, monkeypatch):
    whole = star.fact_flights
    monkeypatch.setattr(star, "fact_flights", lambda base: whole(base).where("Distance > 300"))
    with pytest.raises(Exception, match="does not match input row count"):
        warehouse.silver_to_gold(spark, flights, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == [warehouse.QUARANTINE]


def test_flights_are_shuffled_before_gold_columns_are_derived(flights):
    tables = warehouse.build_gold(flights.where("FlightDate is not null"))
    for name in warehouse.FLIGHT_TABLES:
        plan = tables[name]._jdf.queryExecution().optimizedPlan().toString()
        above, shuffle, below = plan.partition("RebalancePartitions")
        assert shuffle and "sha2" in above and "sha2" not in below.partition("RelationV2")[0].partition("Join")[0]
