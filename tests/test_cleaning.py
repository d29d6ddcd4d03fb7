"""Raw-row cleaning: names, projection, casts, checks, de-duplication and value standardising."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions.schema import BUSINESS_KEY, FLIGHT_COLUMNS
from contrail.operators import cleaning, star


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Flight Number", "Departure-Time", " a=b (x);\t"])
    assert cleaning.normalize_names(df).columns == ["Flight_Number", "Departure-Time", "a_b_x"]


def test_project_columns_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, "AA", "JFK")], ["FlightID", "Airline", "origin"])
    assert cleaning.project_columns(df, ["FlightID", "Airline"]).columns == ["FlightID", "Airline"]
    assert cleaning.project_columns(df, ["Origin"]).columns == ["Origin"]
    with pytest.raises(ValueError, match="Dest"):
        cleaning.project_columns(df, ["Dest", "FlightID"])
    assert cleaning.project_columns(df, ["Dest", "FlightID"], strict=False).columns == ["FlightID"]


def test_require_columns_names_missing_sorted(spark):
    df = spark.createDataFrame([(1,)], ["Year"])
    with pytest.raises(ValueError, match=r"\['Dest', 'Origin'\]"):
        cleaning.require_columns(df, ["Year", "Origin", "Dest"])


def test_text_casts(spark):
    # Dirty cells as they arrive in landed files.
    data = [("12.00",), (" 12.00 ",), ("-12.70",), ("7.5",), ("",), ("NA",), ("#VALUE!",), (None,), ("1e3",)]
    df = spark.createDataFrame(data, "x string")
    got = [r[0] for r in df.select(cleaning.text_to_int("x")).collect()]
    assert got == [12, 12, -12, 7, None, None, None, None, 1000]
    dates = ["2024-03-05", "2024-03-05 00:00:00", "2024-02-30", "20240305", "03/05/2024", "n/a", "", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(cleaning.text_to_date("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None, None]


def test_check_non_empty(spark):
    assert cleaning.check_non_empty(spark.createDataFrame([(1,)], "id long"))
    assert not cleaning.check_non_empty(spark.createDataFrame([], "id long"))


def test_fact_check_passes_and_fails(spark):
    keys = star.FACT_KEYS
    schema = ", ".join(f"{k} {'int' if k == 'DateKey' else 'string'}" for k in keys)
    good = spark.createDataFrame([("F1", 20250101, "A1", "O1", "OR1", "DE1", "R1")], schema)
    one = spark.createDataFrame([(1,)], "x int")
    assert star.check_fact(one, good).first().passed is True
    two = spark.createDataFrame([(1,), (2,)], "x int")
    with pytest.raises(Exception, match="does not match"):
        star.check_fact(two, good).collect()
    bad = spark.createDataFrame([(None, 20250101, "A1", "O1", "OR1", "DE1", "R1")], schema)
    with pytest.raises(Exception, match="NULL dimension key"):
        star.check_fact(one, bad).collect()


def _flights(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/flight_records.parquet")


def test_dedupe_is_deterministic_and_complete(spark, sf0001):
    flights = _flights(spark, sf0001)
    a = cleaning.dedupe_flights(flights)
    b = cleaning.dedupe_flights(flights.repartition(7).sortWithinPartitions(F.rand(3)))
    assert a.count() == flights.select(*BUSINESS_KEY).distinct().count()
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    # Every surviving row is an input row.
    assert a.exceptAll(flights).count() == 0
    assert a.columns == FLIGHT_COLUMNS


def test_standardize_values_idempotent(spark, sf0001):
    flights = _flights(spark, sf0001)
    once = cleaning.standardize_values(flights)
    twice = cleaning.standardize_values(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    codes = once.select("Marketing_Airline_Network").distinct().collect()
    assert all(r[0] is None or (r[0] == r[0].strip().upper() and r[0] != "") for r in codes)


def test_standardize_values_rules(spark):
    # Made-up rows with padding, case and empty text.
    df = spark.createDataFrame([(" dl ", "  Lake City, NY ", ""), ("\tAA", "São Paulo", " ")],
                               "Marketing_Airline_Network string, OriginCityName string, Dest string")
    got = [tuple(r) for r in cleaning.standardize_values(df).collect()]
    assert got == [("DL", "Lake City, NY", None), ("AA", "São Paulo", None)]
