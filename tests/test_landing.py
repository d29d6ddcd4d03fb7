"""Landing new data: incremental monthly figures, ZIP archives, quarantine and published views."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from contrail.functions.schema import FLIGHT_COLUMNS
from contrail.operators import repair
from contrail.sources import archives, quarantine
from contrail.sources.tables import read_table
from contrail.streaming import flight_history, route_months
from contrail.streaming.upsert import META


def month_files(folder: str) -> dict[str, set[str]]:
    """Names of the data files per table and month below FOLDER."""
    return {os.path.relpath(path, folder): {f for f in files if f.endswith(".parquet")}
            for path, _, files in os.walk(folder) if "YearMonth=" in path}


def test_a_correction_counts_once_and_a_late_old_version_never(spark, tmp_path):
    def batch(*versions):
        rows = [("2024-05-03", "AA", 7, "AAA", "BBB", 900, f"2024-06-{day:02} 00:00:00", "f.csv", delay, int(delay >= 15), 0, 0)
                for day, delay in versions]
        names = "FlightDate Marketing_Airline_Network Flight_Number_Marketing_Airline Origin Dest CRSDepTime".split()
        return spark.createDataFrame(rows, names + META + route_months.COUNTED).selectExpr(
            "date(FlightDate) FlightDate", *names[1:2], "int(Flight_Number_Marketing_Airline) Flight_Number_Marketing_Airline",
            "Origin", "Dest", "int(CRSDepTime) CRSDepTime", "timestamp(_ingested_at) _ingested_at", "_source_file",
            *(f"int({c}) {c}" for c in route_months.COUNTED))

    table = str(tmp_path)
    assert route_months.land(spark, batch((5, 40)), table) == ["2024-05"]
    assert route_months.land(spark, batch((9, 10)), table) == ["2024-05"]
    assert route_months.land(spark, batch((1, 99), (5, 40)), table) == []
    figures = route_months.read_figures(spark, table).collect()
    assert [(r.TotalFlights, r.OnTimeFlights, r.AvgArrivalDelay) for r in figures] == [(1, 1, 10.0)]


def pack(path, name: str, header: list[str], rows: list[list[str]], mark: str = "") -> None:
    text = io.StringIO(newline="")
    csv.writer(text, quoting=csv.QUOTE_ALL).writerows([header, *rows])
    with zipfile.ZipFile(path, "w") as packed:
        packed.writestr("readme.html", "<p>not data</p>")
        packed.writestr(name, (mark + text.getvalue()).encode())


def test_archive_without_a_required_column_fails(tmp_path):
    pack(tmp_path / "a.zip", "a.csv", ["Origin", "Year"], [["AAA", "2024"]])
    with pytest.raises(ValueError, match="a.csv.*Dest"):
        list(archives.member_batches(f"file:{tmp_path}/a.zip", "a.csv", ["Origin", "Dest"]))


def test_a_later_file_of_the_same_time_replaces_a_version(spark, tmp_path):
    """Delays 5, 5, 9 arrive; then the second of them turns out to be 7 in a later file of its landing time."""
    def batch(*rows):
        typed = {c: F.lit(None).cast(flight_history.HISTORY_SCHEMA[c].dataType) for c in FLIGHT_COLUMNS}
        table = spark.createDataFrame(rows, "day int, _source_file string, delay int")
        return table.select(*[(F.col("delay") if c == "ArrDelay" else v).alias(c) for c, v in typed.items()],
                            F.make_timestamp(F.lit(2024), F.lit(6), "day", F.lit(0), F.lit(0), F.lit(0)).alias("_ingested_at"), "_source_file")

    def versions():
        rows = flight_history.read_versions(spark, str(tmp_path)).orderBy("version").collect()
        return [(r.version, r.ArrDelay, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]

    flight_history.land(spark, batch((1, "a", 5), (2, "b", 5)), str(tmp_path))
    assert versions() == [(1, 5, 1, None)]
    flight_history.land(spark, batch((3, "c", 9)), str(tmp_path))
    assert versions() == [(1, 5, 1, 3), (2, 9, 3, None)]
    flight_history.land(spark, batch((2, "c", 7)), str(tmp_path))
    assert versions() == [(1, 5, 1, 2), (2, 7, 2, 3), (3, 9, 3, None)]


def test_repaired_flights_need_no_more_repair(spark, data_root):
    once = repair.repair_missing_values(read_table(spark, os.path.join(data_root, "odd"), "flight_records"))
    assert not once.where("size(repaired) > 0").isEmpty()
    assert repair.repair_missing_values(once.drop("repaired")).where("size(repaired) > 0").isEmpty()
