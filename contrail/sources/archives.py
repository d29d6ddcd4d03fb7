"""Landed ZIP archives of wide CSV files, read by header and streamed in batches.

The archives are listed by Spark.  Tasks read the member lists first; the members are
then dealt over all tasks, so several files of one large archive are parsed at a time.
A member is unpacked and parsed as a stream, whatever its size: only the wanted columns
become Arrow batches, and neither an archive nor a CSV file is ever held whole.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.schema import FLIGHT_COLUMNS
from contrail.operators.cleaning import normalize_name
from contrail.sources.bronze import list_files

SOURCE = "_source_file"


def locate(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that a task opens PATH with, and the path within it (local and mounted folders, S3, HDFS, GCS)."""
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def members(archive: str) -> list[str]:
    """Names of the CSV files in an archive."""
    store, path = locate(archive)
    with store.open_input_file(path) as file, zipfile.ZipFile(file) as unpacked:
        return [name for name in unpacked.namelist() if name.lower().endswith(".csv")]


def member_batches(archive: str, member: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The named columns of one CSV file as text, in batches; empty fields are NULL.

    Columns are found by their normalised header names, in any order and among any others.
    A file that lacks one of them is an error.
    """
    store, path = locate(archive)
    with store.open_input_file(path) as file, zipfile.ZipFile(file) as unpacked:
        with unpacked.open(member) as packed:
            text = io.TextIOWrapper(packed, "utf-8-sig", newline="")
            header = [normalize_name(name) for name in next(csv.reader(text), [])]
            has_rows = bool(text.read(1))
        missing = sorted(set(columns) - set(header))
        if missing:
            raise ValueError(f"{member} in {archive} lacks the columns {missing}")
        if not has_rows:
            return
        with unpacked.open(member) as packed:
            yield from pa.csv.open_csv(
                packed, pa.csv.ReadOptions(column_names=header, skip_rows=1, use_threads=False),
                pa.csv.ParseOptions(newlines_in_values=True),
                pa.csv.ConvertOptions(include_columns=columns, column_types=dict.fromkeys(columns, pa.string()),
                                      null_values=[""], strings_can_be_null=True))


def read_archives(spark: SparkSession, root: str, columns: list[str] = FLIGHT_COLUMNS) -> DataFrame:
    """All rows of the CSV files in the ZIP archives below ROOT: COLUMNS as text, and the name of their file.

    Other members and other files give no rows.
    """
    archives = list_files(spark, root).where(F.lower("path").endswith(".zip")).select("path")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                names = members(archive)
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(names), pa.string()),
                                                  pa.array(names, pa.string())], ["archive", "member"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member in zip(*(column.to_pylist() for column in batch.columns)):
                for rows in member_batches(archive, member, columns):
                    source = pa.array([member] * rows.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays([*rows.columns, source], [*columns, SOURCE])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: the names are too small to size tasks by
    found = archives.mapInArrow(listed, "archive string, member string").repartition(tasks, "archive", "member")
    return found.mapInArrow(parsed, ", ".join(f"`{c}` string" for c in [*columns, SOURCE]))
