"""Stored tables partitioned by month, of which an update reads and writes only the months it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.tables import path_exists

C = F.col
MONTH = "YearMonth"


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def rewrite_months(table: DataFrame, path: str) -> None:
    """Replace the months that TABLE has rows of; all other months keep their files."""
    (table.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


def months_of(rows: DataFrame) -> list[str | None]:
    """Distinct months of ROWS; as few as the calendar has."""
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


def within(months: list[str | None]) -> Column:
    """Rows of these months, as a filter that skips the folders of all others."""
    named = C(MONTH).isin([m for m in months if m is not None])
    return named | C(MONTH).isNull() if None in months else named
