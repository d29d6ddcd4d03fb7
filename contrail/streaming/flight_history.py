"""Every delivered version of each flight, with the time in which it was the valid one.

The table keeps one row per flight and landing time, partitioned by the month of the flight.
A row that repeats the one before it is kept too, but is no version: a later file of the same
landing time may still replace the row before.  A batch is merged into the months of its
flights.  Months to which it brings nothing new keep their files, so landing a batch again
changes nothing, and the versions don't depend on how the rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.schema import BUSINESS_KEY, FLIGHT_COLUMNS, flight_schema
from contrail.sources.tables import shared_dir
from contrail.streaming.month_tables import MONTH, months_of, rewrite_months, stored, within
from contrail.streaming.upsert import META

C = F.col
VALUES = [c for c in FLIGHT_COLUMNS if c not in BUSINESS_KEY]
VALIDITY = ["version", "valid_from", "valid_to"]
HISTORY_SCHEMA = T.StructType([
    *flight_schema(), T.StructField("_ingested_at", T.TimestampType()), T.StructField("_source_file", T.StringType()),
    T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField(MONTH, T.StringType())])


def with_validity(rows: DataFrame) -> DataFrame:
    """Number the versions of each flight and end each one where the next begins; all three are NULL on repetitions."""
    key = Window.partitionBy(*BUSINESS_KEY).orderBy("_ingested_at")
    values = F.struct(*VALUES)
    new = (F.row_number().over(key) == 1) | ~values.eqNullSafe(F.lag(values).over(key))
    begins = F.when(C("new"), C("_ingested_at"))
    later = key.rowsBetween(1, Window.unboundedFollowing)
    return (rows.withColumn("new", new)
            .withColumns({"version": F.when(C("new"), F.count_if("new").over(key)).cast("int"), "valid_from": begins,
                          "valid_to": F.when(C("new"), F.min(begins).over(later))}).drop("new"))


def land(spark: SparkSession, batch: DataFrame, table_dir: str) -> list[str | None]:
    """Add the typed flights of BATCH, with their landing time and file, to the history; returns the months written.

    Of rows of one flight and landing time the one with the greatest file name counts, then
    the one with the greatest values.
    """
    shared_dir(spark)
    landed = batch.select(*FLIGHT_COLUMNS, *META, F.date_format("FlightDate", "yyyy-MM").alias(MONTH))
    known = stored(spark, table_dir, HISTORY_SCHEMA).where(within(months_of(landed))).select(*landed.columns)
    row = F.struct("_source_file", *VALUES)
    merged = (landed.withColumn("landed", F.lit(True)).unionByName(known.withColumn("landed", F.lit(False)))
              .groupBy(*BUSINESS_KEY, "_ingested_at", MONTH)
              .agg(F.max(row).alias("row"), F.max(F.when(~C("landed"), row)).alias("before"))
              .checkpoint())  # the stored rows it was read from are replaced below
    changed = months_of(merged.where(~C("row").eqNullSafe(C("before"))))
    if changed:
        rows = merged.where(within(changed)).select(*BUSINESS_KEY, "_ingested_at", MONTH, "row.*")
        rewrite_months(with_validity(rows).select(*HISTORY_SCHEMA.names), table_dir)
    return changed


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions; those valid at a time T have valid_from <= T and a later or no valid_to."""
    return stored(spark, table_dir, HISTORY_SCHEMA).where(C("version").isNotNull()).select(*FLIGHT_COLUMNS, *VALIDITY)
