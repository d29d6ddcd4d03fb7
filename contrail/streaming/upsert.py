"""Keep only the latest delivered version of each flight in the typed layer.

The table is partitioned by the year of the key's FlightDate, so every version
of a key lives in one partition.  A merge reads only the partitions the batch
touches, keeps per key the version with the greatest (_ingested_at,
_source_file, remaining columns) with a grouped ``max`` reduced map-side, cuts
the lineage with ``checkpoint()`` in the shared checkpoint folder, and
overwrites exactly those partitions.  Taking a maximum is idempotent and
order-free, so re-merging a batch changes nothing and any batching gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.schema import BUSINESS_KEY, FLIGHT_COLUMNS
from contrail.sources.tables import shared_dir

C = F.col
META = ["_ingested_at", "_source_file"]
PART = "_key_year"


def latest_versions(rows: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """One row per key: the latest _ingested_at, then the greatest _source_file."""
    rest = [c for c in rows.columns if c not in key and c not in META]
    best = F.max(F.struct(*[C(c) for c in META + rest])).alias("_v")
    g = rows.groupBy(*key).agg(best)
    return g.select(*[C(c) if c in key else C(f"_v.{c}").alias(c) for c in rows.columns])


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str, first: bool = False) -> None:
    """Merge typed rows (35 columns + _ingested_at, _source_file) into the table at TABLE_DIR."""
    shared_dir(spark)
    cols = FLIGHT_COLUMNS + META
    incoming = batch.select(*cols).withColumn(PART, F.year("FlightDate"))
    if first:
        merged = latest_versions(incoming)
    else:
        years = [r[0] for r in incoming.select(PART).distinct().collect()]
        existing = spark.read.parquet(table_dir)
        touched = F.lit(False)
        if any(y is None for y in years):
            touched = touched | C(PART).isNull()
        known = [y for y in years if y is not None]
        if known:
            touched = touched | C(PART).isin(known)
        current = existing.where(touched).select(*cols, PART)
        merged = latest_versions(current.unionByName(incoming))
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(table_dir))


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*FLIGHT_COLUMNS, *META)
