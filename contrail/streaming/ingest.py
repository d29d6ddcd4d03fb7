"""Continuous ingestion of landed raw flight rows into the typed layer.

A Structured Streaming query reads newly landed Parquet files and hands each
micro-batch to ``append_batch``, which

* removes exact repeats inside the batch (rows equal in every raw column,
  including the landing time and file) with a grouped aggregate that is reduced
  map-side, so even a huge group of identical copies never lands in one task;
* drops rows already stored, by an anti-join on a content hash against the
  stored rows of the batch's landing-time range (Parquet statistics skip the
  rest);
* casts the rows like the batch job and appends them, partitioned by Year.

Each append is one Spark write, committed all-or-nothing.  The checkpoint keeps
the source offsets; when a stopped or failed query replays its last batch, the
anti-join finds those rows already stored and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.schema import FLIGHT_COLUMNS
from contrail.sources.bronze import to_silver
from contrail.sources.tables import path_exists

C = F.col
META = ["_ingested_at", "_source_file"]
ROW_HASH = "_row_sha"
EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}  # JSON text keeps only milliseconds otherwise


def with_row_hash(raw: DataFrame) -> DataFrame:
    """SHA-256 of the whole raw row (every column, NULLs distinguished from text)."""
    return raw.withColumn(ROW_HASH, F.sha2(F.to_json(F.struct(*[C(f"`{c}`") for c in raw.columns]), EXACT), 256))


def append_batch(batch: DataFrame, sink_dir: str) -> None:
    """De-duplicate one micro-batch, drop rows already stored, cast and append."""
    spark = batch.sparkSession
    keyed = with_row_hash(batch)
    first = [F.first(c).alias(c) for c in keyed.columns if c != ROW_HASH]
    unique = keyed.groupBy(ROW_HASH).agg(*first)
    if path_exists(spark, sink_dir):
        span = unique.agg(F.min("_ingested_at"), F.max("_ingested_at")).first()
        same_time = C("_ingested_at").between(span[0], span[1]) | C("_ingested_at").isNull()
        seen = spark.read.parquet(sink_dir).where(same_time).select(ROW_HASH)
        unique = unique.join(seen, ROW_HASH, "left_anti")
    typed = to_silver(unique, extra=META + [ROW_HASH])
    typed.write.mode("append").partitionBy("Year").parquet(sink_dir)


def start_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True, schema=None) -> StreamingQuery:
    """Start (or resume) the ingestion query from SOURCE_DIR into SINK_DIR."""
    if schema is None:
        probe = spark.read
        if file_pattern:
            probe = probe.option("pathGlobFilter", file_pattern)
        schema = probe.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda batch, _batch_id: append_batch(batch, sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored typed rows in column order."""
    return spark.read.parquet(sink_dir).select(*FLIGHT_COLUMNS, *META)
