"""Reading stored tables and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Path of table NAME in a folder of Parquet tables (NAME.parquet, file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst pushes filters and prunes columns into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed 35-column flight table."""
    return read_table(spark, base_dir, "flight_records")


def table_version(table: DataFrame) -> str:
    """Short text that changes when a file of TABLE is added, removed or replaced."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return f"{files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0:x}".replace("-", "n")


def feed_id(feed: DataFrame) -> str:
    """Short text that names a growing table by its oldest file: new files leave it as it is."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")
    return feed.agg(F.sha2(F.coalesce(F.to_json(F.min(file)), F.lit("")), 256)).first()[0][:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at PATH, in any store that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan a written layer (Silver or Gold) with partition discovery; schema merging stays off."""
    return spark.read.option("mergeSchema", "false").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage cuts.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which on
    a cluster names shared storage every executor can reach.  A local session
    without one gets a fresh private folder; on a cluster its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="contrail-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder that outlives the session; Spark gives each session a new folder within it."""
    return shared_dir(spark).rstrip("/").rsplit("/", 1)[0]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of JOB inside the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def read_lookup(spark: SparkSession, path: str, schema) -> DataFrame:
    """A headed CSV lookup with a declared schema; empty numeric fields read as NULL."""
    return spark.read.option("header", True).option("emptyValue", None).schema(schema).csv(path)
