"""Shared pieces of the text operators: the word pattern, hash sampling and staged tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.tables import new_output_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Texts differ in length, so a number of rows does not limit what a task and its Python worker hold at a time.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, the shuffle files of a query are deleted as soon as it has ended."""
    return _set(spark, FREE_SHUFFLES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write DF to a new folder of the shared work area and read it back.

    The table is computed once however often it is used, and later stages restart
    from files every executor can reach when an executor is lost.  Rows go to Python
    workers in batches of a few megabytes.
    """
    path = new_output_dir(df.sparkSession, name)
    with _set(df.sparkSession, FREE_SHUFFLES | SMALL_BATCHES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """About MAX_ROWS rows of DF (all of them when it has fewer), chosen by the hash of KEYS."""
    rows = df.count()
    if rows <= max_rows:
        return df
    share = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return df.where(share < max_rows / rows)


def fold_of(key: Column, folds: int = 5) -> Column:
    """Stable fold number of a key: crc32 of its text modulo FOLDS; a missing key has no fold (NULL)."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def free_name(df: DataFrame, wanted: str) -> str:
    """WANTED, or WANTED with underscores added until no column of DF has that name."""
    taken = {c.lower() for c in df.columns}
    return next(n for i in itertools.count() if (n := wanted + "_" * i).lower() not in taken)


def add_columns(documents: DataFrame, text: str, added: str, compute: Callable[[list[str | None]], list[pa.Array]],
                rows: int = 500) -> DataFrame:
    """DOCUMENTS with the columns ADDED (a schema string) that COMPUTE makes from column TEXT.

    COMPUTE gets the texts of at most ROWS rows at a time and returns one Arrow array per
    column, so a task holds the results of few texts at once.  Other columns and repeated
    rows stay; columns already named like an added one, in any letter case, are replaced.
    """
    new = T._parse_datatype_string(added)
    replaced = {name.lower() for name in new.names}
    kept = [i for i, name in enumerate(documents.columns) if name.lower() not in replaced]
    place = documents.columns.index(text)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                columns = [*(part.column(i) for i in kept), *compute(part.column(place).to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*(documents.schema[i] for i in kept), *new])
    names = schema.names
    plain = documents.toDF(*(f"c{i}" for i in range(len(documents.columns))))  # names with dots are not found otherwise
    return plain.mapInArrow(computed, schema)
