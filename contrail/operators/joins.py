"""Joins against small derived tables.

A dimension or lookup derived from the flights is small in practice, but its size
depends on the data.  Such a table is stored in the shared folder and read back, so
Spark knows its size in bytes and broadcasts it only if it is below the session's
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.sources.tables import new_output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived table once: write it to the shared folder and read it back."""
    path = new_output_dir(df.sparkSession, "derived")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(big: DataFrame, small: DataFrame, on, how: str = "left", stored: bool = False) -> DataFrame:
    """Join BIG to SMALL, which is materialised first unless it is STORED already."""
    return big.join(small if stored else materialize(small), on, how)
