"""Monthly airline-route reliability, kept current from newly landed flights alone.

Two tables lie side by side, both partitioned by month: the latest delivered version of
every flight, reduced to what the counts need, and the monthly figures made from it.
A landed batch is compared with the stored versions of its own months.  Only months in
which a version is new or newer are counted and written again, so late corrections cost
as much as the months they touch, and landing a batch twice writes nothing.

The figures are written before the versions.  If a run stops in between, the same batch
still finds its versions missing when it lands again, and repeats both writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.measures import count_when
from contrail.functions.rounding import mean_round, pct_round
from contrail.functions.schema import BUSINESS_KEY, flight_schema
from contrail.sources.tables import shared_dir
from contrail.streaming.month_tables import MONTH, months_of, rewrite_months, stored, within
from contrail.streaming.upsert import META

C = F.col
COUNTED = ["ArrDelay", "ArrDel15", "Cancelled", "Diverted"]
GROUP = [MONTH, "Marketing_Airline_Network", "Origin", "Dest"]

_typed = flight_schema()
VERSIONS_SCHEMA = T.StructType(
    [_typed[c] for c in BUSINESS_KEY]
    + [T.StructField("_ingested_at", T.TimestampType()), T.StructField("_source_file", T.StringType())]
    + [_typed[c] for c in COUNTED] + [T.StructField(MONTH, T.StringType())])
FIGURES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in GROUP[1:]]
    + [T.StructField(c, T.LongType()) for c in ["TotalFlights", "CompletedFlights", "OnTimeFlights", "DelayedFlights",
                                                "CancelledFlights", "DivertedFlights"]]
    + [T.StructField("AvgArrivalDelay", T.DoubleType()), T.StructField("OnTimePercentage", T.DoubleType()),
       T.StructField(MONTH, T.StringType())])


def figures(versions: DataFrame) -> DataFrame:
    """Flight counts, mean arrival delay and on-time percentage per month, airline and route (NULL is a value)."""
    return versions.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("TotalFlights"),
        count_when((C("Cancelled") == 0) & (C("Diverted") == 0)).alias("CompletedFlights"),
        count_when(C("ArrDel15") == 0).alias("OnTimeFlights"), count_when(C("ArrDel15") == 1).alias("DelayedFlights"),
        count_when(C("Cancelled") == 1).alias("CancelledFlights"), count_when(C("Diverted") == 1).alias("DivertedFlights"),
        mean_round("ArrDelay").alias("AvgArrivalDelay"),
        pct_round(count_when(C("ArrDel15") == 0), F.count(F.lit(1))).alias("OnTimePercentage"))


def land(spark: SparkSession, batch: DataFrame, table_dir: str) -> list[str | None]:
    """Bring the figures in TABLE_DIR up to date with BATCH; returns the months that were written.

    BATCH holds typed flights with their landing time and file.  Of the versions of a flight
    the latest landed counts, then the greatest file name, then the greatest counted values.
    """
    shared_dir(spark)
    columns = BUSINESS_KEY + META + COUNTED
    month = F.date_format("FlightDate", "yyyy-MM")
    landed = batch.select(*columns, month.alias(MONTH), F.lit(True).alias("landed"))
    known = stored(spark, f"{table_dir}/versions", VERSIONS_SCHEMA).where(within(months_of(landed)))
    version = F.struct(*META, *COUNTED)
    merged = (landed.unionByName(known.withColumn("landed", F.lit(False))).groupBy(*BUSINESS_KEY, MONTH)
              .agg(F.max(version).alias("latest"), F.max(F.when(~C("landed"), version)).alias("before"))
              .checkpoint())  # the stored versions it was read from are replaced below
    changed = months_of(merged.where(~C("latest").eqNullSafe(C("before"))))
    if changed:
        versions = merged.where(within(changed)).select(*BUSINESS_KEY, "latest.*", MONTH)
        rewrite_months(figures(versions), f"{table_dir}/figures")
        rewrite_months(versions, f"{table_dir}/versions")
    return changed


def read_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored monthly figures."""
    return stored(spark, f"{table_dir}/figures", FIGURES_SCHEMA).select(
        *GROUP, *[f.name for f in FIGURES_SCHEMA if f.name not in GROUP])
