"""Jobs on the legs that single aircraft flew (table aircraft_legs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aircraft, transfers
from contrail.sources.tables import read_table


def aircraft_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ground time before each leg and the delay that its aircraft brought along."""
    return aircraft.turnarounds(read_table(spark, base_dir, "aircraft_legs"))


def cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each reason in the cancellations of a carrier and month."""
    return aircraft.cancellation_reasons(read_table(spark, base_dir, "aircraft_legs"))


def delay_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs that caused knock-on delay on the aircraft's next legs, with its extent."""
    return aircraft.delay_chains(read_table(spark, base_dir, "aircraft_legs"))


def missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of same-airline connections that delays and cancellations break, per airport."""
    return transfers.missed_connections(read_table(spark, base_dir, "aircraft_legs"))
