"""Passengers changing between two flights of one airline: which connections break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.measures import count_when
from contrail.functions.rounding import pct_round

C = F.col
MINUTE = 60_000_000  # microseconds


def missed_connections(legs: DataFrame, change: int = 30, longest: int = 180) -> DataFrame:
    """Broken connections per airport and carrier; a connection leaves CHANGE to LONGEST minutes after the arrival.

    Both legs meet in time slots as long as the allowed waiting time: the onward leg is in one
    slot and the inbound leg in the one or two that its connections can leave in.  So a join
    key holds the flights of one carrier at one airport in a few hours, never all of a hub's.
    """
    def slot(micros):
        return F.call_function("div", micros, F.lit((longest - change) * MINUTE))

    tail = F.nullif(F.upper(F.trim("Tail_Number")), F.lit(""))
    due, leaves = F.unix_micros("ScheduledArrival"), F.unix_micros("ScheduledDeparture")
    inbound = legs.where(C("ScheduledArrival").isNotNull()).select(
        C("Dest").alias("airport"), C("Marketing_Airline_Network").alias("carrier"), C("Origin").alias("came_from"),
        tail.alias("tail_in"), due.alias("due"), F.unix_micros("ActualArrival").alias("arrived"),
        (C("Cancelled").eqNullSafe(1) | C("Diverted").eqNullSafe(1)).alias("off_in"),
        F.explode(F.sequence(slot(due + change * MINUTE), slot(due + longest * MINUTE))).alias("slot"))
    onward = legs.where(C("ScheduledDeparture").isNotNull()).select(
        C("Origin").alias("airport"), C("Marketing_Airline_Network").alias("carrier"), C("Dest").alias("goes_to"),
        tail.alias("tail_on"), leaves.alias("leaves"), F.unix_micros("ActualDeparture").alias("left"),
        C("Cancelled").eqNullSafe(1).alias("off_on"), slot(leaves).alias("slot"))
    pairs = inbound.join(onward, ["airport", "carrier", "slot"]).where(
        (C("leaves") - C("due")).between(change * MINUTE, longest * MINUTE)
        & ~C("goes_to").eqNullSafe(C("came_from")) & ~F.coalesce(C("tail_in") == C("tail_on"), F.lit(False)))
    off, wait = C("off_in") | C("off_on"), C("left") - C("arrived")
    cancelled, missed = count_when(off), count_when(~off & (wait < change * MINUTE))
    return pairs.where(off | wait.isNotNull()).groupBy("airport", "carrier").agg(
        F.count(F.lit(1)).alias("connections"), cancelled.alias("cancelled"), missed.alias("missed"),
        pct_round(cancelled + missed, F.count(F.lit(1))).alias("broken_pct"))
