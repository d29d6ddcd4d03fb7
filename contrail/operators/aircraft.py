"""Reports on the legs of single aircraft: turnarounds, carried delay, chains of delays and cancellation reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.rounding import pct_round

C = F.col


def flown_legs(legs: DataFrame) -> DataFrame:
    """Departed legs of known aircraft; of legs stored twice for one departure, the one with the greatest id.

    Legs without a tail number are dropped before any shuffle.
    """
    tail = F.upper(F.trim("Tail_Number"))
    leg = F.struct("leg_id", "Origin", "Dest", "ActualArrival", "ArrDelay", "DepDelay")
    return (legs.where((C("Cancelled") == 0) & C("ActualDeparture").isNotNull() & (tail != ""))
            .groupBy(tail.alias("Tail_Number"), "ActualDeparture").agg(F.max(leg).alias("leg"))
            .select("Tail_Number", "ActualDeparture", "leg.*"))


def with_previous_leg(legs: DataFrame) -> DataFrame:
    """LEGS with ``previous``: the same aircraft's leg before (leg_id, Dest, ActualArrival, ArrDelay), if any.

    The legs of an aircraft are put in order month by month, so that a tail number with a
    large share of all legs is not sorted by one task.  The first leg of a month gets the last
    one of the aircraft's month before, from a table with one row per aircraft and month.
    """
    kept = F.struct("leg_id", "Dest", "ActualArrival", "ArrDelay")
    months = legs.withColumn("month", F.trunc("ActualDeparture", "month"))
    last = months.groupBy("Tail_Number", "month").agg(F.max_by(kept, "ActualDeparture").alias("last"))
    before = last.select("Tail_Number", "month", F.lag("last").over(
        Window.partitionBy("Tail_Number").orderBy("month")).alias("earlier"))
    within = F.lag(kept).over(Window.partitionBy("Tail_Number", "month").orderBy("ActualDeparture"))
    return (months.withColumn("previous", within).join(before, ["Tail_Number", "month"])
            .withColumn("previous", F.coalesce("previous", "earlier")).drop("month", "earlier"))


def linked_legs(legs: DataFrame) -> DataFrame:
    """Counting legs with the ground time since the aircraft's previous leg, and the part of that leg's delay that this one still has.

    Both are NULL where the aircraft did not arrive here with its previous leg, or not before this departure.
    """
    previous = C("previous")
    linked = (previous["Dest"] == C("Origin")) & (previous["ActualArrival"] <= C("ActualDeparture"))
    minutes = F.timestamp_diff("MINUTE", previous["ActualArrival"], C("ActualDeparture"))
    both = previous["ArrDelay"].isNotNull() & C("DepDelay").isNotNull()
    carried = F.when(both, F.greatest(F.least(previous["ArrDelay"], "DepDelay"), F.lit(0)))
    return with_previous_leg(flown_legs(legs)).select(
        "leg_id", "Tail_Number", F.when(linked, previous["leg_id"]).alias("previous_leg_id"),
        F.when(linked, minutes).alias("turnaround_minutes"), F.when(linked, carried).alias("carried_delay"),
        "Origin", "ActualDeparture")


def turnarounds(legs: DataFrame) -> DataFrame:
    """Previous leg, ground time and carried delay of every counting leg."""
    return linked_legs(legs).drop("Origin", "ActualDeparture")


def delay_chains(legs: DataFrame, hit_minutes: int = 15) -> DataFrame:
    """Legs whose delay the aircraft carried on: how many later legs it hit, and by how many minutes in all.

    A leg is hit if it carries at least HIT_MINUTES over from the leg before.  The hit legs that
    follow one another belong to the last leg before them that is not hit, however long ago that
    was.  As for the previous legs, that leg is looked up month by month, and from a table
    with one row per aircraft and month where a month begins with hit legs.
    """
    hit = F.coalesce(C("carried_delay") >= hit_minutes, F.lit(False))
    moves = linked_legs(legs).withColumns({"hit": hit, "month": F.trunc("ActualDeparture", "month")}).withColumn(
        "root", F.when(~C("hit"), F.struct("leg_id", "Origin")))
    last = moves.groupBy("Tail_Number", "month").agg(
        F.max_by("root", F.when(~C("hit"), C("ActualDeparture"))).alias("last"))
    earlier = last.select("Tail_Number", "month", F.last("last", ignorenulls=True).over(
        Window.partitionBy("Tail_Number").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = F.last("root", ignorenulls=True).over(
        Window.partitionBy("Tail_Number", "month").orderBy("ActualDeparture").rowsBetween(Window.unboundedPreceding, 0))
    return (moves.withColumn("root", within).where("hit").join(earlier, ["Tail_Number", "month"])
            .withColumn("root", F.coalesce("root", "earlier"))
            .groupBy(C("root.leg_id").alias("root_leg_id"), "Tail_Number", C("root.Origin").alias("Origin")).agg(
                F.count(F.lit(1)).alias("hit_legs"), F.sum("carried_delay").alias("knock_on_minutes"),
                F.max_by("leg_id", "ActualDeparture").alias("last_leg_id")))


def cancellation_reasons(legs: DataFrame) -> DataFrame:
    """Cancelled legs per carrier, month and reason code, with the code's share of them; no code is a reason too."""
    keys = ["Marketing_Airline_Network", "Year", "Month"]
    code = F.nullif("CancellationCode", F.lit("")).alias("CancellationCode")
    counts = legs.where("Cancelled = 1").groupBy(*keys, code).agg(F.count(F.lit(1)).alias("cancellations"))
    total = F.sum("cancellations").over(Window.partitionBy(*keys))
    return counts.withColumn("share_pct", pct_round(C("cancellations"), total))
