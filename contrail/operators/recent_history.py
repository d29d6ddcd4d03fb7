"""Delay rates of the days before each flight, as training inputs that know nothing of the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.features import flight_key
from contrail.operators import training as tr
from contrail.operators.joins import materialize

C = F.col
CODES = ["Marketing_Airline_Network", "Origin", "Dest"]
KINDS = {"Airline": ["Marketing_Airline_Network"], "Origin": ["Origin"], "Dest": ["Dest"], "Route": ["Origin", "Dest"]}


def _kind_id(keys: list[str]) -> int:
    """Spark's grouping id of a grouping by day and KEYS: one bit per code column left out."""
    return sum(2 ** place for place, code in enumerate(reversed(CODES)) if code not in keys)


def recent_rates(rows: DataFrame, days: int) -> DataFrame:
    """Share of delayed flights in the DAYS days before each day on which an airline, airport or route has flights.

    The flights are counted per day first.  The sliding sums run over these counts, so the
    busiest airport gives a task no more rows than there are days.
    """
    day = F.unix_date("FlightDate")
    before = Window.partitionBy("kind", *CODES).orderBy("day").rangeBetween(-days, -1)
    daily = (rows.withColumn("day", day).groupingSets([[C("day"), *map(C, keys)] for keys in KINDS.values()], "day", *CODES)
             .agg(F.grouping_id().alias("kind"), F.sum("ArrDel15").alias("delayed"), F.count(F.lit(1)).alias("flights")))
    return daily.select("kind", "day", *CODES, (F.sum("delayed").over(before) / F.sum("flights").over(before)).alias("rate"))


def recent_delay_features(flights: DataFrame, days: int = 30) -> DataFrame:
    """Labelled flights with the delay rates of their airline, airports and route over the DAYS days before.

    Flights of the same day don't count.  A missing code is a value like any other; a rate
    without flights to count is NULL.
    """
    rows = tr.labelled(flights).where(C("FlightDate").isNotNull())
    rates = materialize(recent_rates(rows, days))
    out = rows.select(flight_key().alias("FlightKey"), "FlightDate", "ArrDel15", *CODES, F.unix_date("FlightDate").alias("day"))
    for kind, keys in KINDS.items():
        name = f"{kind}RecentDelayRate"
        known = rates.where(C("kind") == _kind_id(keys)).select(
            C("day").alias("on_day"), *[C(k).alias(f"of_{k}") for k in keys], C("rate").alias(name))
        same = C("day") == C("on_day")
        for k in keys:
            same = same & C(k).eqNullSafe(C(f"of_{k}"))
        out = out.join(known, same, "left").drop("on_day", *[f"of_{k}" for k in keys])
    return out.drop("day", *CODES)
