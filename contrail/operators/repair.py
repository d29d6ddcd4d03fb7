"""Filling missing values of flights from what the other flights tell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.schema import FLIGHT_COLUMNS, STRING_COLUMNS
from contrail.operators.joins import materialize

C = F.col
PLACE = ["CityName", "State", "StateName"]
PLACE_COLUMNS = [f"{role}{name}" for role in ("Origin", "Dest") for name in PLACE]


def present(column: str) -> Column:
    """COLUMN, or NULL where it holds no more than spaces."""
    return F.when(F.trim(column) != "", C(column)) if column in STRING_COLUMNS else C(column)


def most_frequent(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The VALUE with the greatest sum of ``n`` per KEYS; of equals the smallest."""
    votes = counts.where(C(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("n"))
    return votes.groupBy(*keys).agg(F.min(F.struct(-C("n"), value))[value].alias(f"usual_{value}"))


def repair_missing_values(flights: DataFrame) -> DataFrame:
    """Every flight with its missing dates, flags, distance and place names filled, and ``repaired``: the names of these.

    The date comes from its parts and the flags from the delays.  A distance is the most
    frequent one of the route, a place name the most frequent one of the airport, in either
    role.  Present values never change, and what can't be told stays as it is.
    """
    counts = materialize(flights.groupBy("Origin", "Dest", "Distance", *[present(c).alias(c) for c in PLACE_COLUMNS])
                         .agg(F.count(F.lit(1)).alias("n")))
    routes = materialize(most_frequent(counts, ["Origin", "Dest"], "Distance"))
    places = counts.select("n", F.inline(F.array(*[
        F.struct(C(role).alias("airport"), *[C(f"{role}{name}").alias(name) for name in PLACE]) for role in ("Origin", "Dest")])))
    airports = materialize(reduce(lambda a, b: a.join(b, "airport", "full"),
                                  [most_frequent(places, ["airport"], name) for name in PLACE]))
    known = flights.join(routes, ["Origin", "Dest"], "left")
    for role in ("Origin", "Dest"):
        named = airports.select(C("airport").alias(role), *[C(f"usual_{name}").alias(f"usual_{role}{name}") for name in PLACE])
        known = known.join(named, role, "left")
    text = F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth")
    dated = C("Year").isNotNull() & C("Month").isNotNull() & C("DayofMonth").isNotNull()
    told = {"FlightDate": F.when(dated, F.try_to_date(text, "yyyy-MM-dd"))} | {
        flag: (C(delay) >= 15).cast("int") for flag, delay in [("DepDel15", "DepDelay"), ("ArrDel15", "ArrDelay")]} | {
        column: C(f"usual_{column}") for column in ["Distance", *PLACE_COLUMNS]}
    fills = {c: present(c).isNull() & told[c].isNotNull() for c in FLIGHT_COLUMNS if c in told}
    return known.select(
        *[F.when(fills[c], told[c]).otherwise(C(c)).alias(c) if c in fills else C(c) for c in FLIGHT_COLUMNS],
        F.array_compact(F.array(*[F.when(filled, F.lit(c)) for c, filled in fills.items()])).alias("repaired"))
