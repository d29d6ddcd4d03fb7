"""Connecting airports for requested trips that have no direct flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import count_when
from contrail.functions.rounding import ratio_round, scaled_int
from contrail.operators import training as tr
from contrail.operators.joins import materialize
from contrail.operators.scoring import history_flights, normalized_requests

C = F.col


def route_rates(flights: DataFrame, train_end: str = tr.TRAIN_END) -> DataFrame:
    """Every route flown until the end of training, with its arrival on-time rate (4 decimals) if it has one."""
    arrived = fx.is_completed() & C("ArrDelay").isNotNull()
    return history_flights(flights, train_end).groupBy("Origin", "Dest").agg(
        ratio_round(count_when(arrived & (C("ArrDelay") <= 15)), count_when(arrived), 4).alias("rate"))


def recommend_connections(requests: DataFrame, flights: DataFrame, n: int = 3) -> DataFrame:
    """The N most punctual connecting airports for each request whose route was never flown.

    Connections are built for the distinct airport pairs that were asked for, not for all
    pairs, and ranked by the product of both legs' on-time rates, then by airport.
    """
    routes = materialize(route_rates(flights))
    rated = routes.where(C("rate").isNotNull())
    asked = normalized_requests(requests).where(C("origin_n") != C("dest_n"))
    pairs = asked.select("origin_n", "dest_n").distinct().join(
        routes.select(C("Origin").alias("origin_n"), C("Dest").alias("dest_n")), ["origin_n", "dest_n"], "left_anti")
    first = rated.select(C("Origin").alias("origin_n"), C("Dest").alias("via"), C("rate").alias("first_rate"))
    second = rated.select(C("Origin").alias("via"), C("Dest").alias("dest_n"), C("rate").alias("second_rate"))
    both = scaled_int(C("first_rate"), 4) * scaled_int(C("second_rate"), 4)
    best = Window.partitionBy("origin_n", "dest_n").orderBy(C("both").desc(), "via")
    chosen = (pairs.join(first, "origin_n").join(second, ["via", "dest_n"])
              .where((C("via") != C("origin_n")) & (C("via") != C("dest_n"))).withColumn("both", both)
              .withColumn("rec_rank", F.row_number().over(best)).where(C("rec_rank") <= n))
    return asked.join(chosen, ["origin_n", "dest_n"]).select(
        "request_id", "rec_rank", "via", "first_rate", "second_rate", (C("both") / F.lit(1e8)).alias("connection_rate"))
