"""Watching the delay model: how far its inputs have moved, and what an alert threshold catches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import count_when
from contrail.operators import training as tr

C = F.col
WIDE = "decimal(38,0)"


def model_categories() -> dict[str, Column]:
    """The categorical inputs that the model derives from schedule and distance."""
    departure, arrival = (fx.clock_parts(C(clock))[0] for clock in ("CRSDepTime", "CRSArrTime"))
    return {"SeasonIndicator": fx.season(C("Month")), "DeparturePeriod": fx.day_period(departure),
            "ArrivalPeriod": fx.day_period(arrival), "DistanceCategory": fx.distance_category(C("Distance"))}


def watched_columns() -> dict[str, Column]:
    return model_categories() | {"DepartureHour": fx.clock_parts(C("CRSDepTime"))[0]} | {
        c: C(c) for c in ["Marketing_Airline_Network", "Origin", "Dest", "ArrDel15"]}


def input_drift(flights: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Distance (0 to 1) between the value distributions of later years and of training, per input.

    All columns are counted in one pass: each flight gives one (column, value) pair per
    column, and pairs are counted before they are shuffled.  Missing values count like others.
    The distance is half the summed difference of all values' shares; ``unseen_share`` is the
    part of the flights whose value never occurs in training.  Sums are exact integers.
    """
    columns = watched_columns() if columns is None else columns
    pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"))
                      for name, value in columns.items()))
    rows = tr.labelled(flights).withColumn("split", tr.dataset_split()).where(C("split") != "OutsideConfiguredSplit")
    counts = (rows.select("split", F.inline(pairs)).groupBy("column_name", "value")
              .agg(*(count_when(C("split") == s).cast(WIDE).alias(s) for s in ["Train", "Validation", "Test"])))
    totals = counts.groupBy("column_name").agg(*(F.sum(s).alias(f"{s}_rows") for s in ["Train", "Validation", "Test"]))
    later = F.array(*(F.struct(F.lit(s).alias("split"), C(s).alias("n"), C(f"{s}_rows").alias("rows"))
                      for s in ["Validation", "Test"]))
    compared = counts.join(totals, "column_name").select("column_name", "Train", "Train_rows", F.inline(later))
    apart = F.abs(C("n") * C("Train_rows") - C("Train") * C("rows"))
    return compared.where(C("rows") > 0).groupBy("split", "column_name").agg(
        F.try_divide(F.sum(apart).cast("double"), 2 * (F.first("rows") * F.first("Train_rows")).cast("double")).alias("drift"),
        (F.sum(F.when(C("Train") == 0, C("n")).otherwise(0)).cast("double") / F.first("rows").cast("double"))
        .alias("unseen_share"))


def alert_thresholds(scored: DataFrame, step: int = 5) -> DataFrame:
    """Delayed flights caught and false alarms raised if flights are alerted from each percentage on.

    SCORED has ``label`` and ``prob_delayed`` and is read once: flights are counted by the
    number of thresholds they reach, and these few counts are added up for each threshold.
    """
    thresholds = list(range(step, 100, step))
    # Written out: within a lambda, Spark would run the model again for each threshold.
    reached = sum((F.when(C("prob_delayed") * 100 >= t, 1).otherwise(0) for t in thresholds), F.lit(0))
    buckets = scored.groupBy(reached.alias("reached")).agg(
        count_when(C("label") == 1).alias("delayed"), count_when(C("label") == 0).alias("ontime"))

    def total(count: str, least: int) -> Column:
        return F.coalesce(F.sum(F.when(C("reached") >= least, C(count))), F.lit(0))

    rows = F.array(*(F.struct(
        F.lit(t).alias("threshold_pct"), total("delayed", 0).alias("delayed_flights"), total("ontime", 0).alias("ontime_flights"),
        total("delayed", i).alias("caught"), total("ontime", i).alias("false_alarms")) for i, t in enumerate(thresholds, 1)))
    return buckets.agg(rows.alias("rows")).select(F.inline("rows")).select(
        "*", F.try_divide("caught", C("caught") + C("false_alarms")).alias("precision"),
        F.try_divide("caught", "delayed_flights").alias("recall"))
