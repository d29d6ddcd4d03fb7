"""Training data: time splits, training-period history, encoders' tables, samples and weights.

History features are computed from Train-period flights only, in one grouped
pass over exploded (entity kind, entity, month) rows, and joined back to
flights through size-checked broadcasts of the resulting small lookups.
Sampling and splitting hash row content, so results do not depend on how the
input is partitioned, and never gather a class or a key into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import count_when, reliability_score
from contrail.functions.rounding import ratio_round
from contrail.operators.joins import attach, materialize

C = F.col
TRAIN_END = "2023-12-31"
VALIDATION_YEAR = 2024
TEST_YEAR = 2025


def labelled(df: DataFrame) -> DataFrame:
    """Completed flights (Cancelled = 0, Diverted = 0) with a 15-minute arrival flag."""
    return df.where(fx.is_completed() & C("ArrDel15").isNotNull())


def in_train(train_end: str = TRAIN_END):
    """FlightDate on or before the end of training (NULL dates excluded).

    A plain comparison, so the filter reaches the Parquet scan (row-group
    statistics skip later data).
    """
    return C("FlightDate") <= F.lit(dt.date.fromisoformat(train_end))


def train_rows(df: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    return labelled(df).where(in_train(train_end))


def dataset_split(train_end: str = TRAIN_END, validation_year: int = VALIDATION_YEAR,
                  test_year: int = TEST_YEAR):
    year = F.year(C("FlightDate"))
    return (F.when(in_train(train_end), "Train").when(year == validation_year, "Validation")
            .when(year == test_year, "Test").otherwise("OutsideConfiguredSplit"))


def split_balance(df: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Label counts per time split of labelled flights."""
    return (labelled(df).withColumn("DatasetSplit", dataset_split(train_end))
            .groupBy("DatasetSplit", "ArrDel15").agg(F.count(F.lit(1)).alias("rows")))


# -------------------------------------------------------------- history
def standardized_codes(df: DataFrame) -> DataFrame:
    """Carrier and airport codes trimmed and upper-cased, as requests are matched."""
    return df.withColumns({c: F.upper(F.trim(C(c))) for c in
                           ["Marketing_Airline_Network", "Operating_Airline", "Origin", "Dest",
                            "OriginState", "DestState"]})


def entity_history(flights: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Training-period counters per (kind, entity, Month); Month NULL is all-time.

    kinds: airline (marketing carrier), origin, dest, route.  One scan and one
    shuffle cover every lookup; map-side partial aggregation pre-reduces hubs.
    """
    rows = flights.where(in_train(train_end)).select(
        "Marketing_Airline_Network", "Origin", "Dest", "Month", "ArrDelay", "DepDelay", "ArrDel15",
        "Cancelled", "Diverted", "Distance", "CRSDepTime", "CRSArrTime")
    dh, dm, _ = fx.clock_parts(C("CRSDepTime"))
    ah, am, _ = fx.clock_parts(C("CRSArrTime"))
    rows = rows.withColumn("elapsed", fx.scheduled_elapsed(dh, dm, ah, am))
    none = F.lit(None).cast("int")
    route = fx.route_name(C("Origin"), C("Dest"))
    kinds = F.array(
        F.struct(F.lit("airline").alias("kind"), C("Marketing_Airline_Network").alias("entity"), none.alias("m")),
        F.struct(F.lit("origin").alias("kind"), C("Origin").alias("entity"), none.alias("m")),
        F.struct(F.lit("dest").alias("kind"), C("Dest").alias("entity"), none.alias("m")),
        F.struct(F.lit("route").alias("kind"), route.alias("entity"), none.alias("m")),
        F.struct(F.lit("airline").alias("kind"), C("Marketing_Airline_Network").alias("entity"), C("Month").alias("m")),
        F.struct(F.lit("origin").alias("kind"), C("Origin").alias("entity"), C("Month").alias("m")),
        F.struct(F.lit("dest").alias("kind"), C("Dest").alias("entity"), C("Month").alias("m")),
    )
    exploded = rows.select("*", F.explode(kinds).alias("k")).select("k.*", *rows.columns)
    arr_ok = fx.is_completed() & C("ArrDelay").isNotNull()
    dep_ok = F.coalesce(C("Cancelled") == 0, F.lit(False)) & C("DepDelay").isNotNull()
    return (exploded.where(C("entity").isNotNull())
            .groupBy("kind", "entity", C("m").alias("Month")).agg(
                F.count(F.lit(1)).alias("n"),
                count_when(arr_ok & (C("ArrDelay") <= 15)).alias("arr_on"),
                count_when(arr_ok).alias("arr_den"),
                count_when(dep_ok & (C("DepDelay") <= 15)).alias("dep_on"),
                count_when(dep_ok).alias("dep_den"),
                count_when(C("Cancelled") == 1).alias("cancelled"),
                count_when(C("Diverted") == 1).alias("diverted"),
                F.sum(F.when(fx.is_completed(), C("ArrDel15"))).alias("del15_sum"),
                F.count(F.when(fx.is_completed(), C("ArrDel15"))).alias("del15_n"),
                F.sum("Distance").alias("dist_sum"), F.count("Distance").alias("dist_n"),
                F.sum("elapsed").alias("elapsed_sum"), F.count("elapsed").alias("elapsed_n")))


def history_scores(flights: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Reliability score per airline, route (arrival), origin (departure) and destination
    (100 x arrival on-time rate) from Train-period flights only."""
    h = entity_history(flights, train_end).where(C("Month").isNull())
    return h.select(C("kind").alias("entity_type"), "entity", C("n").alias("flights"), entity_score().alias("score"))


def entity_score() -> Column:
    """Score of an ``entity_history`` row: departures count for origins, the arrival rate for destinations, else arrivals."""
    arr = reliability_score(C("arr_on"), C("arr_den"), C("cancelled"), C("diverted"), C("n"))
    dep = reliability_score(C("dep_on"), C("dep_den"), C("cancelled"), C("diverted"), C("n"))
    dest = F.coalesce(ratio_round(C("arr_on").cast("decimal(38,0)") * 100, C("arr_den"), 2), F.lit(0.0))
    return F.when(C("kind") == "origin", dep).when(C("kind") == "dest", dest).otherwise(arr)


def scoring_lookups(flights: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """All that request scoring looks up per airline, origin, destination and route, from one pass over the history.

    Month NULL is the whole training period; monthly rows give the delay rates of a
    calendar month and exist for airlines and airports.  Routes also have mean distance and
    scheduled minutes.  ``delay_rate`` is the share of labelled flights that came 15 or more
    minutes late, NULL if there are none.
    """
    route = C("kind") == "route"
    return entity_history(standardized_codes(flights), train_end).select(
        C("kind").alias("lookup"), C("entity").alias("code"), "Month", entity_score().alias("reliability_score"),
        C("n").alias("flight_count"), F.try_divide("del15_sum", "del15_n").alias("delay_rate"),
        F.when(route, F.try_divide("dist_sum", "dist_n")).alias("avg_distance"),
        F.when(route, F.try_divide("elapsed_sum", "elapsed_n")).alias("avg_elapsed_minutes"))


HISTORY_COLUMNS = [
    "AirlineReliabilityScore", "OriginAirportReliabilityScore", "DestAirportReliabilityScore",
    "RouteReliabilityScore", "AirlineFlightCount", "OriginAirportFlightCount", "DestAirportFlightCount",
    "RouteFlightCount", "RouteAvgDistance", "RouteAvgElapsedTime", "RouteHistoricalDelayRate",
    "AirlineMonthlyDelayRate", "OriginMonthlyDelayRate", "DestMonthlyDelayRate",
]


def history_lookups(flights: DataFrame, train_end: str = TRAIN_END) -> dict[str, DataFrame]:
    """Small per-entity lookups of scores, counts and rates, keyed as they are joined.

    The grouped history (entities x 13 month slots) is persisted once, so the
    seven lookups read one scan of the flights.
    """
    h = materialize(entity_history(flights, train_end))
    arr = reliability_score(C("arr_on"), C("arr_den"), C("cancelled"), C("diverted"), C("n"))
    dep = reliability_score(C("dep_on"), C("dep_den"), C("cancelled"), C("diverted"), C("n"))
    dest = F.coalesce(ratio_round(C("arr_on").cast("decimal(38,0)") * 100, C("arr_den"), 2), F.lit(0.0))
    rate = F.try_divide(C("del15_sum"), C("del15_n"))
    alltime = h.where(C("Month").isNull())
    monthly = h.where(C("Month").isNotNull())
    return {
        "airline": alltime.where(C("kind") == "airline").select(
            C("entity").alias("Marketing_Airline_Network"), arr.alias("AirlineReliabilityScore"),
            C("n").alias("AirlineFlightCount")),
        "origin": alltime.where(C("kind") == "origin").select(
            C("entity").alias("Origin"), dep.alias("OriginAirportReliabilityScore"),
            C("n").alias("OriginAirportFlightCount")),
        "dest": alltime.where(C("kind") == "dest").select(
            C("entity").alias("Dest"), dest.alias("DestAirportReliabilityScore"),
            C("n").alias("DestAirportFlightCount")),
        "route": alltime.where(C("kind") == "route").select(
            C("entity").alias("Route"), arr.alias("RouteReliabilityScore"), C("n").alias("RouteFlightCount"),
            F.try_divide(C("dist_sum"), C("dist_n")).alias("RouteAvgDistance"),
            F.try_divide(C("elapsed_sum"), C("elapsed_n")).alias("RouteAvgElapsedTime"),
            rate.alias("RouteHistoricalDelayRate")),
        "airline_month": monthly.where(C("kind") == "airline").select(
            C("entity").alias("Marketing_Airline_Network"), "Month", rate.alias("AirlineMonthlyDelayRate")),
        "origin_month": monthly.where(C("kind") == "origin").select(
            C("entity").alias("Origin"), "Month", rate.alias("OriginMonthlyDelayRate")),
        "dest_month": monthly.where(C("kind") == "dest").select(
            C("entity").alias("Dest"), "Month", rate.alias("DestMonthlyDelayRate")),
    }


def attach_history(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Join the lookups of ``history_lookups``, which read a stored table, to rows carrying carrier, Origin, Dest, Route and Month."""
    out = rows
    for name, keys in [("airline", "Marketing_Airline_Network"), ("origin", "Origin"), ("dest", "Dest"),
                       ("route", "Route"), ("airline_month", ["Marketing_Airline_Network", "Month"]),
                       ("origin_month", ["Origin", "Month"]), ("dest_month", ["Dest", "Month"])]:
        out = attach(out, lookups[name], keys, "left", stored=True)
    return out


def history_features(flights: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """The training-history inputs as one long table: (feature, entity, Month, value)."""
    lk = history_lookups(flights, train_end)
    parts = []
    for name, key in [("airline", "Marketing_Airline_Network"), ("origin", "Origin"), ("dest", "Dest"),
                      ("route", "Route")]:
        t = lk[name]
        for col in t.columns:
            if col != key:
                parts.append(t.select(F.lit(col).alias("feature"), C(key).alias("entity"),
                                      F.lit(None).cast("int").alias("Month"), C(col).cast("double").alias("value")))
    for name, key, col in [("airline_month", "Marketing_Airline_Network", "AirlineMonthlyDelayRate"),
                           ("origin_month", "Origin", "OriginMonthlyDelayRate"),
                           ("dest_month", "Dest", "DestMonthlyDelayRate")]:
        parts.append(lk[name].select(F.lit(col).alias("feature"), C(key).alias("entity"), "Month",
                                     C(col).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ ml dataset
# Columns that identify a flight in scored output.
ML_KEY = ["FlightDate", "Marketing_Airline_Network", "Flight_Number_Marketing_Airline", "Origin", "Dest",
          "CRSDepTime"]

ML_BASE_COLUMNS = [
    "FlightKey", "FlightDate", "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek",
    "DepartureHour", "ArrivalHour", "DeparturePeriod", "ArrivalPeriod", "PeakHourIndicator",
    "WeekendIndicator", "SeasonIndicator", "MarketingAirlineKey", "OperatingAirlineKey",
    "OriginAirportKey", "DestAirportKey", "RouteKey", "Distance", "ScheduledElapsedTimeMinutes",
    "DistanceCategory", "CodeshareFlag", "IntraStateRouteFlag", "ArrDel15",
]


def ml_dataset(flights: DataFrame, base: DataFrame, train_end: str = TRAIN_END,
               validation_year: int = VALIDATION_YEAR, test_year: int = TEST_YEAR) -> DataFrame:
    """Labelled completed flights, pre-departure columns, Train-history scores (NULL if unseen) and split."""
    scores = history_scores(flights, train_end)

    def score_of(kind, key, name):
        return scores.where(C("entity_type") == kind).select(
            F.sha2(C("entity"), 256).alias(key), C("score").alias(name))

    rows = labelled(base).select(*ML_BASE_COLUMNS)
    rows = attach(rows, score_of("airline", "MarketingAirlineKey", "AirlineReliabilityScore"),
                  "MarketingAirlineKey")
    rows = attach(rows, score_of("origin", "OriginAirportKey", "OriginAirportReliabilityScore"),
                  "OriginAirportKey")
    rows = attach(rows, score_of("dest", "DestAirportKey", "DestAirportReliabilityScore"), "DestAirportKey")
    rows = attach(rows, score_of("route", "RouteKey", "RouteReliabilityScore"), "RouteKey")
    return rows.withColumns({
        "DatasetSplit": dataset_split(train_end, validation_year, test_year),
        "ReliabilityFeatureScope": F.lit("TRAINING_HISTORY_ONLY"),
    })


# ------------------------------------------------------------- encoders
INDEX_COLUMNS = ["Marketing_Airline_Network", "Origin", "Dest", "Route"]


def _code_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (fx.route_name(C("Origin"), C("Dest")) if c == "Route" else C(c)).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*").where(C("value").isNotNull())


def category_index(df: DataFrame, cols: list[str] = INDEX_COLUMNS, train_end: str = TRAIN_END) -> DataFrame:
    """Frequency-ordered codes (ties by value) fitted on Train rows, plus one extra code per
    column for unseen or missing values, whose train_count is the Train rows missing the value."""
    rows = train_rows(df, train_end)
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (fx.route_name(C("Origin"), C("Dest")) if c == "Route" else C(c)).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("train_count"))
    seen = counts.where(C("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(C("train_count").desc(), C("value").asc())
    ranked = seen.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("value_index"),
                         "train_count")
    missing = counts.groupBy("column_name").agg(
        F.count_if(C("value").isNotNull()).cast("int").alias("value_index"),
        F.coalesce(F.sum(F.when(C("value").isNull(), C("train_count"))), F.lit(0)).cast("bigint")
        .alias("train_count"))
    unseen = missing.select("column_name", F.lit(None).cast("string").alias("value"), "value_index", "train_count")
    return ranked.unionByName(unseen)


ORDINAL_COLUMNS = ["Marketing_Airline_Network", "Operating_Airline", "Origin", "Dest"]


def ordinal_codes(df: DataFrame, cols: list[str] = ORDINAL_COLUMNS, train_end: str = TRAIN_END) -> DataFrame:
    """Alphabetical codes 0.. fitted on Train rows; values never seen are encoded -1 at use."""
    values = _code_pairs(train_rows(df, train_end), cols).distinct()
    w = Window.partitionBy("column_name").orderBy(C("value").asc())
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_ordinal_codes(df: DataFrame, codes: DataFrame, cols: list[str] = ORDINAL_COLUMNS) -> DataFrame:
    out = df
    for c in cols:
        lookup = codes.where(C("column_name") == c).select(C("value").alias(c), C("code").alias(f"{c}_code"))
        out = attach(out, lookup, c, "left").withColumn(f"{c}_code", F.coalesce(C(f"{c}_code"), F.lit(-1)))
    return out


def class_weights(df: DataFrame, label: str = "ArrDel15", train_end: str = TRAIN_END) -> DataFrame:
    """Balanced weights total / (classes x class rows) over Train rows."""
    g = train_rows(df, train_end).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    # One row per class: the window spans two rows.
    return g.withColumn("weight", F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * C("rows")))


# ------------------------------------------------------ sampling, splits
def row_uniform(cols: list[str], seed: int, salt=None) -> "F.Column":
    """A uniform [0, 1) value from row content and a seed: same on every run and partitioning."""
    parts = [C(c) for c in cols] + ([salt] if salt is not None else [])
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, chunk: int = 1000) -> DataFrame:
    """Bernoulli sample without replacement, reproducible for any partitioning.

    Identical rows cannot be told apart, so rows are first counted per distinct
    content (reduced map-side); each copy then gets its own draw from the hash
    of (content, copy number).  Large groups of copies are cut into chunks of
    CHUNK copies spread over tasks, so a hot group never sits in one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def draws(rows, first, last):
        kept = F.filter(F.sequence(first, last), lambda i: row_uniform(cols, seed, i) < fraction)
        return rows.select(*cols, F.explode(kept).alias("_copy")).select(*cols)

    small = counted.where(C("_copies") <= chunk)
    big = (counted.where(C("_copies") > chunk)
           .select(*cols, "_copies", F.explode(F.sequence(
               F.lit(0), F.call_function("div", C("_copies") - 1, F.lit(chunk)))).alias("_chunk"))
           .repartition(F.xxhash64(*[C(c) for c in cols], C("_chunk"))))
    return draws(small, F.lit(1), C("_copies")).unionByName(
        draws(big, C("_chunk") * chunk + 1, F.least(C("_copies"), (C("_chunk") + 1) * chunk)))


def stratified_test_flag(df: DataFrame, label: str, test: float = 0.25, seed: int = 42,
                         buckets: int = 1 << 16) -> DataFrame:
    """Adds ``is_test``: per class, the rows whose content hash falls below the class's
    `test` quantile.  Quantiles come from per-(class, bucket) counts, so the split is
    exact to one hash bucket without sorting or gathering a class."""
    cols = df.columns
    u = row_uniform(cols, seed)
    with_u = df.withColumn("_u", u).withColumn("_b", F.floor(C("_u") * buckets).cast("int"))
    counts = with_u.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b")
    cum = counts.withColumns({"_cum": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                              "_tot": F.sum("_n").over(Window.partitionBy(label))})
    # Cut at the bucket edge whose cumulative share is closest to the target.
    cum = cum.withColumn("_err", F.abs(C("_cum") - C("_tot") * test))
    best = (cum.groupBy(label).agg(F.min_by("_b", F.struct("_err", "_b")).alias("_cut")))
    flagged = attach(with_u, best, label, "left")
    return flagged.withColumn("is_test", C("_b") <= C("_cut")).drop("_u", "_b", "_cut")


def stratified_split(df: DataFrame, label: str = "ArrDel15", test: float = 0.25, seed: int = 42,
                     train_end: str = TRAIN_END) -> DataFrame:
    """Per class: rows, test rows and test share of a stratified split of Train rows."""
    flagged = stratified_test_flag(train_rows(df, train_end), label, test, seed)
    return flagged.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(C("is_test")).alias("test_rows")).withColumn(
        "test_share", C("test_rows") / C("rows"))
