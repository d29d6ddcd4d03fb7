"""Operational analytics over flights: network, route, airport, airline and calendar reports.

Every report is a grouped aggregation (partial aggregation runs map-side, so a
hub airport or a dominant carrier is pre-reduced before the shuffle).  Reports
that need two roles of one column (origin and destination, marketing and
operating carrier) explode the roles and group once, instead of joining two
aggregates.  Global bounds (min-max scaling, histogram ranges, top-k lists) are
small scalars or bounded lists fetched once and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import count_when
from contrail.functions.rounding import mean_round, pct_round, ratio_round, scaled_int

C = F.col
DEC = "decimal(38,0)"


def _mean(col, k=2):
    return mean_round(col, k)


def _share(cond, k=2):
    """100 * rows meeting COND / rows, exact."""
    return pct_round(count_when(cond), F.count(F.lit(1)), k)


def _flag_pct(col, k=2):
    """100 * mean of a 0/1 flag over rows where it is present."""
    return pct_round(F.sum(col), F.count(col), k)


# ------------------------------------------------------------------ routes
def route_stats(df: DataFrame) -> DataFrame:
    """Per directed route: flights, rounded mean delay, delayed and cancelled shares, mean distance."""
    return df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        _mean("ArrDelay").alias("avg_arr_delay"),
        _share(C("ArrDel15") == 1).alias("delayed_pct"),
        _share(C("Cancelled") == 1).alias("cancelled_pct"),
        _mean("Distance", 0).alias("avg_distance"))


def route_unreliability(df: DataFrame, min_flights: int = 500, top: int = 15) -> DataFrame:
    """Busy routes scored by min-max scaled delay, delayed share and cancellations; best and worst."""
    stats = route_stats(df).where(C("flights") >= min_flights)
    measures = ["avg_arr_delay", "delayed_pct", "cancelled_pct"]
    bounds = stats.agg(*[x for m in measures for x in (F.min(m).alias(f"lo_{m}"),
                                                       F.max(m).alias(f"hi_{m}"))]).first()
    scaled = []
    for m in measures:
        lo, hi = bounds[f"lo_{m}"], bounds[f"hi_{m}"]
        if lo is None or hi == lo:
            scaled.append(F.lit(None).cast("double"))
        else:
            scaled.append((C(m) - F.lit(lo)) / F.lit(hi - lo))
    score = F.round((scaled[0] + scaled[1] + scaled[2]) / 3, 4)
    scored = stats.withColumn("unreliability_score", score).where(C("unreliability_score").isNotNull())
    cols = ["Origin", "Dest", "flights", "avg_arr_delay", "delayed_pct", "cancelled_pct",
            "avg_distance", "unreliability_score"]

    def listing(name, ascending):
        s = C("unreliability_score").asc() if ascending else C("unreliability_score").desc()
        order = [s, C("Origin").asc(), C("Dest").asc()]
        picked = scored.orderBy(*order).limit(top)
        return picked.select(F.lit(name).alias("list"),
                             F.row_number().over(Window.orderBy(*order)).cast("int").alias("list_rank"),
                             *cols)

    return listing("best", True).unionByName(listing("worst", False))


def directional_gap(df: DataFrame, min_flights: int = 500) -> DataFrame:
    """Mean arrival delay both ways on airport pairs whose two directions are busy."""
    busy = route_stats(df).where(C("flights") >= min_flights).select("Origin", "Dest", "avg_arr_delay")
    ab = busy.where(C("Origin") < C("Dest")).select(
        C("Origin").alias("airport_a"), C("Dest").alias("airport_b"), C("avg_arr_delay").alias("delay_ab"))
    ba = busy.where(C("Origin") > C("Dest")).select(
        C("Dest").alias("airport_a"), C("Origin").alias("airport_b"), C("avg_arr_delay").alias("delay_ba"))
    pairs = ab.join(ba, ["airport_a", "airport_b"], "inner")
    a, b = scaled_int(C("delay_ab"), 2), scaled_int(C("delay_ba"), 2)
    return pairs.select("airport_a", "airport_b", "delay_ab", "delay_ba",
                        ratio_round(F.abs(a - b), 100, 2).alias("delay_gap"),
                        ratio_round(a + b, 200, 2).alias("avg_delay_gap"))


def distance_band_summary(df: DataFrame) -> DataFrame:
    """Volume and delay by distance band (<500 Short, <1500 Medium, else Long; NULL in Long)."""
    band = F.when(C("Distance") < 500, "Short").when(C("Distance") < 1500, "Medium").otherwise("Long")
    g = df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("ArrDelay").alias("sa"), F.count("ArrDelay").alias("na"),
        F.sum("Distance").alias("sd"), F.count("Distance").alias("nd"),
        count_when(C("ArrDel15") == 1).alias("delayed"),
        _mean("AirTime").alias("avg_air_time"))
    return g.select(
        "band", "flights", ratio_round(C("sa"), C("na"), 2).alias("avg_arr_delay"),
        ratio_round(C("sa").cast(DEC) * C("nd") * 100, C("na").cast(DEC) * C("sd"), 4)
        .alias("delay_per_100_miles"),
        pct_round(C("delayed"), C("flights")).alias("delayed_pct"), "avg_air_time",
        ratio_round(C("sd"), C("nd"), 2).alias("avg_distance"))


def airline_month_pivot(df: DataFrame) -> DataFrame:
    """Mean arrival delay per marketing carrier, one column per calendar month."""
    return df.groupBy("Marketing_Airline_Network").agg(*[
        ratio_round(F.sum(F.when(C("Month") == m, C("ArrDelay"))),
                    F.count(F.when(C("Month") == m, C("ArrDelay"))), 2).alias(f"m{m:02d}")
        for m in range(1, 13)])


def completion_rate(df: DataFrame) -> DataFrame:
    """(total - cancelled) / total; diverted flights count as completed."""
    return df.agg(F.count(F.lit(1)).alias("total_flights"),
                  count_when(C("Cancelled") == 1).alias("cancelled_flights")).select(
        "total_flights", "cancelled_flights",
        F.try_divide(C("total_flights") - C("cancelled_flights"), C("total_flights")).alias("completion_rate"))


def _carrier_roles(df: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (role, carrier code) occurrence: marketing and operating."""
    return df.select(F.explode(F.array(
        F.struct(F.lit("marketing").alias("role"), C("Marketing_Airline_Network").alias("carrier"),
                 *[C(c) for c in extra]),
        F.struct(F.lit("operating").alias("role"), C("Operating_Airline").alias("carrier"),
                 *[C(c) for c in extra]))).alias("r")).select("r.*")


def carrier_role_gap(df: DataFrame) -> DataFrame:
    """Flights marketed versus operated per carrier code and their absolute gap."""
    g = (_carrier_roles(df, []).where(C("carrier").isNotNull()).groupBy("carrier")
         .agg(count_when(C("role") == "marketing").alias("marketed"),
              count_when(C("role") == "operating").alias("operated")))
    return g.withColumn("gap", F.abs(C("marketed") - C("operated")))


def same_carrier_flights(df: DataFrame) -> DataFrame:
    """Carriers operating flights they market themselves."""
    return (df.where(C("Marketing_Airline_Network") == C("Operating_Airline"))
            .groupBy(C("Marketing_Airline_Network").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("flights")))


TRAFFIC_GROUPINGS = [
    ("carrier", "Marketing_Airline_Network", None), ("origin", "Origin", None),
    ("origin_state", "OriginState", None), ("route", None, None), ("year", "Year", None),
    ("quarter", "Quarter", None), ("month", "Month", None),
    ("year_carrier", "Year", "Marketing_Airline_Network"),
    ("month_carrier", "Month", "Marketing_Airline_Network"),
]


def traffic_volume(df: DataFrame) -> DataFrame:
    """Flight counts along nine traffic dimensions from one scan and one grouped shuffle."""
    structs = []
    for name, k1, k2 in TRAFFIC_GROUPINGS:
        key1 = fx.route_name(C("Origin"), C("Dest")) if name == "route" else C(k1).cast("string")
        key2 = C(k2).cast("string") if k2 else F.lit(None).cast("string")
        structs.append(F.struct(F.lit(name).alias("grouping"), key1.alias("key1"), key2.alias("key2")))
    rows = df.select(F.explode(F.array(*structs)).alias("g")).select("g.*")
    return rows.groupBy("grouping", "key1", "key2").agg(F.count(F.lit(1)).alias("flights"))


def busiest_pairs(df: DataFrame, k: int = 10, exclude_same: bool = True) -> DataFrame:
    """Busiest directed state and city pairs; same-place pairs are excluded unless asked for."""
    rows = df.select(F.explode(F.array(
        F.struct(F.lit("state").alias("level"), C("OriginState").alias("origin"),
                 C("DestState").alias("destination")),
        F.struct(F.lit("city").alias("level"), C("OriginCityName").alias("origin"),
                 C("DestCityName").alias("destination")))).alias("p")).select("p.*")
    keep = C("origin").isNotNull() & C("destination").isNotNull()
    if exclude_same:
        keep = keep & (C("origin") != C("destination"))
    g = (rows.where(keep)
         .groupBy("level", "origin", "destination").agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("level").orderBy(C("flights").desc(), C("origin"), C("destination"))
    return (g.withColumn("pair_rank", F.row_number().over(w)).where(C("pair_rank") <= k)
            .select("level", C("pair_rank").cast("int"), "origin", "destination", "flights"))


def delay_ranking(df: DataFrame, keys: list[str], measure: str = "ArrDelay", k: int | None = None,
                  min_flights: int = 1) -> DataFrame:
    """Groups of KEYS ranked by the rounded mean of MEASURE (NULL last, ties by keys); optional top k."""
    g = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), _mean(measure).alias("avg_delay"))
         .where(C("flights") >= min_flights))
    order = [C("avg_delay").desc_nulls_last()] + [C(c).asc() for c in keys]
    if k is not None:
        g = g.orderBy(*order).limit(k)
    # The ranking runs over one row per group (or over the k kept rows).
    return g.withColumn("delay_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def place_delay_ranking(df: DataFrame) -> DataFrame:
    """Operating carriers, origin states and origin cities, each ranked by rounded mean delay (NULL last, ties by name).

    Arrival delay counts for carriers and cities, departure delay for states.  One pass
    serves all three rankings; the ranks are given to one row per carrier or place.
    """
    none = F.lit(None).cast("string")
    groups = F.array(*(F.struct(F.lit(g).alias("grouping"), name.alias("name"), state.alias("state_name"), delay.alias("delay"))
                       for g, name, state, delay in [
                           ("operating_airline", C("Operating_Airline"), none, C("ArrDelay")),
                           ("origin_state", C("OriginState"), none, C("DepDelay")),
                           ("origin_city", C("OriginCityName"), C("OriginStateName"), C("ArrDelay"))]))
    means = df.select(F.inline(groups)).groupBy("grouping", "name", "state_name").agg(
        F.count(F.lit(1)).alias("flights"), _mean("delay").alias("avg_delay"))
    order = Window.partitionBy("grouping").orderBy(
        C("avg_delay").desc_nulls_last(), C("name").asc_nulls_last(), C("state_name").asc_nulls_last())
    return means.withColumn("delay_rank", F.row_number().over(order))


def route_delay_trend(df: DataFrame) -> DataFrame:
    """On-time rate per route and month with its change from the calendar month before.

    The change is NULL where that month has no flights or no rate: an older month never stands in.
    """
    arrived = fx.is_completed() & C("ArrDelay").isNotNull()
    rate = ratio_round(count_when(arrived & (C("ArrDelay") <= 15)), count_when(arrived), 4)
    months = df.groupBy("Origin", "Dest", "Year", "Month").agg(F.count(F.lit(1)).alias("flights"), rate.alias("on_time_rate"))
    number = C("Year") * 12 + C("Month")
    before = F.lag(F.struct(number.alias("number"), "on_time_rate")).over(
        Window.partitionBy("Origin", "Dest").orderBy(number))
    change = scaled_int(C("on_time_rate"), 4) - scaled_int(C("before.on_time_rate"), 4)
    return (months.withColumn("before", before)
            .withColumn("rate_change", F.when(C("before.number") == number - 1, change / F.lit(1e4)))
            .select(*months.columns, "rate_change", (C("rate_change") < 0).alias("worsening")))


def origin_delay_ranking(df: DataFrame) -> DataFrame:
    """Origins ranked by rounded mean departure delay (NULL last, ties by code)."""
    g = df.groupBy("Origin").agg(F.count(F.lit(1)).alias("flights"), _mean("DepDelay").alias("avg_dep_delay"))
    # One row per airport: the ranking window covers a bounded, small table.
    w = Window.orderBy(C("avg_dep_delay").desc_nulls_last(), C("Origin").asc())
    return g.withColumn("delay_rank", F.row_number().over(w).cast("int"))


def status_split(df: DataFrame) -> DataFrame:
    """Share of flights cancelled, diverted, delayed or on time (first match)."""
    status = (F.when(C("Cancelled") == 1, "Cancelled").when(C("Diverted") == 1, "Diverted")
              .when(C("ArrDel15") == 1, "Delayed").otherwise("On-Time"))
    g = df.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("flights"))
    return g.select("status", "flights",
                    pct_round(C("flights"), F.sum("flights").over(Window.partitionBy())).alias("pct"))


def state_dashboard(df: DataFrame) -> DataFrame:
    """Per origin state: volume, mean delays, cancelled and diverted shares."""
    return df.groupBy("OriginState").agg(
        F.count(F.lit(1)).alias("flights"), _mean("DepDelay").alias("avg_dep_delay"),
        _mean("ArrDelay").alias("avg_arr_delay"), _share(C("Cancelled") == 1).alias("cancelled_pct"),
        _share(C("Diverted") == 1).alias("diverted_pct"))


def airport_delay_balance(df: DataFrame, min_departures: int = 1000) -> DataFrame:
    """Outbound mean departure delay minus inbound mean arrival delay at busy airports."""
    roles = df.select(F.explode(F.array(
        F.struct(C("Origin").alias("airport"), F.lit(1).alias("dep"), C("DepDelay").alias("delay")),
        F.struct(C("Dest").alias("airport"), F.lit(0).alias("dep"), C("ArrDelay").alias("delay")),
    )).alias("r")).select("r.*")
    is_dep = C("dep") == 1
    g = roles.groupBy("airport").agg(
        count_when(is_dep).alias("departures"), count_when(~is_dep).alias("arrivals"),
        F.sum(F.when(is_dep, C("delay"))).alias("sd"), F.count(F.when(is_dep, C("delay"))).alias("nd"),
        F.sum(F.when(~is_dep, C("delay"))).alias("sa"), F.count(F.when(~is_dep, C("delay"))).alias("na"))
    out = g.where(C("departures") >= min_departures).select(
        "airport", F.when(C("departures") > 0, C("departures")).alias("departures"),
        ratio_round(C("sd"), C("nd"), 2).alias("avg_dep_delay"),
        F.when(C("arrivals") > 0, C("arrivals")).alias("arrivals"),
        ratio_round(C("sa"), C("na"), 2).alias("avg_arr_delay"))
    diff = scaled_int(C("avg_dep_delay"), 2) - scaled_int(C("avg_arr_delay"), 2)
    return out.withColumn("dep_minus_arr", ratio_round(diff, 100, 2))


DOMINANT_CAUSES = [("CarrierDelay", "avg_carrier"), ("WeatherDelay", "avg_weather"),
                   ("NASDelay", "avg_nas"), ("SecurityDelay", "avg_security"),
                   ("LateAircraftDelay", "avg_late_aircraft")]


def airport_dominant_cause(df: DataFrame, min_delayed: int = 1000) -> DataFrame:
    """Per busy origin over late arrivals: mean of each cause and the largest (ties: last name)."""
    g = df.where(C("ArrDel15") == 1).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("delayed_flights"), *[_mean(c).alias(a) for c, a in DOMINANT_CAUSES])
    g = g.where(C("delayed_flights") >= min_delayed)
    best = F.array_max(F.array(*[F.struct(C(a).alias("v"), F.lit(c).alias("name"))
                                 for c, a in DOMINANT_CAUSES]))
    anything = F.lit(False)
    for _, a in DOMINANT_CAUSES:
        anything = anything | C(a).isNotNull()
    return g.withColumn("dominant_cause", F.when(anything, best["name"]))


def airline_otp(df: DataFrame) -> DataFrame:
    """On-time performance per carrier for both roles; diversions with no flag count as on time."""
    rows = _carrier_roles(df, ["ArrDel15", "Cancelled", "Diverted", "ArrDelay"])
    ontime = (C("ArrDel15") == 0) | (C("ArrDel15").isNull() & (C("Cancelled") == 0))
    g = rows.groupBy("role", "carrier").agg(
        F.count(F.lit(1)).alias("total_flights"), count_when(ontime).alias("ontime_flights"),
        count_when(C("ArrDel15") == 1).alias("delayed_flights"),
        F.sum("Cancelled").cast("bigint").alias("cancelled_flights"),
        F.sum("Diverted").cast("bigint").alias("diverted_flights"),
        _mean("ArrDelay").alias("avg_arr_delay"))
    t = C("total_flights")
    return g.select("role", "carrier", "total_flights", "ontime_flights", "delayed_flights",
                    "cancelled_flights", "diverted_flights", "avg_arr_delay",
                    pct_round(C("ontime_flights"), t).alias("ontime_pct"),
                    pct_round(C("delayed_flights"), t).alias("delayed_pct"),
                    pct_round(C("cancelled_flights"), t).alias("cancel_pct"),
                    pct_round(C("diverted_flights"), t).alias("divert_pct"))


def hub_reliability(df: DataFrame, hubs: int = 10, min_flights: int = 500) -> DataFrame:
    """Airline performance at the busiest origins (a bounded top-k broadcast to a semi-join)."""
    top = (df.groupBy("Origin").agg(F.count(F.lit(1)).alias("n")).where(C("n") >= min_flights)
           .orderBy(C("n").desc(), C("Origin").asc()).limit(hubs).select("Origin"))
    at_hubs = df.join(F.broadcast(top), "Origin", "left_semi")
    return at_hubs.groupBy("Origin", "Marketing_Airline_Network").agg(
        F.count(F.lit(1)).alias("flights"), _mean("DepDelay").alias("avg_dep_delay"),
        _share(C("DepDel15") == 1).alias("dep_del15_pct"))


def airline_year_trend(df: DataFrame, top: int = 6) -> DataFrame:
    """Yearly volume, mean delay and delayed share of the largest marketing carriers."""
    leaders = (df.where(C("Marketing_Airline_Network").isNotNull())
               .groupBy("Marketing_Airline_Network").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(C("n").desc(), C("Marketing_Airline_Network").asc()).limit(top)
               .select("Marketing_Airline_Network"))
    rows = df.join(F.broadcast(leaders), "Marketing_Airline_Network", "left_semi")
    return rows.groupBy("Marketing_Airline_Network", "Year").agg(
        F.count(F.lit(1)).alias("flights"), _mean("ArrDelay").alias("avg_arr_delay"),
        _share(C("ArrDel15") == 1).alias("delayed_pct"))


SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def weekday_season_pivot(df: DataFrame) -> DataFrame:
    """Mean arrival and departure delay, weekday x season, as conditional aggregates."""
    rows = df.select("DayOfWeek", fx.season(C("Month")).alias("season"), F.explode(F.array(
        F.struct(F.lit("arrival").alias("measure"), C("ArrDelay").alias("v")),
        F.struct(F.lit("departure").alias("measure"), C("DepDelay").alias("v")))).alias("m"))
    rows = rows.select("DayOfWeek", "season", "m.*")
    return rows.groupBy("DayOfWeek", "measure").agg(*[
        ratio_round(F.sum(F.when(C("season") == s, C("v"))),
                    F.count(F.when(C("season") == s, C("v"))), 2).alias(s.lower()) for s in SEASONS])


# --------------------------------------------------------------- summaries
def yearly_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("Year").agg(
        F.count(F.lit(1)).alias("flights"), _mean("ArrDelay").alias("avg_arr_delay"),
        _mean("DepDelay").alias("avg_dep_delay"), _flag_pct("ArrDel15").alias("arr_del15_pct"),
        _flag_pct("DepDel15").alias("dep_del15_pct"), _flag_pct("Cancelled").alias("cancelled_pct"),
        _flag_pct("Diverted").alias("diverted_pct"))


def _period_summary(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"), _mean("ArrDelay").alias("avg_arr_delay"),
        _mean("DepDelay").alias("avg_dep_delay"), _flag_pct("ArrDel15").alias("arr_del15_pct"))


def monthly_summary(df: DataFrame) -> DataFrame:
    return _period_summary(df, "Month")


def weekday_summary(df: DataFrame) -> DataFrame:
    return _period_summary(df, "DayOfWeek")


def quarterly_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("Year", "Quarter").agg(
        F.count(F.lit(1)).alias("flights"), _mean("ArrDelay").alias("avg_arr_delay"),
        _flag_pct("Cancelled").alias("cancelled_pct"))


def airline_summary(df: DataFrame) -> DataFrame:
    rows = _carrier_roles(df, ["ArrDelay", "DepDelay", "ArrDel15", "Cancelled"])
    return rows.groupBy("role", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), _mean("ArrDelay").alias("avg_arr_delay"),
        _mean("DepDelay").alias("avg_dep_delay"), _flag_pct("ArrDel15").alias("arr_del15_pct"),
        _flag_pct("Cancelled").alias("cancelled_pct"),
        ratio_round(F.sum("Cancelled"), F.count("Cancelled"), 4).alias("cancel_rate"))


def origin_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("Origin", "OriginState").agg(
        F.count(F.lit(1)).alias("departures"), _mean("DepDelay").alias("avg_dep_delay"),
        _mean("TaxiOut").alias("avg_taxi_out"))


def route_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), _mean("Distance").alias("avg_distance"),
        _mean("AirTime").alias("avg_air_time"), _mean("ArrDelay").alias("avg_arr_delay"))


CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def cause_totals(df: DataFrame) -> DataFrame:
    agg = df.agg(*[x for i, c in enumerate(CAUSES) for x in (
        F.sum(c).alias(f"s{i}"), F.count(c).alias(f"n{i}"))])
    return agg.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("cause"), F.coalesce(C(f"s{i}"), F.lit(0)).cast("bigint").alias("total_minutes"),
        ratio_round(C(f"s{i}"), C(f"n{i}"), 2).alias("avg_minutes"),
        C(f"n{i}").cast("bigint").alias("attributed_rows")) for i, c in enumerate(CAUSES)])).alias("r")
    ).select("r.*")


def cause_incidence(df: DataFrame) -> DataFrame:
    """Flights with each cause > 0, overall and by season, month and day type (one grouped pass)."""
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("scope_value")),
        F.struct(F.lit("season").alias("scope"), fx.season(C("Month")).alias("scope_value")),
        F.struct(F.lit("month").alias("scope"), C("Month").cast("string").alias("scope_value")),
        F.struct(F.lit("day_type").alias("scope"),
                 F.when(C("DayOfWeek").isin(6, 7), "weekend").otherwise("weekday").alias("scope_value")))
    rows = df.select(*CAUSES, F.explode(scopes).alias("s")).select("s.*", *CAUSES)
    names = ["carrier_flights", "weather_flights", "nas_flights", "security_flights",
             "late_aircraft_flights"]
    return rows.groupBy("scope", "scope_value").agg(
        F.count(F.lit(1)).alias("flights"), *[count_when(C(c) > 0).alias(n) for c, n in zip(CAUSES, names)])


def attributed_flights_by_year(df: DataFrame) -> DataFrame:
    present = F.lit(True)
    for c in CAUSES:
        present = present & C(c).isNotNull()
    return df.where(present).groupBy("Year").agg(F.count(F.lit(1)).alias("attributed_flights"))


def cause_severity_by_weekday(df: DataFrame) -> DataFrame:
    names = [("CarrierDelay", "avg_carrier"), ("WeatherDelay", "avg_weather"),
             ("NASDelay", "avg_nas"), ("LateAircraftDelay", "avg_late_aircraft")]
    return df.groupBy("DayOfWeek").agg(
        F.count(F.lit(1)).alias("flights"),
        *[_mean(F.when(C(c) > 0, C(c))).alias(a) for c, a in names])


def daily_delay_trend(df: DataFrame) -> DataFrame:
    return (df.where(fx.is_completed() & C("FlightDate").isNotNull()).groupBy("FlightDate")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("avg_dep_delay")))


def worst_days(df: DataFrame, k: int = 20) -> DataFrame:
    order = [C("avg_dep_delay").desc(), C("FlightDate").asc()]
    top = daily_delay_trend(df).where(C("avg_dep_delay").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("day_rank"),
                      "FlightDate", "flights", "avg_dep_delay")


def hourly_profile(df: DataFrame) -> DataFrame:
    hour = F.floor(C("CRSDepTime") / 100).cast("int")
    scopes = F.array(F.lit("all"), F.when(fx.is_completed(), F.lit("completed")))
    rows = df.select(hour.alias("hour"), "DepDelay", "DepDel15", F.explode(scopes).alias("scope"))
    return rows.where(C("scope").isNotNull()).groupBy("scope", "hour").agg(
        F.count(F.lit(1)).alias("flights"), _mean("DepDelay").alias("avg_dep_delay"),
        count_when(C("DepDel15") == 1).alias("delayed_flights"))


def departure_punctuality(df: DataFrame) -> DataFrame:
    g = df.where(fx.is_completed()).agg(
        F.count(F.lit(1)).alias("flights"), _mean("DepDelay").alias("avg_dep_delay"),
        F.min("DepDelay").alias("min_dep_delay"), F.max("DepDelay").alias("max_dep_delay"),
        count_when(C("DepDel15") == 1).alias("delayed_flights"),
        count_when(C("DepDel15") == 0).alias("ontime_flights"),
        count_when(C("DepDelay") < 0).alias("early_departures"))
    return g.select("flights", "avg_dep_delay", "min_dep_delay", "max_dep_delay", "delayed_flights",
                    "ontime_flights", pct_round(C("delayed_flights"), C("flights")).alias("delayed_pct"),
                    pct_round(C("ontime_flights"), C("flights")).alias("ontime_pct"), "early_departures")


def network_kpis(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("total_flights"), count_when(C("Cancelled") == 1).alias("cancelled_flights"),
        count_when(C("Diverted") == 1).alias("diverted_flights"),
        count_when(C("DepDel15") == 1).alias("dep_delayed_flights"),
        _mean("ArrDelay").alias("avg_arr_delay"), F.min("ArrDelay").alias("min_arr_delay"),
        F.max("ArrDelay").alias("max_arr_delay"), _mean("DepDelay").alias("avg_dep_delay"),
        F.min("DepDelay").alias("min_dep_delay"), F.max("DepDelay").alias("max_dep_delay"),
        _mean("AirTime").alias("avg_air_time"))


def operations_kpis(df: DataFrame) -> DataFrame:
    """Distance and taxi means, daily volume statistics and distance extremes (two-level aggregate)."""
    daily = (df.where(C("FlightDate").isNotNull()).groupBy("FlightDate")
             .agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("operating_days"), F.sum("n").alias("dated"),
                  F.max("n").alias("max_flights_per_day"), F.min("n").alias("min_flights_per_day")))
    none = F.lit(None)
    overall = df.agg(F.sum("Distance").alias("sd"), F.count("Distance").alias("nd"),
                     F.sum("TaxiOut").alias("so"), F.count("TaxiOut").alias("no"),
                     F.sum("TaxiIn").alias("si"), F.count("TaxiIn").alias("ni"),
                     F.max("Distance").alias("longest_distance"),
                     F.min("Distance").alias("shortest_distance"))
    keys = ["sd", "nd", "so", "no", "si", "ni", "longest_distance", "shortest_distance",
            "operating_days", "dated", "max_flights_per_day", "min_flights_per_day"]
    a = overall.select(*[C(k) if k in overall.columns else none.cast("bigint").alias(k) for k in keys])
    b = daily.select(*[C(k) if k in daily.columns else none.cast("bigint").alias(k) for k in keys])
    # Two one-row aggregates stacked and folded into one row.
    one = a.unionByName(b).agg(*[F.max(k).alias(k) for k in keys])
    return one.select(
        ratio_round(C("sd"), C("nd"), 2).alias("avg_distance"),
        ratio_round(C("so"), C("no"), 2).alias("avg_taxi_out"),
        ratio_round(C("si"), C("ni"), 2).alias("avg_taxi_in"),
        F.coalesce(C("operating_days"), F.lit(0)).cast("bigint").alias("operating_days"),
        ratio_round(C("dated"), C("operating_days"), 2).alias("avg_flights_per_day"),
        C("max_flights_per_day").cast("bigint"), C("min_flights_per_day").cast("bigint"),
        C("longest_distance").cast("int"), C("shortest_distance").cast("int"))


def airport_congestion(df: DataFrame) -> DataFrame:
    """Delay, taxi-out time and cancellations of each origin by how many departures share the scheduled hour."""
    hour, _, _ = fx.clock_parts(C("CRSDepTime"))
    hours = (df.withColumn("hour", hour).where(C("FlightDate").isNotNull() & C("hour").isNotNull())
             .groupBy("Origin", "FlightDate", "hour").agg(
                 F.count(F.lit(1)).alias("departures_in_hour"), count_when(C("Cancelled") == 1).alias("cancelled"),
                 F.sum("DepDelay").alias("delay"), F.count("DepDelay").alias("delays"),
                 F.sum("TaxiOut").alias("taxi"), F.count("TaxiOut").alias("taxis")))
    flights = F.sum("departures_in_hour")
    return hours.groupBy("Origin", "departures_in_hour").agg(
        F.count(F.lit(1)).alias("airport_hours"), flights.alias("flights"),
        ratio_round(F.sum("delay"), F.sum("delays"), 2).alias("avg_dep_delay"),
        ratio_round(F.sum("taxi"), F.sum("taxis"), 2).alias("avg_taxi_out"),
        pct_round(F.sum("cancelled"), flights).alias("cancelled_pct"))
