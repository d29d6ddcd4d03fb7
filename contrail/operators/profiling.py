"""Profiling and data-quality checks that return tidy DataFrames.

Whole-table profiles are computed with ONE aggregation pass wherever possible
and then unpivoted (one row per column), instead of one job per column.  Value
profiles explode (column, value) pairs so that a single grouped shuffle, with
map-side partial aggregation, covers every column at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import features as fx
from contrail.functions.measures import count_when
from contrail.functions.rounding import pct_or_zero, pct_round
from contrail.functions.schema import BUSINESS_KEY, CAUSE_COLUMNS, MEASURE_COLUMNS

C = F.col
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _rows(aggregated: DataFrame, structs: list) -> DataFrame:
    """Unpivot a one-row aggregate into one row per struct."""
    return aggregated.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_class(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, DATE_TYPES):
        return "date"
    return "categorical"


# --------------------------------------------------------------------- shape
def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, class (numeric/date/categorical), row and column counts."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("row_count"))
    return _rows(agg, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(column_class(f.dataType)).alias("column_class"),
                 C("row_count").cast("bigint").alias("row_count"),
                 F.lit(len(fields)).alias("column_count"))
        for i, f in enumerate(fields)])


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share per column, ranked (ties by column position)."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(C(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    rows = _rows(agg, [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                C(f"_n{i}").alias("null_count"), C("_rows").alias("rows"))
                       for i, c in enumerate(names)])
    # At most one row per column, so the ranking window is tiny.
    w = Window.orderBy(C("null_count").desc(), C("position").asc())
    return rows.select("column_name", "null_count",
                       pct_or_zero(C("null_count"), C("rows")).alias("null_pct"),
                       F.row_number().over(w).cast("int").alias("null_rank"))


def _value_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value as text) for every cell of COLS, exploded in one pass."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), C(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of the values of COLS: the same for equal values only, NULL being equal to NULL."""
    values = F.struct(*(C(c).alias(f"{i}") for i, c in enumerate(cols)))
    return F.unhex(F.sha2(F.to_json(values), 256))


def cardinality_profile(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Exact distinct counts per column and for KEY; NULL optionally counted as a value.

    Keys are nearly all different, so tasks hold a digest of each instead of its values.
    """
    names = [*df.columns, "business_key"]
    parts = [F.struct(F.lit(i).alias("place"), C(c).cast("string").cast("binary").alias("value"),
                      C(c).isNotNull().alias("present")) for i, c in enumerate(df.columns)]
    present = F.lit(True)
    for k in key:
        present = present & C(k).isNotNull()
    parts.append(F.struct(F.lit(len(df.columns)).alias("place"), row_digest(key).alias("value"), present.alias("present")))
    pairs = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    per_value = pairs.groupBy("place", "value", "present").agg(F.count(F.lit(1)).alias("c"))
    name = F.element_at(F.array(*map(F.lit, names)), C("place") + 1)
    return per_value.groupBy(name.alias("column_name")).agg(
        F.count_if(C("present")).alias("distinct_count"),
        F.count(F.lit(1)).alias("distinct_with_null"),
        F.sum("c").alias("_rows"),
    ).select("column_name", "distinct_count", "distinct_with_null",
             (C("_rows") - C("distinct_with_null")).alias("surplus"))


def approx_cardinality_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates of every column in one pass (fixed memory per column)."""
    cols = df.columns
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"),
                                C(f"_d{i}").cast("bigint").alias("approx_distinct"))
                       for i, c in enumerate(cols)])


CATEGORICAL_DOMAIN = ["Marketing_Airline_Network", "Operating_Airline",
                      "Operated_or_Branded_Code_Share_Partners", "OriginState", "DestState",
                      "Year", "Month", "Cancelled", "Diverted"]


def distinct_values(df: DataFrame, cols: list[str] = CATEGORICAL_DOMAIN) -> DataFrame:
    """Sorted value domain per column (numbers numerically, text by code point); NULL not listed."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), C(c).cast("string").alias("value"),
                 (C(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
        for c in cols])).alias("p")).select("p.*").where(C("value").isNotNull())
    domain = pairs.distinct()
    w = Window.partitionBy("column_name").orderBy(C("num").asc(), C("value").asc())
    return domain.select("column_name", "value", F.row_number().over(w).cast("int").alias("ordinal"))


TOP_VALUE_COLUMNS = ["Marketing_Airline_Network", "Operating_Airline", "Origin", "Dest",
                     "OriginState", "DestState"]


def top_values(df: DataFrame, cols: list[str] = TOP_VALUE_COLUMNS, k: int = 10) -> DataFrame:
    """The k most frequent values per column (NULL is a value), with their share of rows."""
    counts = _value_pairs(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("value_count"))
    total = F.sum("value_count").over(Window.partitionBy("column_name"))
    w = Window.partitionBy("column_name").orderBy(C("value_count").desc(), C("value").asc_nulls_first())
    ranked = counts.withColumns({"_total": total, "value_rank": F.row_number().over(w)})
    return ranked.where(C("value_rank") <= k).select(
        "column_name", C("value_rank").cast("int"), "value", "value_count",
        pct_round(C("value_count"), C("_total")).alias("pct"))


# ----------------------------------------------------------------- numbers
def numeric_summary(df: DataFrame, cols: list[str] = MEASURE_COLUMNS, accuracy: int = 10000,
                    keep=None) -> DataFrame:
    """Count, mean, sample stddev, min, max and approximate quartiles per column, one pass.

    KEEP maps a column name to a Column predicate restricting which values count.
    """
    keep = keep or {}

    def value(c):
        return F.when(keep[c], C(c)) if c in keep else C(c)

    aggs = []
    for i, c in enumerate(cols):
        v = value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    agg = df.agg(*aggs)
    return _rows(agg, [F.struct(
        F.lit(c).alias("column_name"), C(f"n{i}").cast("bigint").alias("n"),
        C(f"mean{i}").alias("mean"), C(f"sd{i}").alias("stddev"),
        C(f"min{i}").cast("int").alias("min"), C(f"max{i}").cast("int").alias("max"),
        C(f"q{i}")[0].cast("int").alias("q1"), C(f"q{i}")[1].cast("int").alias("median"),
        C(f"q{i}")[2].cast("int").alias("q3")) for i, c in enumerate(cols)])


POSITIVE_COLUMNS = ["DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "CarrierDelay", "WeatherDelay",
                    "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def positive_summary(df: DataFrame, cols: list[str] = POSITIVE_COLUMNS) -> DataFrame:
    """numeric_summary over each column's values > 0 (taxi times >= 0)."""
    keep = {c: (C(c) >= 0) if c in ("TaxiOut", "TaxiIn") else (C(c) > 0) for c in cols}
    return numeric_summary(df, cols, keep=keep)


def distribution_shape(df: DataFrame, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Non-NULL count, sample standard deviation and population skewness per column."""
    agg = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.count(c).alias(f"n{i}"), F.stddev_samp(c).alias(f"sd{i}"), F.skewness(c).alias(f"sk{i}"))])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"), C(f"n{i}").cast("bigint").alias("n"),
                                C(f"sd{i}").alias("stddev"), C(f"sk{i}").alias("skewness"))
                       for i, c in enumerate(cols)])


def histogram(df: DataFrame, col: str = "ArrDelay", bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max] of an integer column; the last bin holds the max.

    The two bounds are scalars fetched first; bin numbers are then exact
    integer arithmetic, and empty bins are filled from a 1..bins range.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    scaffold = spark.range(1, bins + 1).select(C("id").cast("int").alias("bin"))
    if lo is None:
        counted = scaffold.withColumn("flight_count", F.lit(0).cast("bigint"))
        return counted.select("bin", F.lit(None).cast("double").alias("lower_edge"),
                              F.lit(None).cast("double").alias("upper_edge"), "flight_count")
    span = hi - lo
    v = C(col).cast("bigint")
    if span == 0:
        bin_no = F.lit(1)
    else:
        bin_no = F.least(F.call_function("div", (v - lo) * bins, F.lit(span)) + 1, F.lit(bins))
    counts = (df.where(C(col).isNotNull()).groupBy(bin_no.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("flight_count")))
    width = span / bins
    out = scaffold.join(counts, "bin", "left")
    return out.select(
        "bin", (F.lit(float(lo)) + (C("bin") - 1) * F.lit(width)).alias("lower_edge"),
        (F.lit(float(lo)) + C("bin") * F.lit(width)).alias("upper_edge"),
        F.coalesce(C("flight_count"), F.lit(0)).cast("bigint").alias("flight_count"))


IQR_COLUMNS = ["DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "AirTime", "Distance"]


def quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict:
    """Approximate q1 and q3 of each column (scalars fetched to the driver)."""
    row = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in cols]).first()
    return {c: (row[c][0], row[c][1]) if row[c] else (None, None) for c in cols}


def iqr_outliers(df: DataFrame, cols: list[str] = IQR_COLUMNS, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR fences and the count of values strictly outside them, per column."""
    q = quartiles(df, cols)
    aggs, structs = [], []
    for i, c in enumerate(cols):
        q1, q3 = q[c]
        if q1 is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o{i}"))
            structs.append(F.struct(F.lit(c).alias("column_name"),
                                    *[F.lit(None).cast("double").alias(x) for x in
                                      ["q1", "q3", "iqr", "lower_fence", "upper_fence"]],
                                    C(f"o{i}").alias("outlier_count")))
            continue
        iqr = float(q3 - q1)
        lo, hi = q1 - k * iqr, q3 + k * iqr
        aggs.append(F.count_if((C(c) < lo) | (C(c) > hi)).alias(f"o{i}"))
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(q1)).alias("q1"),
                                F.lit(float(q3)).alias("q3"), F.lit(iqr).alias("iqr"),
                                F.lit(float(lo)).alias("lower_fence"),
                                F.lit(float(hi)).alias("upper_fence"),
                                C(f"o{i}").alias("outlier_count")))
    return _rows(df.agg(*aggs), structs)


def outlier_rows(df: DataFrame, col: str = "ArrDelay", n: int = 20, k: float = 1.5) -> DataFrame:
    """The n largest values above the upper IQR fence, whole rows, ranked."""
    q1, q3 = quartiles(df, [col])[col]
    if q1 is None:
        return df.limit(0).select(F.lit(0).alias("outlier_rank"), *df.columns)
    fence = q3 + k * (q3 - q1)
    order = [C(col).desc()] + [C(c).asc() for c in BUSINESS_KEY if c in df.columns]
    top = df.where(C(col) > fence).orderBy(*order).limit(n)
    # n rows at most: ranking them needs no partitioning.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("outlier_rank"),
                      *df.columns)


def _corr(vx, vy, cov):
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


PAIR_FEATURES = ["DepDelay", "TaxiOut", "TaxiIn", "AirTime", "Distance", "CarrierDelay",
                 "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def pair_correlations(df: DataFrame, target: str = "ArrDelay",
                      features: list[str] = PAIR_FEATURES, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of each feature with TARGET; NULL read as 0 (nulls='zero') or pairs dropped.

    Uses stable covariance / variance aggregates and returns NULL, not an error,
    when either side is constant.
    """
    def v(c):
        return F.coalesce(C(c), F.lit(0)) if nulls == "zero" else C(c)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        x, y = v(f), v(target)
        if nulls != "zero":
            both = C(f).isNotNull() & C(target).isNotNull()
            x, y = F.when(both, x), F.when(both, y)
        aggs += [F.var_samp(x).alias(f"vx{i}"), F.var_samp(y).alias(f"vy{i}"),
                 F.covar_samp(x, y).alias(f"c{i}"), F.count(x).alias(f"n{i}")]
    agg = df.agg(*aggs)
    return _rows(agg, [F.struct(
        F.lit(f).alias("feature"), _corr(C(f"vx{i}"), C(f"vy{i}"), C(f"c{i}")).alias("correlation"),
        (C("_rows") if nulls == "zero" else C(f"n{i}")).cast("bigint").alias("pairs"))
        for i, f in enumerate(features)])


def correlation_matrix(df: DataFrame, cols: list[str] = MEASURE_COLUMNS, digits: int = 3) -> DataFrame:
    """Pearson matrix over rows where every column is present (listwise), rounded."""
    complete = df.dropna(subset=cols)
    aggs = [F.var_samp(c).alias(f"v{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    agg = complete.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when(C(f"v{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.round(_corr(C(f"v{i}"), C(f"v{j}"), C(f"c{lo}_{hi}")), digits)
            structs.append(F.struct(F.lit(a).alias("row_feature"), F.lit(b).alias("col_feature"),
                                    r.cast("double").alias("correlation")))
    return _rows(agg, structs)


# ------------------------------------------------------------------- keys
def candidate_key_check(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Rows, distinct keys (NULL is a value), surplus and uniqueness."""
    g = df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    return g.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_rows"),
                 F.count(F.lit(1)).alias("distinct_keys")).select(
        "total_rows", "distinct_keys", (C("total_rows") - C("distinct_keys")).alias("surplus"),
        (C("total_rows") == C("distinct_keys")).alias("is_unique"))


def duplicate_keys(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(C("occurrences") > 1))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplication: groups seen twice or more, surplus rows and their share.

    Rows are grouped by digest, so a task holds a few bytes of each different row.
    """
    g = df.groupBy(row_digest(df.columns).alias("digest")).agg(F.count(F.lit(1)).alias("c"))
    agg = g.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(C("c") > 1).alias("duplicate_groups"))
    surplus = C("total_rows") - C("distinct_rows")
    return agg.select("total_rows", "duplicate_groups", surplus.alias("surplus_rows"),
                      pct_or_zero(surplus, C("total_rows")).alias("surplus_pct"))


# ------------------------------------------------------------- flight checks
def null_by_status(df: DataFrame) -> DataFrame:
    """Missing delays, air time and taxi times split by (Cancelled, Diverted)."""
    names = [("DepDelay", "null_dep_delay"), ("ArrDelay", "null_arr_delay"),
             ("AirTime", "null_air_time"), ("TaxiOut", "null_taxi_out"), ("TaxiIn", "null_taxi_in")]
    return df.groupBy("Cancelled", "Diverted").agg(
        F.count(F.lit(1)).alias("flights"), *[F.count_if(C(c).isNull()).alias(n) for c, n in names])


def unexplained_nulls(df: DataFrame) -> DataFrame:
    """Completed flights without an arrival delay."""
    return df.where(fx.is_completed() & C("ArrDelay").isNull())


def delay_flag_violations(df: DataFrame) -> DataFrame:
    """Rows whose 15-minute flag disagrees with the delay minutes, per measure."""
    def parts(delay, flag):
        checked = C(delay).isNotNull() & C(flag).isNotNull()
        bad = checked & (((C(delay) >= 15) & (C(flag) != 1)) | ((C(delay) < 15) & (C(flag) != 0)))
        return F.count_if(checked), F.count_if(bad)

    dc, dv = parts("DepDelay", "DepDel15")
    ac, av = parts("ArrDelay", "ArrDel15")
    agg = df.agg(dc.alias("dc"), dv.alias("dv"), ac.alias("ac"), av.alias("av"))
    return _rows(agg, [
        F.struct(F.lit(m).alias("measure"), C(c).alias("checked"), C(v).alias("violations"),
                 pct_or_zero(C(v), C(c)).alias("violation_pct"))
        for m, c, v in [("departure", "dc", "dv"), ("arrival", "ac", "av")]])


def _valid_clock(c):
    hour = F.floor(C(c) / 100)
    minute = F.pmod(C(c), F.lit(100))
    return (C(c) == 2400) | (hour.between(0, 23) & minute.between(0, 59) & (C(c) >= 0))


def range_violations(df: DataFrame) -> DataFrame:
    """Counts of impossible or out-of-range values; NULL never counts except for the date."""
    def bad_flag(c):
        return C(c).isNotNull() & ~C(c).isin(0, 1)

    def bad_clock(c):
        return C(c).isNotNull() & ~_valid_clock(c)

    return df.agg(
        count_when(C("Distance") <= 0).alias("distance_nonpositive"),
        count_when(C("AirTime") < 0).alias("air_time_negative"),
        count_when(C("AirTime") <= 0).alias("air_time_nonpositive"),
        count_when(C("TaxiOut") < 0).alias("taxi_out_negative"),
        count_when(C("TaxiIn") < 0).alias("taxi_in_negative"),
        count_when(bad_flag("Cancelled")).alias("cancelled_bad"),
        count_when(bad_flag("Diverted")).alias("diverted_bad"),
        count_when(bad_flag("DepDel15") | bad_flag("ArrDel15")).alias("del15_bad"),
        F.count_if(C("FlightDate").isNull()).alias("null_flight_date"),
        count_when(bad_clock("CRSDepTime") | bad_clock("CRSArrTime")).alias("clock_bad"),
    )


def cause_sum_violations(df: DataFrame, tolerance: int = 1) -> DataFrame:
    """Late flights whose five recorded causes do not add up to the arrival delay."""
    total = sum((C(c) for c in CAUSE_COLUMNS[1:]), C(CAUSE_COLUMNS[0]))
    out = df.withColumns({"cause_sum": total.cast("int"), "difference": (total - C("ArrDelay")).cast("int")})
    return out.where((C("ArrDelay") > 0) & C("cause_sum").isNotNull()
                     & (F.abs(C("difference")) > tolerance))


def unattributed_delays(df: DataFrame) -> DataFrame:
    """Flights late at both ends with no CarrierDelay, over all rows and completed rows."""
    delayed = (C("DepDelay") > 0) & (C("ArrDelay") > 0)
    unattributed = delayed & C("CarrierDelay").isNull()
    done = fx.is_completed()
    agg = df.agg(count_when(delayed).alias("d_all"), count_when(unattributed).alias("u_all"),
                 count_when(delayed & done).alias("d_c"), count_when(unattributed & done).alias("u_c"))
    return _rows(agg, [F.struct(F.lit(s).alias("scope"), C(d).alias("delayed_rows"),
                                C(u).alias("unattributed_rows"),
                                pct_or_zero(C(u), C(d)).alias("unattributed_pct"))
                       for s, d, u in [("all", "d_all", "u_all"), ("completed", "d_c", "u_c")]])


def date_coverage(df: DataFrame) -> DataFrame:
    """Date span, operating days, calendar-triple consistency and scheduled time range."""
    return df.agg(
        F.min("FlightDate").alias("first_date"), F.max("FlightDate").alias("last_date"),
        F.countDistinct("FlightDate").alias("operating_days"),
        F.countDistinct("Year", "Month", "DayofMonth").alias("distinct_ymd"),
        F.min("CRSDepTime").alias("min_dep_time"), F.max("CRSDepTime").alias("max_dep_time"),
    ).select("first_date", "last_date", "operating_days", "distinct_ymd",
             (C("operating_days") == C("distinct_ymd")).alias("dates_consistent"),
             "min_dep_time", "max_dep_time")


def one_way_airports(df: DataFrame) -> DataFrame:
    """Airports seen only as origin or only as destination, from one grouped pass."""
    roles = df.select(F.explode(F.array(
        F.struct(C("Origin").alias("airport"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(C("Dest").alias("airport"), F.lit(0).alias("o"), F.lit(1).alias("d")))).alias("r"))
    g = roles.select("r.*").where(C("airport").isNotNull()).groupBy("airport").agg(
        F.sum("o").alias("as_origin"), F.sum("d").alias("as_dest"))
    return g.where((C("as_origin") == 0) | (C("as_dest") == 0)).select(
        "airport",
        F.when(C("as_dest") == 0, "origin_only").otherwise("destination_only").alias("role"),
        F.when(C("as_dest") == 0, C("as_origin")).otherwise(C("as_dest")).cast("bigint").alias("flights"))


def target_balance(df: DataFrame, flags=("ArrDel15", "DepDel15", "Cancelled", "Diverted")) -> DataFrame:
    """Count and share of each value (NULL included) of the delay and status flags."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), C(f).cast("int").alias("value")) for f in flags])).alias("p"))
    g = pairs.select("p.*").groupBy("flag", "value").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy("flag"))
    return g.select("flag", "value", "flights", pct_round(C("flights"), total).alias("pct"))
