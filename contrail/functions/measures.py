"""Reliability measures defined once and reused by dimensions, marts and scoring.

Rates are kept as integer numerator / denominator pairs inside aggregations and
rounded exactly afterwards (see ``rounding``).  The reliability score is

    100 * (0.7 * on_time + 0.2 * (1 - cancelled) + 0.1 * (1 - diverted))

computed from the unrounded rates, with a NULL on-time rate counting as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.features import is_completed
from contrail.functions.rounding import ratio_round

C = F.col
WIDE = "decimal(38,0)"


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def arrival_counters(prefix: str = "") -> list[Column]:
    """Counters for the arrival on-time rate (ArrDelay <= 15 among completed flights with a delay)."""
    eligible = is_completed() & C("ArrDelay").isNotNull()
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        count_when(eligible & (C("ArrDelay") <= 15)).alias(f"{prefix}ontime_num"),
        count_when(eligible).alias(f"{prefix}ontime_den"),
        count_when(C("Cancelled") == 1).alias(f"{prefix}cancelled"),
        count_when(C("Diverted") == 1).alias(f"{prefix}diverted"),
    ]


def departure_counters(prefix: str = "") -> list[Column]:
    """Counters for the departure on-time rate (DepDelay <= 15 among non-cancelled flights with a delay)."""
    eligible = F.coalesce(C("Cancelled") == 0, F.lit(False)) & C("DepDelay").isNotNull()
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        count_when(eligible & (C("DepDelay") <= 15)).alias(f"{prefix}ontime_num"),
        count_when(eligible).alias(f"{prefix}ontime_den"),
        count_when(C("Cancelled") == 1).alias(f"{prefix}cancelled"),
        count_when(C("Diverted") == 1).alias(f"{prefix}diverted"),
    ]


def reliability_score(ontime_num, ontime_den, cancelled, diverted, n, k: int = 2) -> Column:
    """Exact 0-100 score from counts; a NULL on-time rate (no eligible flights) counts as 0."""
    a, b, c, v, m = (x.cast(WIDE) for x in (ontime_num, ontime_den, cancelled, diverted, n))
    with_rate = (a * m * 70 + b * (m - c) * 20 + b * (m - v) * 10)
    no_rate = (m - c) * 20 + (m - v) * 10
    return F.when(b > 0, ratio_round(with_rate, b * m, k)).otherwise(ratio_round(no_rate, m, k))


def rate_columns(prefix: str = "", k: int = 4) -> dict[str, Column]:
    """OnTimeRate / CancellationRate / DiversionRate / ReliabilityScore from counters."""
    p = prefix
    return {
        "OnTimeRate": ratio_round(C(f"{p}ontime_num"), C(f"{p}ontime_den"), k),
        "CancellationRate": ratio_round(C(f"{p}cancelled"), C(f"{p}n"), k),
        "DiversionRate": ratio_round(C(f"{p}diverted"), C(f"{p}n"), k),
        "ReliabilityScore": reliability_score(C(f"{p}ontime_num"), C(f"{p}ontime_den"),
                                              C(f"{p}cancelled"), C(f"{p}diverted"), C(f"{p}n")),
    }
