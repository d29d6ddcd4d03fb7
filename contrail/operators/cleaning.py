"""Cleaning and schema checks for flight tables: names, projection, casts, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import features as fx
from contrail.functions.schema import (BUSINESS_KEY, CAUSE_COLUMNS, CODE_COLUMNS, FLIGHT_COLUMNS,
                                       INT_COLUMNS)

C = F.col

# Characters removed from raw column names; space and '=' become '_'.
NAME_DROP = [",", ";", "{", "}", "(", ")", "\n", "\t"]


def normalize_name(name: str) -> str:
    """Strip, map space and '=' to '_', drop , ; { } ( ) newline and tab; case and hyphens stay."""
    out = name.strip().replace(" ", "_").replace("=", "_")
    for ch in NAME_DROP:
        out = out.replace(ch, "")
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name`` (metadata only, no data pass)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def name_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, original and normalised name."""
    rows = [(i + 1, c, normalize_name(c)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(
        rows, "position int, original_name string, normalized_name string")


def require_columns(df: DataFrame, cols: list[str]) -> None:
    """Raise ValueError naming the missing columns, sorted."""
    missing = sorted(set(cols) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns: {missing}")


def project_columns(df: DataFrame, cols: list[str] = FLIGHT_COLUMNS, strict: bool = True) -> DataFrame:
    """Ordered projection matching names case-insensitively.

    Strict raises ValueError naming the missing columns; lenient keeps those present.
    """
    lower = {c.lower(): c for c in df.columns}
    missing = sorted(c for c in cols if c.lower() not in lower)
    if strict and missing:
        raise ValueError(f"Missing required columns: {missing}")
    return df.select(*[C(f"`{lower[c.lower()]}`").alias(c) for c in cols if c.lower() in lower])


def text_to_int(col) -> "F.Column":
    """Trimmed text to int, truncating decimals toward zero; empty or non-numeric text is NULL."""
    c = C(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("decimal(38,9)").try_cast("int")


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def text_to_date(col) -> "F.Column":
    """'yyyy-MM-dd', optionally followed by a time, that is a real calendar date; else NULL."""
    c = C(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast integer columns and FlightDate in one projection; absent columns are skipped."""
    present = set(df.columns)
    casts = {c: text_to_int(c) for c in INT_COLUMNS if c in present}
    if "FlightDate" in present:
        dtype = df.schema["FlightDate"].dataType
        if isinstance(dtype, T.StringType):
            casts["FlightDate"] = text_to_date("FlightDate")
        else:
            casts["FlightDate"] = C("FlightDate").cast("date")
    for c in list(casts):
        if c != "FlightDate" and not isinstance(df.schema[c].dataType, T.StringType):
            casts[c] = C(c).try_cast("int")
    return df.withColumns(casts)


def check_non_empty(df: DataFrame) -> bool:
    """At least one column and one row."""
    return bool(df.columns) and not df.isEmpty()


def dedupe_flights(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """One row per business key; the survivor is the smallest full row, so it is deterministic.

    A grouped ``min`` of the row struct is reduced map-side, so a key repeated
    millions of times never gathers in one task (unlike a window over the key).
    """
    rest = [c for c in df.columns if c not in key]
    g = df.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_row"))
    return g.select(*[C(c) if c in key else C(f"_row.{c}").alias(c) for c in df.columns])


def standardize_values(df: DataFrame, codes: list[str] = CODE_COLUMNS) -> DataFrame:
    """Trim every string, upper-case code columns, and turn empty text into NULL (idempotent)."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            v = F.regexp_replace(C(f.name), r"^\s+|\s+$", "")
            if f.name in codes:
                v = F.upper(v)
            out[f.name] = F.when(v != "", v)
    return df.withColumns(out)


def fill_causes(df: DataFrame, cols: list[str] = CAUSE_COLUMNS) -> DataFrame:
    """NULL cause minutes become 0 (opt-in: averages then count undelayed flights as zero)."""
    return df.fillna(0, subset=cols)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where all the given columns are present."""
    return df.dropna(subset=cols)


def completed_flights(df: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a NULL flag is not completed."""
    return df.where(fx.is_completed())
