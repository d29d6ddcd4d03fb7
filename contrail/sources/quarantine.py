"""Setting landed rows with unreadable values aside before they are loaded.

The typed layer turns text that it can't read as a number or date into NULL.  Here rows
with such text go to a quarantine table instead, unchanged and with the names of the
columns at fault, so that they can be mended and landed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.schema import DATE_COLUMNS, FLIGHT_COLUMNS, INT_COLUMNS
from contrail.operators.cleaning import require_columns, text_to_date, text_to_int
from contrail.sources.bronze import to_silver, write_silver

C = F.col
FAULTS = "unreadable_columns"
TYPED = [c for c in FLIGHT_COLUMNS if c in INT_COLUMNS + DATE_COLUMNS]


def unreadable_columns() -> Column:
    """Names of the number and date columns whose text is more than spaces but has no value of the column's type."""
    def fault(name: str) -> Column:
        value = text_to_date(name) if name in DATE_COLUMNS else text_to_int(name)
        return F.when((F.trim(C(name)) != "") & value.isNull(), F.lit(name))

    return F.array_compact(F.array(*map(fault, TYPED)))


def split_landed(raw: DataFrame, typed_dir: str, quarantine_dir: str) -> None:
    """Write every row of RAW to one of two places, replacing what was there.

    Rows with an unreadable value go to QUARANTINE_DIR with the extra column
    ``unreadable_columns``, all others to the typed layer in TYPED_DIR.
    """
    require_columns(raw, FLIGHT_COLUMNS)
    judged = raw.withColumn(FAULTS, unreadable_columns())
    judged.where(F.size(FAULTS) > 0).write.mode("overwrite").parquet(quarantine_dir)
    write_silver(to_silver(judged.where(F.size(FAULTS) == 0)), typed_dir)


def fault_report(quarantined: DataFrame) -> DataFrame:
    """Rows per landed file, column and unreadable text."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), C(c).alias("raw_value")) for c in TYPED))
    faults = F.filter(cells, lambda cell: F.array_contains(FAULTS, cell["column_name"]))
    return (quarantined.select("_source_file", F.inline(faults)).groupBy("_source_file", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("unreadable_rows")))
