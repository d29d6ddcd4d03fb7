"""One-hot vectors of categorical inputs, with places fixed by the training flights."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col


class Places(NamedTuple):
    """Place of every known value per input, the place for all other values per input, and the vector's size."""

    known: dict[str, dict[str, int]]
    other: dict[str, int]
    size: int


def fit(rows: DataFrame, inputs: dict[str, Column]) -> Places:
    """Places of the values found in ROWS: input by input, frequent values first, then one place for unknown values.

    The inputs are counted in one pass.  Like a fitted indexer's labels, the distinct
    values are held on the driver: use it for categories, not for identifiers.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("input"), value.cast("string").alias("value"))
                      for i, value in enumerate(inputs.values())))
    found = (rows.select(F.inline(pairs)).where(C("value").isNotNull()).groupBy("input", "value").count()
             .orderBy("input", C("count").desc(), "value").collect())
    known, other, size = {}, {}, 0
    for i, name in enumerate(inputs):
        values = [r["value"] for r in found if r["input"] == i]
        known[name] = {value: size + at for at, value in enumerate(values)}
        other[name] = size + len(values)
        size += len(values) + 1
    return Places(known, other, size)


def active_places(places: Places, inputs: dict[str, Column]) -> Column:
    """The places of a row's values, one per input in ascending order; all other places of its vector are 0."""
    def place(name: str, value: Column) -> Column:
        known = [F.lit(x) for pair in places.known[name].items() for x in pair]
        found = F.try_element_at(F.create_map(*known), value.cast("string")) if known else F.lit(None)
        return F.coalesce(found, F.lit(places.other[name])).cast("int")

    return F.array(*(place(name, value) for name, value in inputs.items()))
