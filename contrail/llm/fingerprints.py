"""Document fingerprints that survive edits (I-Match with randomised lexicons).

A lexicon keeps the terms within a band of inverse document frequency: neither function
words nor one-off strings.  A text's distinct lexicon terms are hashed as a set, once for
each of several random subsets of the lexicon.  An edit changes only the hashes of the
subsets that hold a changed term, so the share of equal hashes tells how alike two texts are.
Subsets come in levels of falling density, to suit short and long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import free_name, staged

SPACE = r"[\x20\x09-\x0D]+"
LEVELS = (1, 4, 16, 64)  # at level d a subset holds one in SUBSETS * d terms
SUBSETS = 12


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text; NULL and empty texts have none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def build_lexicon(documents: DataFrame, text: str = "text", min_share: float = 0.0005, max_share: float = 0.1) -> DataFrame:
    """(term): hashes of all terms found in MIN_SHARE to MAX_SHARE of the documents.

    There are at most 1 / MIN_SHARE times as many as an average text has distinct terms,
    however many documents there are.
    """
    rows = documents.count()
    counts = documents.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    band = F.col("count").between(max(2.0, min_share * rows), max(2.0, max_share * rows))
    return staged(counts.where(band).select("term"), "lexicon")


def fingerprint(documents: DataFrame, lexicon: DataFrame, texts: dict[str, str]) -> DataFrame:
    """DOCUMENTS with fingerprints in place of texts; TEXTS names the new column for each text column.

    A fingerprint has the subset hashes joined by '.', level by level; a subset without a term
    is empty.  A text without any lexicon term is fingerprinted by all its terms.  Equal texts
    have equal fingerprints; a NULL, empty or blank text has only empty subsets.

    Terms are looked up in a broadcast lexicon, and rows that are already partitioned by one
    of their other columns stay where they are.
    """
    others = [c for c in documents.columns if c not in texts]
    row, which, every, term, listed, number, parts = (free_name(documents, f"_{name}") for name in (
        "row", "which", "every", "term", "listed", "number", "parts"))
    levels = {d: free_name(documents, f"_level_{d}") for d in LEVELS}
    found = (documents.withColumn(row, F.monotonically_increasing_id())
             .select(*others, row, F.posexplode(F.array(*(terms(F.col(c)) for c in texts))).alias(which, every))
             .select(*others, row, which, F.explode_outer(every).alias(term))
             .join(F.broadcast(lexicon.select(F.col("term").alias(term), F.lit(True).alias(listed))), term, "left"))
    place = F.pmod(F.xxhash64(term, F.lit(1)), F.lit(SUBSETS * LEVELS[-1]))
    # The terms of a text are distinct, so XOR gives equal codes for equal sets in any order.
    codes = [F.bit_xor(F.when(F.col(term).isNotNull() & (place % (SUBSETS * d) < SUBSETS), F.xxhash64(term, F.lit(2)))).alias(name) for d, name in levels.items()]
    subset = F.when(F.col(term).isNotNull(), place % SUBSETS).alias(number)
    subsets = found.groupBy(*others, row, which, listed, subset).agg(*codes)
    rows = subsets.groupBy(*others, row).agg(F.collect_list(F.struct(
        F.col(which).alias("which"), F.col(listed).alias("listed"), F.col(number).alias("number"),
        F.array(*levels.values()).alias("codes"))).alias(parts))

    def joined(held: Column) -> Column:
        def code(level: int, subset: int) -> Column:
            value = F.get(F.filter(held, lambda p: p["number"] == subset), F.lit(0))["codes"][level]
            return F.coalesce(F.substring(F.hex(value), -8, 8), F.lit(""))
        return F.array_join(F.array(*(code(level, subset) for level in range(len(LEVELS)) for subset in range(SUBSETS))), ".")

    def printed(i: int) -> Column:
        mine = F.filter(parts, lambda p: p["which"] == i)
        return bound(bound(mine, lambda m: F.when(F.exists(m, lambda p: p["listed"].isNotNull()), F.filter(
            m, lambda p: p["listed"].isNotNull())).otherwise(m)), joined)

    return rows.select(*others, *(printed(i).alias(name) for i, name in enumerate(texts.values())))


def bound(value: Column, use) -> Column:
    """USE(VALUE) with VALUE computed once, however often USE refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(one: Column, other: Column) -> Column:
    """Likeness (0 to 1) of two fingerprints: the largest share of equal subsets at any level.

    A level counts when at least a third of its subsets hold terms in either text, or when
    it is the densest.  Two fingerprints without any term are alike only if both are present.
    """
    pairs = F.arrays_zip(F.split(one, r"\.").alias("a"), F.split(other, r"\.").alias("b"))
    shares = []
    for level in range(len(LEVELS)):
        part = F.filter(F.slice(pairs, level * SUBSETS + 1, SUBSETS), lambda p: (p["a"] != "") | (p["b"] != ""))
        equal = F.size(F.filter(part, lambda p: p["a"] == p["b"]))
        enough = F.size(part) >= (SUBSETS // 3 if level else 1)
        shares.append(F.when(enough, equal / F.size(part)).otherwise(0.0))
    return F.when(one == other, 1.0).otherwise(F.greatest(*shares))
