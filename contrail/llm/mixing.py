"""Mixing overlapping sources to target weights.

Documents that belong to the same sources are interchangeable, so they are summed by
membership pattern first.  A min-cost flow then routes the words of each pattern to the
quotas of its sources.  Every repetition of a pattern costs more than the one before, so
fresh text is used up first.  Last, seeded hashes choose the documents that carry each
pattern's share: first among the longest texts, then among ever shorter ones, which close
the gap that whole documents leave.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import WORD, free_name, staged

BUCKETS = 256


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: dict[str, int], weights: dict[str, float], most: int = 3) -> dict[str, float]:
    """Words wanted of each source: all words shared by weight, at most MOST times a source's own size.

    What a full source cannot take is shared again among the others until none is above its limit.
    """
    targets, open_, left = {}, [s for s in sizes if weights[s] > 0], float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / total > most * sizes[s]]
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def route(capacity: dict[tuple[str, ...], int], quotas: dict[str, float], repeats: int = 3) -> dict:
    """Words {(pattern, source): n} that fill QUOTAS at the least cost of repetition.

    The k-th use of a pattern's words costs k.  Each step sends as much as fits along a
    cheapest path, which may take words back from one source to give them to another.
    """
    arcs: list[list[int]] = []  # [to, room, cost]; arc i ^ 1 runs backwards
    leaving: dict = {}

    def arc(a, b, room: int, cost: int = 0) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(x, []).append(len(arcs))
            leaving.setdefault(y, [])
            arcs.append([y, r, c])
        return len(arcs) - 2

    wanted = {s: round(q) for s, q in quotas.items()}
    used = {}
    for pattern, words in capacity.items():
        for k in range(1, repeats + 1):
            arc("all", ("pattern", pattern), words, k)
        used |= {(pattern, s): arc(("pattern", pattern), ("source", s), words * repeats) for s in set(pattern)}
    for s, q in wanted.items():
        arc(("source", s), "mix", q)
    while "all" in leaving:
        cost, by, queue = {"all": 0}, {}, deque(["all"])
        while queue:
            at = queue.popleft()
            for i in leaving[at]:
                to, room, price = arcs[i]
                if room > 0 and cost[at] + price < cost.get(to, 1 << 60):
                    cost[to], by[to] = cost[at] + price, i
                    queue.append(to)
        if "mix" not in by:
            break
        path, at = [], "mix"
        while at != "all":
            path.append(by[at])
            at = arcs[by[at] ^ 1][0]
        room = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= room
            arcs[i ^ 1][1] += room
    return {key: arcs[i ^ 1][1] for key, i in used.items() if arcs[i ^ 1][1] > 0}


@dataclass
class Mix:
    """A mixed table and the figures behind it.

    Columns WORDS and USES of the documents hold their size and how often the mix takes them.
    """

    documents: DataFrame
    words: str
    uses: str
    sizes: dict[str, int]
    targets: dict[str, float]
    flows: dict


def _choose(cells: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """For each size class of a pattern: uses of every document, and up to which bucket one use more."""
    total = int(cells["words"].sum())
    base = wanted // total if total else 0
    share, owed, out = (wanted - base * total) / max(1, total), 0.0, []
    for level, part in sorted(cells.groupby("level"), key=lambda x: -x[0]):
        part = part.sort_values("bucket")
        sums = np.concatenate([[0], part["words"].cumsum().to_numpy()])
        owed += share * sums[-1]
        n = int(np.abs(sums - owed).argmin())
        owed -= sums[n]
        out.append((level, base, int(part["bucket"].iloc[n]) if n < len(part) else BUCKETS))
    return pd.DataFrame(out, columns=["_level", "_base", "_cut"])


def mix(documents: DataFrame, sources: Column, weights, text: str = "text", keys: list[str] = ("doc_id",),
        repeats: int = 3, seed: int = 1) -> Mix:
    """DOCUMENTS with their size and how often the mix takes them (0 to REPEATS), in columns of names not yet used.

    SOURCES is an array of strings: the sources a document belongs to.  WEIGHTS maps the
    list of source names to {name: weight}.  The number of sources and of patterns must fit
    on the driver; documents never go there.  The choice depends on SEED, KEYS and the text
    alone, so reruns agree; exact copies with equal keys are taken alike.  Documents without
    words are taken as often as their class, which adds nothing.
    """
    # A document's own columns travel in one struct, so that they can have any names.
    sized = documents.select(
        F.struct("*").alias("document"), n_words(F.col(text)).alias("_words"),
        F.array_sort(F.array_distinct(sources)).alias("_pattern"),
        F.pmod(F.xxhash64(*keys, F.xxhash64(text), F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("_bucket"))
    sized = sized.withColumn("_level", F.length(F.bin("_words")))
    cells = staged(sized.groupBy("_pattern", "_level", "_bucket").agg(F.sum("_words").alias("words")), "mix-cells")
    capacity = {tuple(r["_pattern"]): r["words"]
                for r in cells.groupBy("_pattern").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str, int] = {}
    for pattern, n in sorted(capacity.items()):
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + n
    own = share_targets(sizes, weights(sorted(sizes)), repeats)
    flows = route(capacity, own, repeats)
    wanted: dict[tuple[str, ...], int] = {}
    for (pattern, _), n in flows.items():
        wanted[pattern] = wanted.get(pattern, 0) + n

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        pattern = tuple(part["_pattern"].iloc[0])
        cuts = _choose(part.rename(columns={"_level": "level", "_bucket": "bucket"}), wanted.get(pattern, 0))
        return cuts.assign(_pattern=[list(pattern)] * len(cuts))

    # A pattern has at most 64 size classes x BUCKETS cells, and 64 of the cuts that are broadcast.
    cuts = cells.groupBy("_pattern").applyInPandas(choose, "_level long, _base long, _cut long, _pattern array<string>")
    uses = F.least(F.col("_base") + (F.col("_bucket") < F.col("_cut")).cast("int"), F.lit(repeats))
    added = free_name(documents, "_words"), free_name(documents, "_uses")
    chosen = sized.join(F.broadcast(cuts), ["_pattern", "_level"], "left").select(
        "document.*", F.col("_words").alias(added[0]), F.coalesce(uses, F.lit(0)).cast("int").alias(added[1]))
    return Mix(chosen, *added, sizes, own, flows)
