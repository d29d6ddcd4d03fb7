"""Near-duplicate documents by a join of parity sketches over word shingles.

A document is the set of its distinct shingles.  Each shingle flips one bit of a sketch, so
the Hamming distance of two sketches never exceeds the number of shingles in which the sets
differ.  Two similar sets of one size band differ in at most D shingles.  Their sketches are
cut into more than D segments, so at least one segment is the same in both: sets meet where
a segment is equal.  (These sketches are so wide that they are never stored: the join key of
a segment is the XOR of its shingles' hashes.)

Where sets meet, each is first verified against one of them.  Sets that stay apart are
compared by stored sketches; of the candidates only a spanning forest is verified.  That is
repeated, with new and wider sketches, until no candidate is left.  Exact copies share one
set and take part once, and large meetings are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.text import free_name, staged
from contrail.llm.words import mixed, run_hashes, word_hashes

BLOCK = 1024  # sets compared with each other in one piece of work
MAX_SEEN = 1_000_000  # sets that a task remembers, to describe copies once


class Similarity(NamedTuple):
    """Sets are linked when PARTS * intersection >= LEAST * union."""

    least: int
    parts: int

    def most_apart(self, total: int | np.ndarray) -> int | np.ndarray:
        """Largest symmetric difference of two linked sets with TOTAL members together."""
        return total * (self.parts - self.least) // (self.parts + self.least)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of SIZE words; a shorter text is one run, an empty one has none."""
    words = word_hashes(text, fold_case=True)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def set_number(found: np.ndarray) -> int:
    """64-bit number of a set: equal sets have equal numbers."""
    sums = [mixed(found).sum(dtype=np.uint64), mixed(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]
    return int(run_hashes(np.array([*sums, len(found)], np.uint64), 3).view(np.int64)[0])


@lru_cache
def band_starts(similarity: Similarity) -> np.ndarray:
    """First size of each band; linked sets lie in one band or in neighbouring ones."""
    starts, ratio = [1], (similarity.parts / similarity.least) ** 3
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] * ratio))))
    return np.array(starts)


@lru_cache
def spare_segments(smallest: int, apart: int) -> int:
    """Segments beyond APART + 1, so many that a set of SMALLEST shingles seldom uses fewer than APART + 1."""
    spare = 3 + apart // 16
    while spare < smallest:
        segments = apart + 1 + spare
        load = smallest / segments
        empty = segments * np.exp(-load)
        spread = np.sqrt(empty * (1 - (1 + load) * np.exp(-load)))
        if segments - empty - 2 * spread > apart:
            break
        spare += 1 + spare // 16
    return spare


def segment_keys(found: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Join keys of a set: its sketch segments, for its own band and the one below if partners can lie there."""
    starts, n = band_starts(similarity), len(found)
    own = int(np.searchsorted(starts, n, "right")) - 1
    smallest = -(-n * similarity.least // similarity.parts)
    keys = [np.zeros(0, np.uint64)]
    for band in {own, own - int(smallest < starts[own])}:
        apart = (int(starts[band + 1]) - 1) * (similarity.parts - similarity.least) // similarity.least
        if not apart:
            continue  # sets this small are linked only if they are equal
        # Empty segments are no meeting place, so there must be others.
        spare = spare_segments(int(starts[band]), apart)
        segments = apart + 1 + spare
        code = mixed(found + np.uint64(band))
        segment = (code % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        begins = np.flatnonzero(np.diff(segment[order], prepend=-1))
        used = segment[order[begins]].astype(np.uint64)
        values = np.bitwise_xor.reduceat(mixed(code[order]), begins)
        keys.append(mixed(values + mixed(used + np.uint64(band << 32))))
        if segments - len(used) > spare:  # too few segments in use: all such sets of the band meet
            keys.append(mixed(np.array([band], np.uint64)))
    return np.concatenate(keys).view(np.int64)


def sketch(found: np.ndarray, similarity: Similarity, turn: int = 0) -> np.ndarray:
    """Parity sketch of a set in words of 64 bits; every TURN draws other bits and has four times as many."""
    width = 1 << (max(2, (int(similarity.most_apart(2 * len(found))) // 2).bit_length()) + 2 * turn)
    code = mixed(found + np.uint64(turn + 1))
    out = np.zeros(width, np.uint64)
    np.bitwise_xor.at(out, (code >> np.uint64(6)).astype(np.int64) & (width - 1), np.uint64(1) << (code & np.uint64(63)))
    return out


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """A sketch narrowed to WIDTH words, as if it had been drawn with that width."""
    return np.bitwise_xor.reduce(bits.reshape(-1, width), axis=0)


def forest(sets: np.ndarray, roots: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray],
           similarity: Similarity) -> list[tuple[int, int]]:
    """Closest candidate pairs that join sets of different ROOTS wherever a link is possible.

    Each set of a candidate pair, chosen or not, is also given as a pair with itself.
    """
    width = min(map(len, sketches))
    bits = np.array([folded(s, width) for s in sketches])
    names, groups = np.unique(roots, return_inverse=True)
    largest, ends = np.bincount(groups).argmax(), []
    for i in np.flatnonzero(groups != largest):  # sets of the largest group are met by all others
        others = np.flatnonzero((groups != groups[i]) & ((groups == largest) | (np.arange(len(sets)) > i)))
        total = sizes[i] + sizes[others]
        distance = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = distance <= similarity.most_apart(total)
        ends.append(np.stack([np.full(near.sum(), i), others[near], distance[near] * 10_000 // total[near]], axis=1))
    pairs = np.concatenate(ends)
    out = [(sets[i], sets[i]) for i in np.unique(pairs[:, :2])]
    root = list(range(len(names)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j, _ in pairs[np.argsort(pairs[:, 2], kind="stable")].tolist():
        if (a := top(groups[i])) != (b := top(groups[j])):
            root[a] = b
            out.append((min(sets[i], sets[j]), max(sets[i], sets[j])))
    return out


def _describe(documents: DataFrame, similarity: Similarity, size: int) -> DataFrame:
    """(id, copy, n, set, keys, sketch) of DOCUMENTS (id, copy, text); equal sets share their number.

    A task gives the keys and the sketch of a set only with the first document that has it.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            n, numbers, keys, bits = [], [], [], []
            for value in batch.column(2).to_pylist():
                found = shingles(value, size)
                n.append(len(found))
                numbers.append(set_number(found))
                new = len(found) and numbers[-1] not in seen
                keys.append(segment_keys(found, similarity) if new else np.zeros(0, np.int64))
                bits.append(sketch(found, similarity).tobytes() if len(keys[-1]) else None)
                seen.add(numbers[-1])
            if len(seen) > MAX_SEEN:
                seen.clear()
            joined = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32),
                                              np.concatenate([np.zeros(0, np.int64), *keys]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                                              pa.array(numbers, pa.int64()), joined, pa.array(bits, pa.binary())],
                                             ["id", "copy", "n", "set", "keys", "sketch"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(describe, f"id {kind}, copy long, n long, set long, keys array<long>, sketch binary")


def _meetings(places: DataFrame) -> DataFrame:
    """(unit, size, hub, set): sets with a common key in PLACES (key, set); those that meet at many are listed once."""
    here = Window.partitionBy("key")
    return staged(
        places.repartition("key").distinct()
        .select(F.bit_xor(F.xxhash64("set")).over(here).alias("unit"), F.count("*").over(here).alias("size"),
                F.min("set").over(here).alias("hub"), "set")
        .where("size > 1").distinct(), "near-meetings")


def _sketches(described: DataFrame, meetings: DataFrame) -> DataFrame:
    """(set, n, sketch) of all sets that meet others."""
    return staged(described.where("sketch is not null").join(meetings.select("set").distinct(), "set", "left_semi")
                  .select("set", "n", "sketch").dropDuplicates(["set"]), "near-sketches")


def _possible(pairs: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """The PAIRS (a, b) whose sketches are not too far apart for a link."""
    @F.arrow_udf("boolean")
    def near(ones: pa.Array, others: pa.Array, totals: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(ones, others):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            width = min(len(a), len(b))
            out.append(np.bitwise_count(folded(a, width) ^ folded(b, width)).sum(dtype=np.int64))
        return pa.array(np.array(out, np.int64) <= similarity.most_apart(totals.to_numpy()))

    return staged(pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
                  .where(near("x", "y", F.col("n") + F.col("m"))).select("a", "b"), "near-pairs")


def _members(documents: DataFrame, described: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """(set, shingles) of the given SETS, read from one document each."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(value, size) for value in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_number, found), pa.int64()),
                                              pa.array([f.tobytes() for f in found], pa.binary())], ["set", "shingles"])

    chosen = (described.join(sets.distinct(), "set", "left_semi").groupBy("set")
              .agg(F.min(F.struct("copy", "id")).alias("one")).select(F.col("one.id").alias("_id"), F.col("one.copy").alias("_copy")))
    texts = documents.join(chosen, (F.col("copy") == F.col("_copy")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return staged(texts.select("text").mapInArrow(members, "set long, shingles binary").dropDuplicates(["set"]), "near-members")


def _verified(pairs: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """The PAIRS (a, b) of sets that are linked, checked on all their shingles."""
    @F.arrow_udf("boolean")
    def linked(ones: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(ones, others):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(similarity.parts * both >= similarity.least * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    sizes = similarity.parts * F.least(F.length("x"), F.length("y")) >= similarity.least * F.greatest(F.length("x"), F.length("y"))
    return staged(pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").where(sizes)
                  .where(linked("x", "y")).select("a", "b"), "near-links")


def _redrawn(members: DataFrame, similarity: Similarity, turn: int) -> DataFrame:
    """(set, n, sketch) with the sketches of a later TURN."""
    @F.arrow_udf("binary")
    def drawn(found: pa.Array) -> pa.Array:
        return pa.array([sketch(np.frombuffer(x.as_buffer(), np.uint64), similarity, turn).tobytes() for x in found], pa.binary())

    return members.select("set", (F.length("shingles") / 8).cast("long").alias("n"), drawn("shingles").alias("sketch"))


def _candidates(meetings: DataFrame, roots: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """(unit, a, b): pairs that sketches allow, a forest for each meeting of sets that are not joined yet.

    Rows with a = b list all sets of a meeting that may still have links.
    """
    def join_up(unit: pa.Table) -> pa.Table:
        bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in unit["sketch"]]
        found = forest(unit["set"].to_numpy(), unit["root"].to_numpy(), unit["n"].to_numpy(), bits, similarity)
        return pa.table([pa.array([unit["unit"][0].as_py()] * len(found), pa.int64()), *(pa.array([p[i] for p in found], pa.int64()) for i in (0, 1))],
                        names=["unit", "a", "b"])

    rooted = meetings.where("size > 2").join(roots, F.col("set") == F.col("node"), "left").select(
        "unit", "size", "set", F.coalesce("root", "set").alias("root"))
    parted = rooted.groupBy("unit").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("set"), blocks).cast("int")
    placed = (rooted.join(parted.select("unit"), "unit", "left_semi")
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("unit", F.least(block, "other").alias("one"), F.greatest(block, "other").alias("two"), "set", "root"))
    return staged(placed.join(sketches, "set").groupBy("unit", "one", "two").applyInArrow(join_up, "unit long, a long, b long"),
                  "near-candidates")


def group(documents: DataFrame, text: str = "text", key: str = "doc_id", similarity: Similarity = Similarity(4, 5),
          shingle: int = 5) -> DataFrame:
    """DOCUMENTS with n_shingles, component and keep.

    `component` is the smallest KEY that links lead to, the document's own included; a NULL key
    counts only where a component has no other.  `keep` marks the document that stands for
    its component (fully repeated rows are marked alike).

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text
    with fewer than SHINGLE words is one shingle; a NULL or blank text has none and is linked
    with nothing.  All rows and other columns stay; columns with the added names are replaced.
    """
    copy = F.xxhash64(F.col(text))
    read = documents.select(F.col(key).alias("id"), copy.alias("copy"), F.col(text).alias("text"))
    described = staged(_describe(read, similarity, shingle), "near-sets")
    meetings = _meetings(described.select(F.explode("keys").alias("key"), "set"))
    sketches = _sketches(described, meetings)
    pairs = _possible(meetings.where("set > hub").select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct(),
                      sketches, similarity)
    members = _members(read, described, pairs.select(F.explode(F.array("a", "b")).alias("set")), shingle)
    links = _verified(pairs, members, similarity)
    roots, turn = components(links), 0
    while not (pairs := _candidates(meetings, roots, sketches, similarity)).isEmpty():
        if turn == 0:  # later turns need no other sets
            members = _members(read, described, pairs.select(F.col("a").alias("set")), shingle)
        found = _verified(pairs.where("a < b").select("a", "b").distinct(), members, similarity)
        if not found.isEmpty():
            links = links.union(found)
            roots = components(links)
        # Where every pair of a forest was a link, nothing is left to compare.
        open_ = pairs.where("a < b").join(found, ["a", "b"], "left_anti").select("unit").distinct()
        meetings = _meetings(pairs.where("a = b").join(open_, "unit", "left_semi").select(F.col("unit").alias("key"), F.col("a").alias("set")))
        turn += 1
        sketches = _redrawn(members, similarity, turn)

    sets = described.join(roots, F.col("set") == F.col("node"), "left").select(
        "id", "copy", "n", F.coalesce("root", "set").alias("root")).distinct()
    first = (sets.where("n > 0").groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("none"), "id", "copy")).alias("first")))
    rows = staged(sets.where("n > 0").join(first, "root").select("id", "copy", "n", F.col("first.id").alias("component"), (
        F.col("id").eqNullSafe(F.col("first.id")) & (F.col("copy") == F.col("first.copy"))).alias("keep")).union(
        sets.where("n = 0").select("id", "copy", "n", "id", F.lit(True))), "near-groups")

    added = ("n_shingles", "component", "keep")
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    names = [free_name(documents, f"_{name}") for name in rows.columns]
    same = F.col(key).eqNullSafe(F.col(names[0])) & (copy == F.col(names[1]))
    return (documents.join(rows.toDF(*names).hint("shuffle_hash"), same)
            .select(*others, *(F.col(name).alias(new) for name, new in zip(names[2:], added))))
