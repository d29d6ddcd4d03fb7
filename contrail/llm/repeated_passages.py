"""Removing passages that repeat within or across documents.

A window is a run of consecutive words.  All windows that hold the same words also share
their minimiser, the smallest hash of the short word runs inside them.  Consecutive windows
with one minimiser travel together, as one packed string of word codes, to the bucket of
that minimiser.  There the windows are sorted and counted exactly.

A minimiser that very many places share would fill one bucket.  Its windows are counted one
by one instead, by an aggregation that adds up within each task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import free_name, freeing_shuffles, staged
from contrail.llm.words import run_hashes, word_hashes, words_of

SEED_WORDS = 3  # words in the short runs that minimisers are taken from
CHUNK = 1 << 19  # words handled at a time
MAX_COMMON = 1_000_000  # most minimisers that are counted window by window
PLACE = "id {id}, copy long, start int"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows (id, copy, text) of BATCHES in parts of about CHUNK words, with their word hashes and word counts."""
    for batch in batches:
        first, words, total = 0, [], 0
        for i in range(batch.num_rows):
            words.append(word_hashes(batch.column(2)[i].as_py()))
            total += len(words[-1])
            if i + 1 == batch.num_rows or total > CHUNK:
                yield batch.slice(first, len(words)), np.concatenate(words), np.array(list(map(len, words)))
                first, words, total = i + 1, [], 0


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every WIDTH consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _super_runs(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser: (row, first word in the chunk, windows, minimiser)."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    smallest = smallest_within(run_hashes(words, SEED_WORDS), window - SEED_WORDS + 1)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(row[:len(smallest)] == row[window - 1:])
    new = np.ones(len(at), bool)
    new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
    starts = np.flatnonzero(new)
    first = at[starts]
    return row[first], first, np.diff(np.append(starts, len(at))), smallest[first]


def _slices(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions first, first + 1, ... of every slice, one slice after another."""
    ends = np.cumsum(lengths)
    return np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def common_minimisers(documents: DataFrame, window: int, limit: int) -> np.ndarray:
    """Minimisers found at more than LIMIT places, sorted; LIMIT rises so that at most MAX_COMMON exist."""
    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, counts in _chunks(batches):
            found, n = np.unique(_super_runs(words, counts, window)[3].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["minimiser", "n"])

    with freeing_shuffles(documents.sparkSession):
        counted = staged(documents.mapInArrow(minimisers, "minimiser long, n long").groupBy("minimiser")
                         .agg(F.sum("n").alias("n")).where(F.col("n") > limit), "common-runs")
        total = counted.agg(F.sum("n")).first()[0] or 0
        table = counted.where(F.col("n") > total / MAX_COMMON).select("minimiser").toArrow()
    return np.sort(table["minimiser"].to_numpy().view(np.uint64))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def packed_runs(documents: DataFrame, window: int, common: np.ndarray) -> DataFrame:
    """(id, copy, start, minimiser, words): packed strings of windows, but for those of COMMON minimisers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, counts in _chunks(batches):
            row, first, n, minimiser = (x for x in _super_runs(words, counts, window))
            rare = ~_is_in(minimiser, common)
            row, first, n, minimiser = row[rare], first[rare], n[rare], minimiser[rare]
            codes = (words >> np.uint64(32)).astype(np.uint32)[_slices(first, n + window - 1)]
            ends = np.concatenate([[0], np.cumsum(4 * (n + window - 1))]).astype(np.int32)
            strings = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
            begins = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)),
                 pa.array((first - begins[row]).astype(np.int32)), pa.array(minimiser.view(np.int64)), strings],
                ["id", "copy", "start", "minimiser", "words"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(pack, PLACE.format(id=kind) + ", minimiser long, words binary")


def single_windows(documents: DataFrame, window: int, common: np.ndarray) -> DataFrame:
    """(id, copy, start, one, two): every window of a COMMON minimiser with two 64-bit hashes of its words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, counts in _chunks(batches):
            row, first, n, minimiser = _super_runs(words, counts, window)
            hot = _is_in(minimiser, common)
            at, row = _slices(first[hot], n[hot]), np.repeat(row[hot], n[hot])
            begins = np.cumsum(counts) - counts
            one, two = run_hashes(words, window), run_hashes(words ^ (words >> np.uint64(33)), window)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)),
                 pa.array((at - begins[row]).astype(np.int32)),
                 pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64))], ["id", "copy", "start", "one", "two"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(hashed, PLACE.format(id=kind) + ", one long, two long")


def repeated_in(codes: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (string, offset) of all windows that occur more than once in strings laid end to end in CODES."""
    string = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(string[:len(codes) - window + 1] == string[window - 1:])
    hashes = run_hashes(codes.astype(np.uint64), window)[at]
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    one, two = at[order[same]], at[order[same + 1]]
    for i in range(window):  # equal hashes are not enough: compare word by word
        equal = codes[one + i] == codes[two + i]
        if not equal.all():
            one, two = one[equal], two[equal]
    found = np.unique(np.concatenate([one, two]))
    begins = np.cumsum(lengths) - lengths
    return string[found], found - begins[string[found]]


def _repeats(strings: DataFrame, window: int) -> DataFrame:
    """(id, copy, start, end): word ranges covered by windows that repeat, from packed strings."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def counted(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            packed = rows["words"].chunk(0)
            ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
            codes = np.frombuffer(packed.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(np.uint32)
            string, offset = repeated_in(codes, np.diff(ends) // 4, window)
            new = np.ones(len(string), bool)
            new[1:] = (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)
            begin = np.flatnonzero(new)
            last = np.append(begin[1:], len(string))[:len(begin)] - 1
            places = rows.select(["id", "copy", "start"]).take(pa.array(string[begin])).combine_chunks()
            start = places["start"].to_numpy() + offset[begin]
            return pa.RecordBatch.from_arrays(
                [*(pa.array([], places[c].type) if not len(begin) else places[c].chunk(0) for c in ("id", "copy")),
                 pa.array(start.astype(np.int32)), pa.array((start + offset[last] - offset[begin] + window).astype(np.int32))],
                ["id", "copy", "start", "end"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("minimiser").to_numpy()
            if held and held[-1].column("minimiser")[-1].as_py() != keys[0] and sum(b.num_rows for b in held) >= 4096:
                yield counted(pa.Table.from_batches(held))
                held = []
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last and sum(b.num_rows for b in held) + last >= 4096:
                yield counted(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = [batch.slice(last)]
            else:
                held.append(batch)
        if held:
            yield counted(pa.Table.from_batches(held))

    kind = strings.schema["id"].dataType.simpleString()
    return (strings.repartition("minimiser").sortWithinPartitions("minimiser")
            .mapInArrow(count, PLACE.format(id=kind) + ", end int"))


def repeated_ranges(documents: DataFrame, window: int = 35, limit: int = 10_000) -> DataFrame:
    """(id, copy, ranges): word ranges of DOCUMENTS (id, copy, text) covered by windows that occur elsewhere too."""
    common = common_minimisers(documents, window, limit)
    ranges = _repeats(packed_runs(documents, window, common), window)
    if len(common):
        single = staged(single_windows(documents, window, common), "common-windows")
        again = single.groupBy("one", "two").count().where("count > 1").drop("count")
        ranges = ranges.union(single.join(again, ["one", "two"])
                              .select("id", "copy", "start", (F.col("start") + window).alias("end")))
    return staged(ranges.groupBy("id", "copy").agg(F.collect_set(F.struct("start", "end")).alias("ranges")),
                  "repeated-ranges")


def remove(documents: DataFrame, text: str = "text", key: str = "doc_id", window: int = 35, limit: int = 10_000) -> DataFrame:
    """DOCUMENTS with n_words, n_removed and kept: what is left once repeated passages are gone.

    A word goes if any window of WINDOW words that covers it also starts somewhere else, in
    the same document or another; all places of a passage go, the first one too.  Windows are
    judged on the input.  `kept` joins the remaining words by single spaces; it is empty for a
    NULL, blank or fully repeated text.  Rows with equal KEY and text count as separate
    documents.  Other columns stay; columns with the added names are replaced.  LIMIT is the
    number of places from which a minimiser's windows are counted one by one.
    """
    copy = F.xxhash64(F.col(text))
    found = repeated_ranges(documents.where(F.col(text).isNotNull())
                            .select(F.col(key).alias("id"), copy.alias("copy"), F.col(text).alias("text")), window, limit)
    marks, mark_id, mark_copy = (free_name(documents, n) for n in ("ranges", "id", "copy"))
    found = found.toDF(mark_id, mark_copy, marks)

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            words = words_of(value)
            if spans:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in spans], 1)
                np.add.at(edges, [s["end"] for s in spans], -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            else:
                left = words
            out.append((len(words), len(words) - len(left), " ".join(left)))
        return pa.StructArray.from_arrays([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()),
                                           pa.array([r[2] for r in out], pa.string())], ["n_words", "n_removed", "kept"])

    added = ("n_words", "n_removed", "kept")
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    result = free_name(documents, "cut")
    joined = documents.join(found.hint("shuffle_hash"),
                            F.col(key).eqNullSafe(F.col(mark_id)) & (copy == F.col(mark_copy)), "left")
    return (joined.select(*others, cut(F.col(text), F.col(marks)).alias(result))
            .select(*others, *(F.col(f"{result}.{name}").alias(name) for name in added)))
