"""Exact ranked search by weighted terms, with ball trees over the documents' term vectors.

A document's score for a query is an inner product: the query's term weights times the
document's term values.  Each batch of documents is put into a tree of balls.  A ball knows
the centre and radius of its vectors, which bounds the score of every document in it.
Balls are opened in the order of their bounds until none can beat the results found so far;
only documents in opened leaves are scored, in integers.  Bounds are raised by more than
their rounding error, so the results are those of scoring every document.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_terms = re.compile(rb"[0-9a-z\x80-\xFF]+")
QUERIES = 1000  # queries searched for in one pass over the documents
LEAF = 64  # documents in a leaf


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return _terms.findall(text.encode("utf-8", "replace").lower()) if text else []


class Occurrences(NamedTuple):
    """Terms per text, and one entry per text and query term that it holds, text by text."""

    lengths: np.ndarray
    owner: np.ndarray
    term: np.ndarray
    times: np.ndarray


def occurrences(texts: list[str | None], vocabulary: dict[bytes, int]) -> Occurrences:
    terms = [terms_of(text) for text in texts]
    lengths = np.array([len(t) for t in terms], np.int64)
    codes = np.fromiter((vocabulary.get(t, -1) for t in itertools.chain.from_iterable(terms)), np.int64, lengths.sum())
    owner = np.repeat(np.arange(len(texts)), lengths)
    places, times = np.unique((owner * len(vocabulary) + codes)[codes >= 0], return_counts=True)
    return Occurrences(lengths, places // max(1, len(vocabulary)), places % max(1, len(vocabulary)), times)


class Statistics(NamedTuple):
    """Number of documents with a term, all their terms with repeats, and the documents that hold each query term."""

    documents: int
    length: int
    holding: list[int]

    def weights(self) -> np.ndarray:
        """The rarer a term, the greater its weight."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1))) for held in self.holding], np.int64)

    def values(self, found: Occurrences) -> np.ndarray:
        """Value of each entry: every repeat of a term adds less, and all count less in long documents."""
        longer = 25 + 75 * found.lengths * self.documents // max(1, self.length)
        return 1_000_000_000 * found.times // (1000 * found.times + 8 * longer[found.owner])


class Query(NamedTuple):
    """Places of a query's distinct terms, how often it has each, and their weights with repeats."""

    terms: np.ndarray
    times: np.ndarray
    weights: np.ndarray


class BallTree:
    """Documents given by their entries, halved again and again between two far ends of each ball."""

    def __init__(self, found: Occurrences, values: np.ndarray, weights: np.ndarray):
        # With the root of the weights on either side, a product is the score and both vectors are short.
        self.root = np.sqrt(weights)
        documents, starts = np.unique(found.owner, return_index=True)
        counts = np.diff(starts, append=len(found.owner))
        self.centres, self.radii, self.inner, self.leaves = [], [], {}, {}
        waiting = [(np.arange(len(documents)), None)] if len(documents) else []
        while waiting:
            mine, parent = waiting.pop()
            node = len(self.radii)
            if parent is not None:
                self.inner.setdefault(parent, []).append(node)
            own = counts[mine]
            first = np.cumsum(own) - own
            entries = np.repeat(starts[mine] - first, own) + np.arange(own.sum())
            terms, amounts = found.term[entries], values[entries] * self.root[found.term[entries]]

            def along(direction: np.ndarray) -> np.ndarray:
                return np.add.reduceat(amounts * direction[terms], first)

            squares = np.add.reduceat(amounts * amounts, first)
            centre = np.bincount(terms, amounts, len(weights)) / len(mine)
            apart = squares - 2 * along(centre) + centre @ centre
            self.centres.append(centre)
            self.radii.append(math.sqrt(max(0.0, apart.max())) + 1e-6 * math.sqrt(squares.max()))
            if len(mine) <= LEAF:
                self.leaves[node] = documents[mine], terms, values[entries], first
                continue

            def vector(at: int) -> np.ndarray:
                part = slice(first[at], first[at] + own[at])
                return np.bincount(terms[part], amounts[part], len(weights))

            one = vector(int(apart.argmax()))
            other = vector(int((squares - 2 * along(one)).argmax()))
            order = np.argsort(along(one - other), kind="stable")
            waiting += [(mine[np.sort(half)], node) for half in np.array_split(order, 2)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def search(self, query: Query, size: int, least: int, take) -> None:
        """Call TAKE(documents, scores) for leaves, best bound first; it returns the score below which none is wanted."""
        if not len(self.radii) or not len(query.terms):
            return
        asked = query.times * self.root[query.terms]
        bounds = self.centres[:, query.terms] @ asked + self.radii * math.sqrt(asked @ asked)
        bounds = bounds * (1 + 1e-9) + 1
        dense = np.zeros(size, np.int64)
        dense[query.terms] = query.weights
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            bound, node = heapq.heappop(waiting)
            if node in self.leaves:
                documents, terms, values, first = self.leaves[node]
                least = take(documents, np.add.reduceat(dense[terms] * values, first))
            else:
                for child in self.inner[node]:
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))


class Best:
    """The K best documents so far: by score, then by ascending id, those without an id last."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def least(self) -> int:
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def add(self, ids: list[int | None], documents: np.ndarray, scores: np.ndarray) -> int:
        for at in np.flatnonzero(scores >= self.least()).tolist():
            name = ids[documents[at]]
            entry = (int(scores[at]), name is not None, -(name or 0))
            if len(self.heap) < self.k:
                heapq.heappush(self.heap, entry)
            else:
                heapq.heappushpop(self.heap, entry)
        return self.least()


def measure(documents: DataFrame, vocabulary: dict[bytes, int]) -> Statistics:
    """Counts over all texts (the only column of DOCUMENTS); each task sends one row per query term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            found = occurrences(batch.column(0).to_pylist(), vocabulary)
            sums += np.concatenate([np.bincount(found.term, minlength=len(vocabulary)),
                                    [np.count_nonzero(found.lengths), found.lengths.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "n"])

    sums = dict(documents.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    holding = [sums.get(i, 0) for i in range(len(vocabulary) + 2)]
    return Statistics(holding[-2], holding[-1], holding[:-2])


def _search_block(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(number, id, score): the K best documents for each of TEXTS, found in each task by itself."""
    session = documents.sparkSession
    asked = [terms_of(text) for text in texts]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(itertools.chain.from_iterable(asked)))}
    statistics = measure(documents.select("text"), vocabulary)
    weights = statistics.weights()
    queries = []
    for terms in asked:
        places, times = np.unique(np.array([vocabulary[t] for t in terms], np.int64), return_counts=True)
        queries.append(Query(places, times, times * weights[places]))
    shared = session.sparkContext.broadcast((vocabulary, statistics, weights, queries))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, statistics, weights, queries = shared.value
        best = [Best(k) for _ in queries]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = occurrences(batch.column(1).to_pylist(), vocabulary)
            tree = BallTree(found, statistics.values(found), weights)
            for query, mine in zip(queries, best):
                tree.search(query, len(weights), mine.least(), lambda rows, scores: mine.add(ids, rows, scores))
        rows = [(number, -name if known else None, score) for number, mine in enumerate(best) for score, known, name in mine.heap]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "id", "score"])

    return documents.mapInArrow(searched, "number long, id long, score long")


def search(documents: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", k: int = 10) -> DataFrame:
    """(QUERY_KEY, rank, KEY, score): the K best documents for each row of QUERIES, fewer if fewer score above 0.

    KEY is an integer column.  Equal scores are ranked by ascending key, rows without a key
    last; repeated rows rank one by one.  A NULL or empty text matches nothing.  Queries are
    taken a thousand at a time; each such block reads the documents twice, once to count
    terms and once to search, and only K rows per query and task are shuffled.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    names = T.StructType([T.StructField("number", T.LongType()), T.StructField(query_key, queries.schema[query_key].dataType)])
    place = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    results = None
    for block in itertools.batched(queries.select(query_key, query_text).toLocalIterator(), QUERIES):
        found = (_search_block(texts, [row[1] for row in block], k).withColumn("rank", F.row_number().over(place))
                 .where(F.col("rank") <= k))
        named = documents.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], names)
        ranked = found.join(F.broadcast(named), "number").select(query_key, "rank", F.col("id").alias(key), "score")
        results = ranked if results is None else results.unionByName(ranked)
    empty = T.StructType([names[1], T.StructField("rank", T.IntegerType()), T.StructField(key, T.LongType()),
                          T.StructField("score", T.LongType())])
    return documents.sparkSession.createDataFrame([], empty) if results is None else results
