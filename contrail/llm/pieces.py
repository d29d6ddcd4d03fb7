"""SentencePiece encoding and decoding with a table of distinct marked words.

The encoder writes every space as the marker "▁" and joins characters to pieces.  No piece
of the model holds a marker behind another character, so a text can be cut before such
markers and each cut word encoded by itself.  Common words are encoded once for the whole
corpus and kept in a table; a text's ids are those of its words, put together by position.
"""

from __future__ import annotations

import array
import heapq
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from contrail.llm.text import add_columns

MARK = "▁"
CONTROLS = "\x00-\x0C\x0E-\x1F"  # no piece holds one of these (all but CR), so they are words by themselves
_words = re.compile(f"{MARK}*[^{MARK}{CONTROLS}]+|{MARK}+|[{CONTROLS}]")
TABLE = 200_000  # most words in the table
RARE = 400_000  # most other words that a task remembers
SHORT = 64  # characters of a word that is remembered


def marked_words(text: str | None) -> list[str]:
    """The words of a text with its spaces as markers, and one marker before it; joined, they are the whole text."""
    return _words.findall(MARK + text.replace(" ", MARK)) if text else []


class Pieces:
    """The pieces of a BPE model with byte fallback, and how they are joined."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
        normal = {p.piece: (p.score, i) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        plain = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or plain.precompiled_charsmap or plain.remove_extra_whitespaces or not plain.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged text are supported")
        if any(len(_words.findall(piece)) > 1 for piece in normal):
            raise ValueError("a piece of this model crosses the border of a word")
        self.normal, self.end = normal, proto.trainer_spec.eos_id
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.surface = [p.piece.replace(MARK, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.cost = {piece: -score for piece, (score, _) in normal.items()}
        self.ids = {piece: i for piece, (_, i) in normal.items()}

    def _ids(self, parts: Iterable[str]) -> list[int]:
        """Ids of pieces; a character that is none is given by its bytes."""
        parts = list(parts)
        ids = list(map(self.ids.get, parts))
        if None in ids:
            ids = [i for part, found in zip(parts, ids) for i in ([self.bytes[b] for b in part.encode()] if found is None else [found])]
        return ids

    def segment(self, word: str) -> list[int]:
        """Ids of a marked word: the neighbours that make the best piece are joined first, the left ones of equals."""
        if len(word) > SHORT:
            return self._segment_long(word)
        parts, cost = list(word), self.cost.get
        joins = [cost(left + right, math.inf) for left, right in itertools.pairwise(parts)]
        while joins and (best := min(joins)) < math.inf:
            i = joins.index(best)
            parts[i] += parts.pop(i + 1)
            del joins[i]
            if i:
                joins[i - 1] = cost(parts[i - 1] + parts[i], math.inf)
            if i < len(joins):
                joins[i] = cost(parts[i] + parts[i + 1], math.inf)
        return self._ids(parts)

    def _segment_long(self, word: str) -> list[int]:
        """Like SEGMENT, with the possible joins in a heap instead of a list that is searched for each join."""
        parts: list[str | None] = list(word)
        following, former = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        joins: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (piece := parts[left] + parts[right]) in self.normal:
                heapq.heappush(joins, (-self.normal[piece][0], left, right, piece))

        for i in range(1, len(parts)):
            offer(i - 1, i)
        while joins:
            _, left, right, piece = heapq.heappop(joins)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right] = piece, None
            following[left] = following[right]
            if following[left] < len(parts):
                former[following[left]] = left
            offer(former[left], left)
            offer(left, following[left])
        return self._ids(filter(None, parts))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded to IDS, with markers as spaces and without the added first space."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


class WordIds(dict):
    """Ids of words as bytes: those of the table, and up to RARE others since they were last forgotten."""

    def __init__(self, pieces: Pieces, table: dict[str, bytes]):
        super().__init__(table)
        self.pieces, self.table = pieces, table

    def __missing__(self, word: str) -> bytes:
        ids = as_bytes(self.pieces.segment(word))
        if len(word) <= SHORT:
            if len(self) >= len(self.table) + RARE:
                self.clear()
                self.update(self.table)
            self[word] = ids
        return ids


def as_bytes(ids: list[int]) -> bytes:
    return array.array("i", ids).tobytes()


def read_model(path: str) -> Pieces:
    """The pieces of a model file."""
    with open(path, "rb") as file:
        return Pieces(file.read())


def word_table(documents: DataFrame, pieces: Broadcast, text: str = "text", most: int = TABLE) -> dict[str, bytes]:
    """Ids of the words that make up at least 1 / MOST of all words each, so of MOST words at most.

    Every batch of texts counts its words before they are shuffled.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column(0).to_pylist():
                counts.update(marked_words(value))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])

    @F.arrow_udf("binary")
    def ids(words: pa.Array) -> pa.Array:
        return pa.array([as_bytes(pieces.value.segment(word)) for word in words.to_pylist()], pa.binary())

    counts = documents.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * most >= total).select("word", ids("word"))
    return {word: bytes(found) for word, found in common.collect()}


def encode(documents: DataFrame, pieces: Pieces, text: str = "text", into: str = "piece_ids", decoded: str | None = None,
           most: int = TABLE) -> DataFrame:
    """DOCUMENTS with column INTO: the piece ids of each whole text and an end id; NULL and empty texts have only that.

    Words outside the table of common ones are rare; they are encoded where they occur, and a
    task remembers them for a while.  DECODED names a further column for the text that the ids
    stand for.  Rows, repeated ones too, and other columns stay.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(pieces)
    common = context.broadcast(word_table(documents, shared, text, most))

    end = as_bytes([pieces.end])
    held: list[WordIds] = []  # made by each task when it starts

    def compute(texts: list[str | None]) -> list[pa.Array]:
        if not held:
            held.append(WordIds(shared.value, common.value))
        ids_of = held[0].__getitem__
        found = [np.frombuffer(b"".join(map(ids_of, marked_words(value))) + end, np.int32) for value in texts]
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
        return [lists, pa.array([shared.value.decode(ids.tolist()) for ids in found], pa.string())] if decoded else [lists]

    return add_columns(documents, text, f"`{into}` array<int>" + (f", `{decoded}` string" if decoded else ""), compute)
