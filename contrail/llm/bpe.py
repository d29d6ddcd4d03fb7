"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one token that can end its encoding.  The
table of these last tokens is filled from left to right: a token fits where the pair it
forms with the last token before it is itself a valid encoding.  Reading the table
backwards gives the encoding, in time linear in the length of the string.  Because a
prefix never depends on what follows, appending only extends the table, and after an
edit only the entries near it are computed again.
"""

from __future__ import annotations

import base64

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import add_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PIECES, MAX_PAIRS = 400_000, 500_000  # remembered results per Python process
SHORT = 64  # bytes of a piece of which results are remembered
NONE = -1


class Remembered(dict):
    """Results of FUNCTION by argument, but for long ones; starts anew when it holds MOST of them."""

    def __init__(self, function, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        result = self.function(key)
        if isinstance(key, int) or len(key) <= SHORT:
            self[key] = result
        return result


class Vocabulary:
    """Tokens by rank, with the encodings of short pieces and the validity of token pairs remembered."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, split
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._reset()

    def _reset(self) -> None:
        self._pattern = regex.compile(self.split)
        self.finder = ahocorasick.Automaton()  # takes text: one character per byte
        for token, rank in self.ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self._pieces = Remembered(self._piece_ids, MAX_PIECES)
        self._halves = Remembered(lambda token: self.merged(self.tokens[token], 2), len(self.ranks) + 1)
        self.pairs = Remembered(lambda pair: self.fits(pair >> 32, pair & 0xFFFFFFFF), MAX_PAIRS)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "split": self.split, "tokens": self.tokens, "longest": self.longest}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """Encoding by the definition: join the neighbours of lowest rank, down to LEAST parts, while any can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether RIGHT may follow LEFT in an encoding: no join across their border comes before their own joins.

        The joins that made both tokens are undone, the latest first; at each step the two
        parts at the border must not have been joined before the join just undone.
        """
        ranks, tokens = self.ranks, self.tokens
        latest = 1 << 60
        while ranks.get(tokens[left] + tokens[right], 1 << 60) >= latest:
            if len(tokens[left]) == len(tokens[right]) == 1:
                return True
            if len(tokens[right]) == 1 or (left > right and len(tokens[left]) > 1):
                latest, left = left, self._halves[left][1]
            else:  # of two equal joins the left one comes first
                latest, right = right + 1, self._halves[right][0]
        return False

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()

    def _piece_ids(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; each match of the split pattern is encoded on its own."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._pattern.findall(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [NONE]
        self.append(data)

    def _extend(self, until: int) -> None:
        """Add the last tokens of the prefixes of up to UNTIL bytes; of the tokens that end at a byte, only one can fit."""
        last, pairs = self.last, self.vocabulary.pairs
        base, wanted = max(0, len(last) - self.vocabulary.longest), len(last)
        for stop, (token, length) in self.vocabulary.finder.iter(self.data[base:until].decode("latin-1")):
            end = base + stop + 1
            if end == wanted and (end == length or pairs[(last[end - length] << 32) + token]):
                last.append(token)
                wanted += 1
        if len(last) <= until:
            raise ValueError(f"no token of the vocabulary ends at byte {len(last)}")

    def append(self, data: bytes) -> None:
        """Add bytes at the end; entries of the old prefixes stay as they are."""
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace bytes START to END by DATA; returns how many table entries were computed.

        Behind the edit the old entries hold again as soon as one full token length of
        unchanged bytes has the same last tokens as before.
        """
        old, shift = self.last, start + len(data) - end
        self.data, self.last = self.data[:start] + data + self.data[end:], old[:start + 1]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            if same > self.vocabulary.longest:
                self.last += old[at - shift:]
                return at - start - 1
            self._extend(at)
            unchanged = at > start + len(data) and old[at - shift] == self.last[at]
            same = same + 1 if unchanged else 0
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding of the whole string, read backwards from its last token."""
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


def read_vocabulary(path: str, split: str = SPLIT) -> Vocabulary:
    """Vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, split)


def share(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """The vocabulary on every executor; its size is that of the rank file (about 1 MB)."""
    return spark.sparkContext.broadcast(vocabulary)


def encode(documents: DataFrame, vocabulary: Broadcast, text: str = "text", into: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """DOCUMENTS with column INTO: the token ids of each whole text; NULL and empty texts have none.

    DECODED names a further column for the bytes that the ids stand for, made by the same
    Python process.  Rows, repeated ones too, and other columns stay; columns already named
    like an added one are replaced.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = [vocabulary.value.encode(t or "") for t in texts]
        ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32),
                                       np.concatenate([np.zeros(0, np.int32), *found]))
        return [ids, pa.array([vocabulary.value.decode(f.tolist()) for f in found], pa.binary())] if decoded else [ids]

    return add_columns(documents, text, f"`{into}` array<int>" + (f", `{decoded}` binary" if decoded else ""), compute)


def decode(documents: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", into: str = "bytes") -> DataFrame:
    """DOCUMENTS with column INTO: the bytes that the token ids stand for (UTF-8 of the encoded text)."""
    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        parts = np.split(lists.flatten().to_numpy(zero_copy_only=False), ends[:-1])
        return pa.array([vocabulary.value.decode(part.tolist()) for part in parts[:len(lists)]], pa.binary())

    return documents.withColumn(into, data(F.col(ids)))
