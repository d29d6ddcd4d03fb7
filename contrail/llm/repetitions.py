"""Stretches of a text that repeat a short passage again and again, and texts without the repeats.

Runs are caught online.  Words are appended to a sequence; each completed block of 8, 16,
32, ... words is a catcher that waits for its words to come again between one and two
block lengths later.  When they do, the words around both places are compared: where they
agree over a whole period there is a square (a passage twice in a row), and overlapping
squares of one period merge into a run.  Comparisons that reach the last word go on when
more words are appended.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.text import add_columns
from contrail.llm.words import STEP, mixed, words_of

LEAST = 8  # words of the smallest catcher
PERIODS = 3  # a run repeats its passage at least so often, and has at least PERIODS * LEAST words


class Run(NamedTuple):
    """A longest stretch in which words PERIOD apart are equal; PERIOD is the smallest such distance."""

    start: int
    length: int
    period: int


class Catchers:
    """The runs of a growing sequence of words, given as integers that are equal for equal words."""

    def __init__(self):
        self.words = np.zeros(0, np.int64)
        self._powers = np.ones(1, np.uint64)
        self._sums = np.zeros(1, np.uint64)  # sums of scrambled words times powers: a block's code is a difference
        self._stretches: dict[tuple[int, int], int] = {}  # (period, start) -> end of agreement, one period further

    def append(self, words: np.ndarray) -> None:
        """Add any number of words; the runs are the same however the words are split over calls."""
        before, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        more = np.full(len(words), STEP).cumprod(dtype=np.uint64) * self._powers[-1]
        self._powers = np.concatenate([self._powers, more])
        terms = mixed(words.astype(np.uint64) + np.uint64(1)) * self._powers[before:n]
        self._sums = np.concatenate([self._sums, terms.cumsum(dtype=np.uint64) + self._sums[-1]])
        for (period, start), end in self._stretches.items():
            if end == before:
                self._stretches[period, start] = end + self._agreeing(before - period, period)
        block = LEAST
        while block + 1 <= n - block:
            self._catch(block, before)
            block *= 2
        self._stretches = {(period, start): end for (period, start), end in self._stretches.items()
                           if end == n or end - start >= PERIODS * period}

    def _catch(self, block: int, before: int) -> None:
        """Find the stretches in which a catcher of BLOCK words meets its words again in a window that ends after BEFORE.

        A run has at least 2 * BLOCK - 1 words that come again one period later, for periods
        below 2 * BLOCK, so one aligned block lies within them.
        """
        window = np.arange(max(0, before - block + 1), len(self.words) - block + 1)
        own = window // block * block
        starts = own - block  # so the distance is BLOCK to 2 * BLOCK - 1
        if block == LEAST:  # the smallest catchers also take all shorter distances
            window, starts = np.concatenate([window, window]), np.concatenate([own, starts])
        ahead = (starts >= 0) & (starts < window)
        window, starts = window[ahead], starts[ahead]
        code = self._sums[window + block] - self._sums[window]
        caught = code == (self._sums[starts + block] - self._sums[starts]) * self._powers[window - starts]
        starts, periods = starts[caught], (window - starts)[caught]
        if len(starts):
            new = ~self._explained(starts, starts + periods + block, block)
            starts, periods = starts[new], periods[new]
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        bounds = np.flatnonzero(np.diff(periods, prepend=0, append=0))
        for first, last in zip(bounds, bounds[1:]):
            period, mine = int(periods[first]), starts[first:last]
            while len(mine):
                at = int(mine[0])
                agreeing = self._agreeing(at, period)
                if agreeing < block:  # equal codes of unequal words
                    mine = mine[1:]
                    continue
                end = at + agreeing
                self._stretches[period, at - self._agreeing(at, period, back=True)] = end + period
                mine = mine[np.searchsorted(mine, end - block, side="right"):]

    def _explained(self, starts: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
        """Which stretches lie within a known one whose period is at most BLOCK: they only repeat that period."""
        reach = np.zeros(len(self.words) + 1, np.int64)
        for (period, start), end in self._stretches.items():
            if period <= block:
                reach[start] = max(reach[start], end)
        return ends <= np.maximum.accumulate(reach)[starts]

    def _agreeing(self, at: int, period: int, back: bool = False) -> int:
        """Number of words from AT on (BACK: before AT) that are equal to the words PERIOD later."""
        total, size = 0, 64
        while True:
            low, high = (max(0, at - total - size), at - total) if back else (
                at + total, min(at + total + size, len(self.words) - period))
            equal = self.words[low:high] == self.words[low + period:high + period]
            unequal = np.flatnonzero(~equal[::-1] if back else ~equal)
            if len(unequal):
                return total + int(unequal[0])
            total += max(0, high - low)
            if high - low < size:
                return total
            size *= 2

    def runs(self) -> list[Run]:
        """All runs of the words so far by start, then period."""
        smallest: dict[tuple[int, int], int] = {}
        for (period, start), end in sorted(self._stretches.items()):
            if end - start >= PERIODS * max(period, LEAST):
                smallest.setdefault((start, end), period)
        return sorted((Run(start, end - start, period) for (start, end), period in smallest.items()),
                      key=lambda run: (run.start, run.period))


def runs_of(words: list[str]) -> list[Run]:
    """The runs of a list of words."""
    codes: dict[str, int] = {}
    catchers = Catchers()
    catchers.append(np.fromiter((codes.setdefault(word, len(codes)) for word in words), np.int64, len(words)))
    return catchers.runs()


def collapsed(words: list[str], runs: list[Run]) -> list[str]:
    """WORDS without those that lie in a run but not in its first period."""
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run.start + run.period:run.start + run.length] = False
    return words if keep.all() else [word for word, kept in zip(words, keep) if kept]


def find(documents: DataFrame, text: str = "text") -> DataFrame:
    """DOCUMENTS with ``runs`` and ``collapsed``: the runs of each whole text, and its words with one period of each run.

    Words are separated by ASCII white space and joined by single spaces.  NULL, empty and
    blank texts have no runs and collapse to empty text.  Rows, repeated ones too, and
    other columns stay.  Each text is worked on by itself, so nothing is shuffled.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        found, kept = [], []
        for words in map(words_of, texts):
            runs = runs_of(words)
            found.append([run._asdict() for run in runs])
            kept.append(" ".join(collapsed(words, runs)))
        return [pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))), pa.array(kept, pa.string())]

    return add_columns(documents, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", compute)
