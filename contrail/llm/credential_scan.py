"""Finding credentials in texts, including multi-part ones whose parts are weak on their own.

Three kinds of span are strong enough to report alone: assignments to a secret-like
name, access key identifiers and long hex strings.  Other parts - account
identifiers, mixed-alphabet keys, endpoints - are common in harmless text.  They are
reported only when complementary parts lie in the same block of lines, which ends at a
blank line: a key needs an identifier, an identifier needs a key or secret, an endpoint
needs both.

Parts are joined by interval within their document, sorted by position, so a text with
many parts costs n log n and no document pair ever meets another.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import free_name


class Span(NamedTuple):
    start: int
    end: int
    kind: str


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_SECRET, MIN_ACCESS = 8, 16

IDENTIFIER = re.compile(r"""\b(?:client_?id|account|user(?:name)?|login|access_?key_?id)["']?\x20*[:=]\x20*"""
                        r"""["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"https?://[^\s\"'<>]+|(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?::\d{1,5})?(?![\w.])", re.ASCII)
BLANK_LINE = re.compile(r"\n[^\S\n]*(?=\n)")

STRONG = ("assign", "access", "hex")
KINDS = STRONG + ("identifier", "key", "endpoint")
SCHEMA = "array<struct<start:int,end:int,kind:string>>"


def strong_spans(text: str) -> list[Span]:
    """Spans reported on their own; each kind is matched leftmost and without overlaps."""
    found = [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_SECRET]
    found += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def _looks_random(part: str) -> bool:
    return (any(c.isdigit() for c in part) and any(c.islower() for c in part)
            and any(c.isupper() for c in part))


class Places:
    """Spans of a text, ready for overlap searches; an interval join against them takes n log n steps."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [start for start, _ in spans]
        self.ends = list(accumulate((end for _, end in spans), max))

    def meet(self, start: int, end: int) -> bool:
        """Whether any of the spans overlaps START to END."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts with complementary parts in the same block of lines."""
    covered = Places((s.start, s.end) for s in strong)

    def found(pattern: re.Pattern) -> list[tuple[int, int]]:
        return [m.span() for m in pattern.finditer(text) if not covered.meet(*m.span())]

    weak = {"identifier": found(IDENTIFIER), "key": [s for s in found(KEY) if _looks_random(text[slice(*s)])]}
    if not (weak["identifier"] or weak["key"] or strong):
        return []
    weak["endpoint"] = found(ENDPOINT)
    identifiers = Places([s[:2] for s in strong if s.kind == "access"] + weak["identifier"])
    secrets = Places([s[:2] for s in strong if s.kind != "access"] + weak["key"])
    needs = {"identifier": (secrets,), "key": (identifiers,), "endpoint": (identifiers, secrets)}
    edges = [0, *(m.end() for m in BLANK_LINE.finditer(text)), len(text)]
    out = []
    for kind, spans in weak.items():
        for start, end in spans:
            block = bisect_right(edges, start)
            if all(parts.meet(edges[block - 1], edges[block]) for parts in needs[kind]):
                out.append(Span(start, end, kind))
    return out


def find_spans(text: str | None) -> list[Span]:
    """All reported spans of a text by start, then kind; positions count code points, ends are exclusive."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan(documents: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """DOCUMENTS with column INTO: the credential spans of each whole text.

    A NULL or empty text has no spans.  Every row is kept, repeated ones too, and so are
    all other columns; a column already named INTO is replaced.
    """
    @F.arrow_udf(SCHEMA)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array([[s._asdict() for s in find_spans(t)] for t in texts.to_pylist()], kind)

    return documents.withColumn(into, spans(F.col(text)))


def redact(documents: DataFrame, text: str = "text", mask: str = "[removed]") -> DataFrame:
    """DOCUMENTS with every reported span of TEXT replaced by MASK; overlapping spans become one mask."""
    found = free_name(documents, "spans")

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, parts in zip(texts.to_pylist(), spans.to_pylist()):
            pieces, at = [], 0
            for s in parts if t else ():
                if s["start"] >= at:
                    pieces += [t[at:s["start"]], mask]
                at = max(at, s["end"])
            out.append("".join(pieces) + t[at:] if pieces else t)
        return pa.array(out, pa.string())

    scanned = scan(documents, text, found)
    return scanned.withColumn(text, F.when(F.size(found) > 0, masked(F.col(text), F.col(found)))
                              .otherwise(F.col(text))).select(*documents.columns)
