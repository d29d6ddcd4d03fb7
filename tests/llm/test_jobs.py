"""Corpus jobs over whole tables, each result column against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest

from contrail.llm import jobs
from contrail.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                         r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(?=(AKIA[A-Z0-9]+))\1"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}  # characters of the captured part


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, base):
    return [(r.doc_id, r.text or "") for r in read_table(spark, base, "documents").select("doc_id", "text").collect()]


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_credential_spans(spark, base, texts):
    want = Counter()
    for i, text in texts:
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, pattern) in enumerate(KINDS.items())
                       for m in pattern.finditer(text) if len(m[1]) >= LEAST[kind])
        counts = Counter(kind for _, _, kind, _ in spans)
        want[(i, *(counts[k] for k in KINDS), sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)))] += 1
    assert rows(jobs.credential_spans(spark, base), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_passages_are_removed(spark, base, texts):
    every = [WORD.findall(text) for _, text in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in every for i in range(len(w) - 34))
    want = Counter()
    for (i, _), words in zip(texts, every):
        gone = {j for s in range(len(words) - 34) if windows[tuple(words[s:s + 35])] > 1 for j in range(s, s + 35)}
        want[i, len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone))] += 1
    assert rows(jobs.without_repeated_passages(spark, base), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_quality_figures(spark, base, texts):
    want = Counter()
    for i, text in texts:
        words = WORD.findall(text)
        places: dict[tuple, list[int]] = {}
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at:at + 5]), []).append(at)
        repeated = {j for found in places.values() if len(found) > 1 for at in found for j in range(at, at + 5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
             len(repeated), failed] += 1
    found = jobs.quality_verdicts(spark, base)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("base_failed and kept").isEmpty() and not found.where("kept").isEmpty()


def test_near_duplicates_of_nine_tenths(spark, base, texts):
    sets = []
    for _, text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets.append(frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset())
    distinct = [s for s in dict.fromkeys(sets) if s]
    root = {s: s for s in distinct}

    def top(s):
        while root[s] is not s:
            s = root[s]
        return s

    for n, a in enumerate(distinct):
        for b in distinct[:n]:
            if 10 * min(len(a), len(b)) >= 9 * max(len(a), len(b)) and 100 * len(a & b) >= 90 * len(a | b):
                root[top(a)] = top(b)
    first: dict[frozenset, int] = {}
    for (i, _), s in zip(texts, sets):
        if s:
            first[top(s)] = min(i, first.get(top(s), i))
    want = Counter((i, len(s), first[top(s)] if s else i) for (i, _), s in zip(texts, sets))
    assert rows(jobs.near_duplicate_groups(spark, base), "doc_id", "n_shingles", "component_id") == want


def test_token_digests(spark, base, texts):
    tiktoken = pytest.importorskip("tiktoken")
    from contrail.llm import bpe
    known = bpe.read_vocabulary(jobs.vocabulary_path())
    exact = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=known.ranks, special_tokens={})
    want = Counter()
    for i, text in texts:
        ids = exact.encode_ordinary(text)
        want[i, len(ids), sha(",".join(map(str, ids))), sha(text)] += 1
    assert rows(jobs.document_tokens(spark, base), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_source_mix_meets_its_targets(spark, base, texts):
    found = jobs.source_mix(spark, base).collect()
    source = {r.doc_id: r.source for r in read_table(spark, base, "documents").collect()}
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len(WORD.findall(text))) for i, text in texts)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    largest = max(r["size"] for r in found)
    for name, target in targets.items():
        assert target <= 3 * sizes[name] + 1e-6 and abs(taken[name] - target) <= largest
    assert all(r.source_size == sizes[source[r.doc_id]] for r in found)
