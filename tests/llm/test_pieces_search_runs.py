"""Piece encoding, ranked search and repeated stretches, against the reference library and plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import sentencepiece

from contrail.llm import jobs, lexical_search, pieces, repetitions
from contrail.llm.words import words_of
from contrail.sources.tables import read_table

ODD = [None, "", " ", "  two  spaces ", "▁marked▁", "\t\n\x00\r\n", "naïve Å 😀 �", "x" * 50_000, "a " * 20_000, "</s> <s>", "same", "same", None]
CLASHING = "doc_id long, text string, Piece_IDs string, runs int, number int, score int, id int, rank int, `a.b` int"


def table(spark, texts):
    """Rows without an id for the first text, and columns named like those that the operators add."""
    return spark.createDataFrame([(i or None, t, "p", 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)], CLASHING)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_path())


@pytest.mark.parametrize("most", [pieces.TABLE, 20])
def test_pieces_are_those_of_the_library(spark, library, most):
    encoded = pieces.encode(table(spark, ODD), pieces.read_model(jobs.piece_model_path()), decoded="back", most=most)
    assert "Piece_IDs" not in encoded.columns and "a.b" in encoded.columns
    rows = encoded.collect()
    assert sorted((r.text is None, r.text or "") for r in rows) == sorted((t is None, t or "") for t in ODD)
    for row in rows:
        want = library.encode(row.text or "", add_eos=True)
        assert (row.piece_ids, row.back) == (want, library.decode(want))
    assert pieces.encode(table(spark, ODD).limit(0), pieces.read_model(jobs.piece_model_path())).isEmpty()


def test_piece_digests(spark, library, sf0001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    rows = jobs.document_pieces(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def ranked(documents, queries, k=10):
    """Every document scored for every query."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]

    bags = [(i, terms(text)) for i, text in documents]
    n_docs, length = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    held = {}
    for _, bag in bags:
        for term in set(bag):
            held[term] = held.get(term, 0) + 1
    out = set()
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 100 - 75 + (75 * len(bag) * n_docs) // length if bag else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (
                1_000_000_000 * bag.count(t) // (1000 * bag.count(t) + 8 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out |= {(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_finds_what_scoring_every_document_finds(spark, sf0001):
    documents = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    queries = [(r.item_id, r.text) for r in read_table(spark, sf0001, "benchmark").collect()]
    rows = jobs.benchmark_matches(spark, sf0001).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == ranked(documents, queries)


def test_search_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    dice = random.Random(5)
    texts = ODD + ["Tie tie tie b"] * 15 + [" ".join(dice.choices("a b c d e Å two TIE".split(), k=dice.randrange(60))) for _ in range(300)]
    queries = [(1, "tie two B å Å"), (None, "same same a"), (3, None), (4, "absent"), (5, "x")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    rows = lexical_search.search(table(spark, texts), asked, k=12).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == ranked([(i or None, t) for i, t in enumerate(texts)], queries, 12)
    assert lexical_search.search(table(spark, texts).limit(0), asked).isEmpty()
    assert lexical_search.search(table(spark, texts), asked.limit(0)).isEmpty()


def plain_runs(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(seed: int) -> list[str]:
    dice, words = random.Random(seed), []
    while len(words) < 300:
        words += dice.choices("a b c d e f".split(), k=dice.randrange(1, 20))
        words += (words[-dice.randrange(1, 50):] * 9)[:dice.randrange(150)]
    return words


def test_runs_do_not_depend_on_how_words_arrive():
    for seed in range(60):
        words = np.array([ord(w) for w in looping(seed)])
        catchers, dice, at = repetitions.Catchers(), random.Random(seed), 0
        while at < len(words):
            step = dice.choice([1, 5, 90])
            catchers.append(words[at:at + step])
            at += step
            if dice.random() < 0.1:
                assert catchers.runs() == plain_runs(words[:at].tolist())
        assert catchers.runs() == plain_runs(words.tolist())


def test_repeated_stretches_are_collapsed(spark):
    texts = ODD + [" ".join(looping(seed)) for seed in range(100, 120)] + ["go on " * 12, "go on " * 11 + "go"]
    rows = repetitions.find(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = words_of(row.text)
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetitions.find(table(spark, texts).limit(0)).isEmpty()
