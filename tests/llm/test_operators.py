"""Corpus operators on small, invented rows, against plain Python versions of what they compute."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import (bpe, credential_scan, fingerprints, language, mixing, near_duplicates, quality_rules,
                          repeated_passages, toxicity, url_filter)
from contrail.llm.text import staged
from contrail.llm.words import words_of

SCHEMA = "doc_id long, text string, lang string, source string, keep string, component string"


def table(spark, texts):
    """Documents with a NULL id, and columns whose names clash with added ones."""
    return spark.createDataFrame([(i or None, t, "en", "a", "k", "c") for i, t in enumerate(texts)], SCHEMA)


def passage(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n))


ODD = [None, "", " \n\t", "one", None, "", "a " * 200, "x" * 100_000, passage(1, 20_000)]


@pytest.mark.parametrize("limit", [10_000, 1])
def test_repeated_passages(spark, limit):
    shared = passage(2, 40)
    texts = ODD + [f"{passage(3, 30)} {shared} {passage(4, 9)}", f"start {shared}", passage(5, 50), passage(5, 50), passage(5, 34)]
    got = {(r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in
           repeated_passages.remove(table(spark, texts), limit=limit).collect()}
    every = [words_of(t) for t in texts]
    windows = [tuple(w[i:i + 35]) for w in every for i in range(len(w) - 34)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    want = set()
    for i, w in enumerate(every):
        gone = {j for s in range(len(w) - 34) if tuple(w[s:s + 35]) in again for j in range(s, s + 35)}
        want.add((i or None, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert got == want


def test_near_duplicates(spark):
    base = passage(7, 120).split()
    chain = [" ".join(base[i * 5:] + passage(50 + i, i * 5).split()) for i in range(6)]  # each is close to the next only
    texts = ODD + chain + [chain[0].upper(), passage(8, 60), passage(8, 60)]
    got = near_duplicates.group(table(spark, texts), similarity=near_duplicates.Similarity(4, 5), shingle=3).collect()
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words_of((t or "").lower())) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 5 * len(a & b) >= 4 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert {(r["doc_id"], r["n_shingles"], r["component"]) for r in got} == {
        (i or None, len(s), root[i] or None) for i, s in enumerate(sets)}
    assert sum(r["keep"] for r in got) == len(set(root))


def test_unlike_sets_seldom_share_a_key():
    random, similarity = np.random.default_rng(13), near_duplicates.Similarity(4, 5)
    for size in near_duplicates.band_starts(similarity)[5:12].tolist():
        keys = [near_duplicates.segment_keys(random.integers(0, 1 << 63, size).astype(np.uint64), similarity) for _ in range(200)]
        assert np.unique(np.concatenate(keys), return_counts=True)[1].max() < 20


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, passage(11, 40))] * 3 + [(None, passage(12, 40))] * 3 + [(2, ""), (2, ""), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted(
        [(1, rows[0][1]), (0, rows[3][1]), (2, ""), (2, ""), (0, ""), (0, "")])


def test_credentials(spark):
    # All credentials are made up for this test.
    key = "aB3dE5gH7jK9mN1pQ3sT5vX7"
    texts = ["password = hunter22x and token: short", f"AKIA{'Q' * 16} {'0af' * 12}", f"account=shop {key} https://db.example/x",
             f"just {key} alone", "account=shop\n \n" + key, None, "",
             f"[default]\naws_access_key_id = AKIA{'Q' * 16}\nregion = north{' ' * 300}\naws_secret_access_key = {key * 2}\n",
             "account=shop\n" + key]
    kinds = [[s["kind"] for s in r["spans"]] for r in credential_scan.scan(table(spark, texts)).orderBy(F.col("doc_id")).collect()]
    assert kinds == [["assign"], ["access", "hex"], ["identifier", "key", "endpoint"], [], [], [], [],
                     ["access", "key"], ["identifier", "key"]]
    masked = [r["text"] for r in credential_scan.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "[removed] and token: short" and masked[3:7] == texts[3:7]
    assert key not in masked[7] + masked[8]


def test_byte_pairs_round_trip_and_edits(spark):
    tiktoken = pytest.importorskip("tiktoken")
    known = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    exact = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=known.ranks, special_tokens={})
    texts = [t for t in ODD if t != "x" * 100_000] + ["Größe 12345  !!\n\n été 東京 🙂 don't", "x" * 3000]
    shared = bpe.share(spark, known)
    rows = bpe.decode(bpe.encode(table(spark, texts), shared), shared).collect()
    assert all(r["token_ids"] == exact.encode_ordinary(r["text"] or "") and bytes(r["bytes"]).decode() == (r["text"] or "") for r in rows)
    piece = bpe.Prefixes(known, b"internationalisations")
    piece.append(b"verfahren")
    piece.replace(3, 5, b"xyz")
    assert piece.ids() == bpe.Prefixes(known, b"intxyznationalisationsverfahren").ids()


def test_columns_of_any_name_stay(spark):
    names = ["_words", "_uses", "_level", "_level_1", "_block", "_listed", "_counts", "_toxicity", "copy", "keep", "Component", "document"]
    docs = table(spark, [passage(i, 50) for i in range(6)] + ODD[:3]).drop("keep", "component").select(
        "*", *(F.concat(F.lit(name), F.col("text")).alias(name) for name in names))
    want = sorted(map(repr, docs.select(*names).collect()))

    def rows(found):
        return sorted(map(repr, found.select(*names).collect()))

    assert rows(mixing.mix(docs, F.array("source"), lambda sources: dict.fromkeys(sources, 1.0)).documents) == want
    assert rows(quality_rules.judge(docs, [])) == want
    assert rows(url_filter.judge(docs.withColumn("url", F.lit("http://a.b/")), [], spark.createDataFrame([("http://a.b",)], "url string"))) == want
    assert rows(fingerprints.fingerprint(docs, fingerprints.build_lexicon(docs), {"text": "print"})) == want
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.balanced):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and rows(found) == want
    assert "n_words" in quality_rules.judge(docs.withColumn("N_Words", F.lit("x")), []).columns


def test_source_mix(spark):
    docs = table(spark, [passage(i, 1 + i % 90) for i in range(600)] + ODD[:6]).withColumn(
        "source", F.when(F.col("doc_id") % 7 == 0, "small").when(F.col("doc_id") % 7 < 4, "middle").otherwise("large"))
    sources = F.when(F.col("doc_id") % 5 == 0, F.array("source", F.lit("shared"))).otherwise(F.array("source"))
    mixed = mixing.mix(docs, sources, lambda names: {n: 3.0 if n == "small" else 1.0 for n in names})
    taken = mixed.documents.agg(F.sum(F.col(mixed.words) * F.col(mixed.uses)), F.max(mixed.uses)).first()
    assert taken[0] == pytest.approx(sum(mixed.flows.values()), rel=0.02) and taken[1] <= 3
    for source, target in mixed.targets.items():
        assert sum(n for (_, s), n in mixed.flows.items() if s == source) == pytest.approx(target, abs=1)


def test_urls(spark):
    urls = ["HTTP://Shop.Example.com:80/a/?b=2&a=1#x", "https://www.shop.example.com/a?a=1&b=2&utm_source=q", "https://shop.example.com/b",
            "https://x.net/", "https://badnet/", "no address", None, ""]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    rules = [url_filter.UrlRule("net", "/", "block"), url_filter.UrlRule("x.net", "/", "allow")]
    got = [r["verdict"] for r in url_filter.judge(pages.coalesce(1), rules, pages.limit(1).select("url")).collect()]
    assert sorted(got) == ["allow"] * 6 + ["block"] * 2
    none = url_filter.judge(pages, [], pages.where("false").select("url"))
    assert {r["verdict"] for r in none.collect()} == {"allow"}


def test_fingerprints(spark):
    docs = table(spark, ODD + [passage(9, 300), passage(9, 300) + " more", passage(10, 300)])
    lexicon = fingerprints.build_lexicon(docs)
    found = [r[0] for r in fingerprints.fingerprint(docs.select("doc_id", "text"), lexicon, {"text": "print"}).orderBy(
        F.col("doc_id").asc_nulls_first()).select("print").collect()]
    pairs = spark.createDataFrame([(found[9], found[9]), (found[9], found[10]), (found[9], found[11])], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and near > 0.8 > 0.3 > far and found[0] == found[1] == found[2]


def test_fingerprints_use_every_term_of_the_band(spark):
    common = " ".join(f"c{i}" for i in range(11_000))
    texts = [common] * 3 + [f"c0 {' '.join(f'{x}{i}' for i in range(40))}" for x in "aabb"] + [""] * 70
    docs = table(spark, texts)
    lexicon = fingerprints.build_lexicon(docs)
    assert lexicon.count() == 11_080
    one, other = (r[0] for r in fingerprints.fingerprint(
        docs.where("doc_id in (4, 6)"), lexicon, {"text": "print"}).select("print").collect())
    assert one != other
    both = fingerprints.fingerprint(docs.withColumn("again", F.col("text")), lexicon, {"text": "a", "again": "b"})
    assert both.where("a = b").count() == both.count() == len(texts)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_learned_operators_on_held_out_documents(spark, documents):
    docs, labels = documents
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = docs.join(labels, "doc_id")
    found = language.predict(docs.where(held & F.col("lang").isNotNull()), language.train(docs.where(~held)))
    assert found.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0] > 0.95
    scored = toxicity.score(known.where(held), toxicity.train(docs, labels.where(~held)))
    assert scored.agg(F.avg(((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.9
    judged = quality_rules.judge(known.where(held), quality_rules.train(docs, labels.where(~held)))
    assert judged.agg(F.avg((F.col("rule").isNull() == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.85


def test_learned_operators_without_rows(spark):
    docs, none = table(spark, ODD), table(spark, ODD).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["language"]["lang"] for r in language.predict(docs, language.train(none)).collect()} == {"und"}
    assert toxicity.score(docs, toxicity.train(none, labels)).where("toxicity between 0 and 1").count() == len(ODD)
    assert quality_rules.judge(docs, quality_rules.train(none, labels)).where("rule is null").count() == len(ODD)
    assert near_duplicates.group(none).count() == repeated_passages.remove(none).count() == 0
    assert mixing.mix(none, F.array("source"), lambda names: {}).documents.count() == 0
    assert fingerprints.build_lexicon(none).count() == 0


def test_python_workers_get_long_texts_in_small_batches(spark):
    """How much a task holds follows from a batch's bytes, not from its number of rows."""
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("long text "), 20_000).alias("text"))
    sizes = staged(texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long"), "sizes")
    found = [r.n for r in sizes.collect()]
    assert sum(found) == 60 and max(found) * 200_000 <= 5_000_000
