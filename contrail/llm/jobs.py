"""Corpus jobs over the documents table; each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (bpe, credential_scan, language, lexical_search, mixing, near_duplicates, pieces, quality_rules,
                          repeated_passages, toxicity)
from contrail.llm.text import fold_of
from contrail.sources.tables import read_table

BASE_WORDS, BASE_REPEATED_PERCENT = 10, 20
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def held_out() -> Column:
    """Documents kept from training: one in five, by the checksum of their id."""
    return F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))


def credential_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and place of the credentials in every document, to decide on redaction."""
    found = credential_scan.scan(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in credential_scan.STRONG),
        F.sha2(listed(only(*credential_scan.STRONG)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled four fifths of the table."""
    documents = read_table(spark, base_dir, "documents")
    known = documents.where(F.col("doc_id").isNotNull() & ~held_out())
    found = language.predict(documents.select("doc_id", "text"), language.train(known))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def weigh_in_turn(sources: list[str]) -> dict[str, float]:
    """Weights 5, 2, 1, 5, ... for the sources in the given order."""
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(sources)}


def source_key() -> Column:
    """Text that sorts like the source with missing ones last."""
    return F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a training mix takes from every document, with all sources near their targets."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(documents, F.array(source_key()), weigh_in_turn)
    figures = spark.createDataFrame([(s, n, mixed.targets[s]) for s, n in mixed.sizes.items()],
                                    "_source string, source_size long, target double")
    return mixed.documents.join(F.broadcast(figures), source_key() == F.col("_source"), "left").select(
        "doc_id", F.col(mixed.words).alias("size"), "source_size", "target",
        (F.col(mixed.words) * F.col(mixed.uses)).alias("taken"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left of every document once passages of 35 or more repeated words are removed."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each document, by fixed minimum rules and then by learned ones."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rules = quality_rules.train(documents, read_table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < BASE_WORDS) | (
        100 * F.col("n_repeat_words") > BASE_REPEATED_PERCENT * F.col("n_words"))
    return quality_rules.judge(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def vocabulary_path() -> str:
    """Rank file of the multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the bytes they decode to."""
    shared = bpe.share(spark, bpe.read_vocabulary(vocabulary_path()))
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), shared, decoded="bytes")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the table."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.train(documents, read_table(spark, base_dir, "labels").where(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths, directly or through others."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates.group(documents, similarity=near_duplicates.Similarity(9, 10), shingle=3).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))


def piece_model_path() -> str:
    """Model file of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece counts of every document with digests of its ids and of the text they decode to."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(documents, pieces.read_model(piece_model_path()), decoded="decoded")
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item, to find benchmark text in the corpus."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
