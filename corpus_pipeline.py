"""Preparing a training corpus: from raw documents to the token ids of a clean, balanced mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import bpe, credential_scan, jobs, mixing, near_duplicates, toxicity
from contrail.llm.text import WORD, free_name, staged
from contrail.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~jobs.held_out()))
    into = free_name(docs, "toxicity")
    return toxicity.score(docs, model, into=into).where(F.col(into) < 0.5).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also where whole rows are repeated; blank texts all stay."""
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    worded = docs.where(has_words).select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"))
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    kept = near_duplicates.group(worded).where("keep").withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return kept.select(*(F.col(f"others.`{c}`" if c in others else c) for c in docs.columns)).union(docs.where(~has_words))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in every text."""
    return credential_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document that the mix takes twice is there twice."""
    mixed = mixing.mix(docs, F.array(jobs.source_key()), jobs.weigh_in_turn)
    repeated = F.explode(F.array_repeat(F.lit(True), F.col(mixed.uses)))
    return mixed.documents.select(*docs.columns, repeated.alias(mixed.uses)).drop(mixed.uses)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    vocabulary = bpe.share(spark, bpe.read_vocabulary(jobs.vocabulary_path()))
    return bpe.encode(docs, vocabulary).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", balanced),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is stored and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
