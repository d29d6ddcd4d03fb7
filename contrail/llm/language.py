"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample of labelled documents per language.
The resulting matrix of log-probabilities (buckets x languages) is broadcast; each text
is scored from the rows of its own n-grams only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import hash_sample

UNKNOWN = "und"
PIECE = 1 << 18  # code points hashed at a time, so that very long texts need little memory


@dataclass
class LanguageModel:
    """Languages with their log-priors and the log-probability of each n-gram bucket."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray  # languages x buckets
    bits: int
    longest: int


def gram_buckets(text: str, bits: int, longest: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all character n-grams of the lower-cased text, n = 1..LONGEST."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(points), PIECE):
        piece = points[at:at + PIECE + longest - 1].astype(np.uint64)
        codes = np.zeros(len(piece), np.uint64)
        for n in range(1, longest + 1):
            starts = len(piece) - n + 1
            if starts <= 0:
                break
            codes = codes[:starts] * np.uint64(0x9E3779B97F4A7C15) + piece[n - 1:] + np.uint64(n)
            mixed = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield (mixed[:PIECE] >> np.uint64(64 - bits)).astype(np.int64)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", keys: list[str] = ("doc_id",),
          max_documents: int = 20_000, bits: int = 16, longest: int = 3) -> LanguageModel:
    """Fit the model on about MAX_DOCUMENTS rows of LABELLED, chosen by the hash of KEYS.

    Rows without a text or a language are ignored.  Only counts per language and bucket
    reach the driver.  Without any labelled row the model knows no language.
    """
    rows = hash_sample(labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()), list(keys), max_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(name, np.zeros(1 << bits, np.int64))
                documents[name] = documents.get(name, 0) + 1
                for buckets in gram_buckets(value, bits, longest):
                    own += np.bincount(buckets, minlength=1 << bits)
        for name, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * (len(used) + 1), pa.string()),
                "bucket": pa.array(np.append(used, -1).astype(np.int32)),
                "n": pa.array(np.append(own[used], documents[name]))})

    table = (rows.select(F.col(text), F.col(lang)).mapInArrow(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, buckets, n = table["lang"].to_pylist(), table["bucket"].to_numpy(), table["n"].to_numpy()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    who = np.array([place[name] for name in names], np.int64)
    counts, documents = np.zeros((len(languages), 1 << bits)), np.zeros(len(languages))
    grams = buckets >= 0
    counts[who[grams], buckets[grams]] = n[grams]
    documents[who[~grams]] = n[~grams]
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(documents / max(1.0, documents.sum())),
                         np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32), bits, longest)


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Most likely language and its posterior probability; ('und', 0) if there is no letter to judge."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    scores = model.priors.copy()
    for buckets in gram_buckets(text, model.bits, model.longest):
        for i, row in enumerate(model.log_probs):
            scores[i] += row[buckets].sum(dtype=np.float64)
    best = int(np.argmax(scores))
    return model.languages[best], float(1.0 / np.exp(scores - scores[best]).sum())


def predict(documents: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """DOCUMENTS with column INTO: struct (lang, score) of each whole text.

    A text that is NULL, empty or without a letter is 'und' with score 0; ties go to the
    language that sorts first.  Other columns and repeated rows stay; a column named INTO is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(texts: pa.Array) -> pa.Array:
        found = [identify(t, shared.value) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return documents.withColumn(into, languages(F.col(text)))
