"""Toxicity scores by weak supervision.

Many voters each look for one sign in a text: a word of a lexicon, or a word or word
beginning that labelled documents suggest.  A generative label model estimates how often
each voter fires on toxic and on clean texts and how voters go together, without
counting correlated voters twice.  A linear classifier learns from its posterior labels
and scores every document.  Voters, votes and labels come from a bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import hash_sample

LEXICON = ("clown", "disgusting", "dumb", "filth", "garbage", "idiot", "idiots", "imbecile", "loser", "losers",
           "moron", "morons", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
MAX_COUNTED = 200_000  # signs counted in a task before its sums are passed on


@dataclass
class ToxicityModel:
    """Voters by sign, and the weight of each voter and the offset of the linear classifier."""

    voters: dict[str, int]
    weights: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        found = votes(text, self.voters)
        return float(_sigmoid(self.offset + self.weights[found].sum()))


def signs(word: str) -> list[str]:
    """What voters may look for in a word: the whole word (marked by a final '.') and its beginnings."""
    return [word + ".", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def votes(text: str | None, voters: dict[str, int]) -> list[int]:
    """Numbers of the voters that fire on a text."""
    if not text:
        return []
    return sorted({voters[s] for w in set(WORDS.findall(text.lower())) for s in signs(w) if s in voters})


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def find_voters(sample: DataFrame, max_voters: int, min_precision: float, min_support: int) -> dict[str, int]:
    """Lexicon words plus the signs that labelled documents of SAMPLE (text, toxic) tie to toxicity."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()

        def counted() -> pa.RecordBatch:
            keys = list(sums)
            return pa.RecordBatch.from_pydict({"sign": pa.array([k[0] for k in keys], pa.string()),
                                               "toxic": pa.array([k[1] for k in keys], pa.int32()),
                                               "n": pa.array([sums[k] for k in keys], pa.int64())})
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums.update({(s, toxic) for w in set(WORDS.findall(text.lower())) for s in signs(w)})
                if len(sums) > MAX_COUNTED:
                    yield counted()
                    sums.clear()
        if sums:
            yield counted()

    toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0))
    found = (sample.mapInArrow(count, "sign string, toxic int, n long").groupBy("sign")
             .agg(toxic.alias("hits"), F.sum("n").alias("n"))
             .where((F.col("hits") >= min_support) & (F.col("hits") >= min_precision * F.col("n")))
             .orderBy(F.desc("hits"), "sign").limit(max_voters).collect())
    return {s: i for i, s in enumerate(dict.fromkeys([w + "." for w in LEXICON] + [r["sign"] for r in found]))}


def posterior_labels(fired: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from the votes alone (texts x voters).

    Expectation-maximisation of two classes with a firing rate per voter and class; a
    voter that stays silent abstains.  Each voter's evidence is divided by its summed
    correlation with the voters that fire together with it beyond what the classes explain.
    """
    belief = np.where(fired.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        hit = (belief @ fired + 0.1) / (belief.sum() + 1)
        miss = ((1 - belief) @ fired + 0.01) / ((1 - belief).sum() + 1)
        rest = fired - np.outer(belief, hit) - np.outer(1 - belief, miss)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        together = np.clip((rest / spread).T @ (rest / spread), 0, 1)
        share = 1.0 / np.maximum(1.0, np.where(together > 0.6, together, 0).sum(axis=1))
        belief = _sigmoid(np.log(prior / (1 - prior)) + fired @ (share * np.log(hit / miss)))
    return belief


def fit_linear(fired: np.ndarray, belief: np.ndarray, steps: int = 400, rate: float = 1.0,
               shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with momentum."""
    weights, offset = np.zeros(fired.shape[1]), -2.0
    pull, pull_offset = np.zeros_like(weights), 0.0
    for _ in range(steps):
        miss = _sigmoid(fired @ weights + offset) - belief
        pull = 0.9 * pull + fired.T @ miss / len(belief) + shrink * weights
        pull_offset = 0.9 * pull_offset + miss.mean()
        weights, offset = weights - rate * pull, offset - rate * pull_offset
    return weights, float(offset)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_voters: int = 400,
          min_precision: float = 0.9) -> ToxicityModel:
    """Fit on about MAX_DOCUMENTS labelled rows: LABELS (doc_id, toxic) names them, DOCUMENTS has their texts.

    Rows without an id, label or text are ignored; a document labelled more than once is
    toxic if any label says so.  Without labelled texts only the lexicon votes.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chosen = hash_sample(usable, ["doc_id"], max_documents).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    toxic = chosen.where("toxic = 1").count()
    voters = find_voters(sample, max_voters, min_precision, max(2, toxic // 200))

    @F.arrow_udf("array<int>")
    def fired(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t, voters) for t in texts.to_pylist()], pa.list_(pa.int32()))

    rows = sample.select(fired("text").alias("votes"), "toxic").collect()
    matrix = np.zeros((max(1, len(rows)), len(voters)))
    for i, row in enumerate(rows):
        matrix[i, row["votes"]] = 1
    prior = (sum(r["toxic"] for r in rows) + 1) / (len(rows) + 10)
    # Each lexicon word counts as one toxic text in which it fires alone, so unseen words keep a say.
    lexicon = np.eye(len(LEXICON), len(voters))
    weights, offset = fit_linear(np.vstack([matrix, lexicon]),
                                 np.append(posterior_labels(matrix, prior), np.ones(len(LEXICON))))
    return ToxicityModel(voters, weights, offset)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """DOCUMENTS with column INTO: the score (0 to 1) of each whole text.

    NULL and empty texts get the score of a text in which no voter fires.  Rows, repeated
    ones too, and other columns stay; a column already named INTO is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())

    return documents.withColumn(into, scores(F.col(text)))
