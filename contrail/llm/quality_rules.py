"""Quality rules learned as a decision list and applied as Spark conditions.

Statistics of each whole text are computed once.  From labelled texts, sequential
covering grows one conjunction of thresholds at a time, prunes it on rows it has not
seen, and removes the rows it covers.  The result is an ordered list that reads like a
hand-written filter and runs as an ordinary conditional expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import WORD, free_name, hash_sample

WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_marks")
WINDOW = 5


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Number of words inside runs of WINDOW words that occur at least twice in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = ids
    for n in range(1, window):  # number the distinct runs of one more word
        runs = np.unique(runs[:-1] * len(words) + ids[n:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a text; all are zero for a NULL text."""
    if not text:
        return (0,) * len(COUNTS)
    words, seen, repeated = WORDS.findall(text), set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif WORDS.search(line):
            seen.add(line)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated, repeated_words(words),
            int(((data >= 65) & (data <= 90)).sum()), int(((data >= 97) & (data <= 122)).sum()),
            text.count("!") + text.count("?"))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """DOCUMENTS with the COUNTS of each whole text as columns (columns of these names are replaced)."""
    @F.arrow_udf(f"struct<{','.join(f'{name}:long' for name in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    others, found = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in COUNTS], free_name(documents, "counts")
    return documents.select(*others, counts(F.col(text)).alias(found)).select(
        *others, *(F.col(f"{found}.{name}").alias(name) for name in COUNTS))


def features() -> dict[str, Column]:
    """What rules may look at, as expressions over the COUNTS."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {"words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "n_words"), "repeated_line_share": share("n_dup_lines", "n_words"),
            "repeated_word_share": share("n_repeat_words", "n_words"), "mark_share": share("n_marks", "n_words"),
            "capital_share": F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = list[Condition]


def _holds(rule: Rule, data: dict[str, np.ndarray]) -> np.ndarray:
    rows = np.ones(len(next(iter(data.values()))), bool)
    for c in rule:
        rows &= data[c.feature] > c.threshold if c.above else data[c.feature] <= c.threshold
    return rows


def _grow(data: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition of highest information gain until no good row is covered."""
    rule: Rule = []
    rows = np.ones(len(bad), bool)
    while len(rule) < longest and bad[rows].any() and not bad[rows].all():
        before, best = np.log2(bad[rows].mean()), (1e-9, None)
        for name, values in data.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0, 1, 65))):
                for above in (True, False):
                    now = rows & (values > threshold if above else values <= threshold)
                    hits = bad[now].sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - before)) > best[0]:
                        best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        rows &= _holds([best[1]], data)
    return rule


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_support: int = 5,
                max_rules: int = 12, longest: int = 4) -> list[Rule]:
    """Ordered rules for rows where BAD is true, each precise on the third of the rows held back for pruning."""
    part = np.random.default_rng(7).permutation(len(bad)) % 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (bad & left).sum() >= min_support:
        grow, prune = left & (part > 0), left & (part == 0)
        rule = _grow({k: v[grow] for k, v in data.items()}, bad[grow], longest)
        held = {k: v[prune] for k, v in data.items()}

        def worth(n: int) -> float:
            rows = _holds(rule[:n], held)
            return (2 * bad[prune][rows].sum() - rows.sum()) / max(1, rows.sum())

        rule = rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        rows = _holds(rule, data) & left
        if not rule or rows.sum() < min_support or bad[rows].mean() < min_precision or worth(len(rule)) < 2 * min_precision - 1:
            break
        rules.append(rule)
        left &= ~rows
    return rules


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000, min_precision: float = 0.9) -> list[Rule]:
    """Learn the list from about MAX_DOCUMENTS labelled rows: LABELS (doc_id, quality; 0 is bad).

    Rows without an id, label or text are ignored.  Without labelled rows the list is empty.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    chosen = hash_sample(usable, ["doc_id"], max_documents).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", "quality"))
    table = measure(sample).select("quality", *(c.alias(name) for name, c in features().items())).toArrow()
    if not table.num_rows:
        return []
    order = np.lexsort([table[name].to_numpy() for name in table.column_names])  # the same list on every run
    return learn_rules({name: table[name].to_numpy()[order] for name in features()},
                       table["quality"].to_numpy()[order] == 0, min_precision)


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that holds, as one conditional expression; NULL if none does."""
    columns = features()
    out = None
    for i, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for c in rule:
            holds = holds & (columns[c.feature] > c.threshold if c.above else columns[c.feature] <= c.threshold)
        out = F.when(holds, i) if out is None else out.when(holds, i)
    return F.lit(None).cast("int") if out is None else out


def judge(documents: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """DOCUMENTS with their COUNTS and `rule`: the first quality rule each text breaks, or NULL.

    NULL and empty texts have zero counts and are judged by them; repeated rows stay.
    """
    return measure(documents, text).withColumn("rule", rejected_by(rules))
