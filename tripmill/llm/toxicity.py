"""Toxicity scores from two character n-gram models, one of toxic and one of ordinary texts.

Both models smooth their own counts with modified Kneser-Ney discounts and back
off to lower orders that they share, so an expression that neither class has
shown often enough weighs the same for both. A text is judged by the difference
of the two log-likelihoods per character: over the whole text, and in its worst
word, which a long harmless remainder cannot dilute. A logistic curve fitted on
labelled texts that the models have not seen turns the two figures into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.kneser_ney import Level, continuation_levels, corpus_ngrams, level, word_ngrams
from tripmill.llm.wordbatch import WordBatch, with_text_columns

ORDER = 4
EXAMPLES_PER_CLASS = 20_000


@dataclass
class ToxicityModel:
    """Two models with shared lower orders, and the curve that turns their difference into a score."""

    toxic: Level
    ordinary: Level
    weights: np.ndarray

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Per text: difference of log-likelihoods per character, of the whole text and of its worst word; 0 without words."""
        words = WordBatch(texts)
        found = np.zeros((len(texts), 2))
        if not words.words:
            return found
        keys, starts = word_ngrams(words.words, ORDER, fold_case=True)
        gain = np.add.reduceat(np.log(self.toxic.lookup(keys)) - np.log(self.ordinary.lookup(keys)), starts)
        length = np.diff(np.append(starts, len(keys)))
        some = np.flatnonzero(words.lengths)
        found[some, 0] = words.sum_by_text(gain)[some] / words.sum_by_text(length)[some]
        found[some, 1] = np.maximum.reduceat((gain / length)[words.ids], words.offsets[some])
        return found

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        return {"score": _curve(self.evidence(texts), self.weights)}


@dataclass
class ConstantModel:
    """Stands in where the examples show one class only."""

    share: float

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        return {"score": np.full(len(texts), self.share)}


def _curve(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights[:2] + weights[2], -500, 500)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge so that separable classes keep finite weights."""
    middle, spread = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
    rows = np.column_stack([(evidence - middle) / spread, np.ones(len(evidence))])
    ridge = np.diag([1e-3, 1e-3, 1e-6])
    b = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ b, -500, 500)))
        b += np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge, rows.T @ (toxic - p) - ridge @ b)
    slopes = b[:2] / spread
    return np.append(slopes, b[2] - slopes @ middle)


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel | ConstantModel:
    """Learns from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``examples_per_class`` labelled documents of each class are used,
    picked by a hash of their id, so the list that goes to every task is bounded.
    A quarter of them fits the curve, the rest the models. Labels with nulls are
    passed over; if one class has no examples, every score is the toxic share.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ranked = known.withColumn("pick", F.xxhash64("doc_id"))
    picked = [ranked.where(F.col("toxic") == c).orderBy("pick", "doc_id").limit(examples_per_class) for c in (0, 1)]
    examples = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    for_curve = F.pmod(F.shiftright("pick", 8), F.lit(4)) == 0

    counts = corpus_ngrams(examples.where(~for_curve), "text", ORDER, fold_case=True, group="toxic").orderBy("part", "key").toPandas()
    by_class = [counts[counts["part"] == c] for c in (0, 1)]
    ordinary, toxic = ((c["key"].to_numpy(np.int64), c["n"].to_numpy(np.float64)) for c in by_class)
    if not len(ordinary[0]) or not len(toxic[0]):
        return ConstantModel(float(len(toxic[0]) > 0))
    shared = continuation_levels(np.union1d(ordinary[0], toxic[0]), ORDER)
    model = ToxicityModel(level(*toxic, ORDER, shared), level(*ordinary, ORDER, shared), np.array([1.0, 1.0, 0.0]))

    sent = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(texts: list[bytes]) -> dict[str, np.ndarray]:
        found = sent.value.evidence(texts)
        return {"whole": found[:, 0], "worst": found[:, 1]}

    held = with_text_columns(examples.where(for_curve), evidence, "whole double, worst double", keep=["toxic"]).toPandas()
    if held["toxic"].nunique() == 2:
        model.weights = _fit_curve(held[["whole", "worst"]].to_numpy(), held["toxic"].to_numpy(np.float64))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | ConstantModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, 0 to 1, to every document; null and empty texts are scored like any other text without words.

    An existing column ``score`` is replaced. ``keep`` names the columns to carry along, all by default.
    Long texts are scored whole and repeated rows alike; an empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: sent.value.score(texts), "score double", keep=keep)
