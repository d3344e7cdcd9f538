"""Text quality learned from preferences between documents.

Each document has a score, linear in a few features of its text. In the
Bradley-Terry model one document is preferred to another with probability
``sigmoid(score difference)``, so weights follow from logistic loss on feature
differences of (good, bad) pairs. Every labelled document is compared with all of the
other kind: each step adds up documents with nearly the same score, and only these few
sums meet in pairs. The threshold leaves as many labelled documents below it as are
labelled bad; reported scores are moved so that it reads ``ACCEPTED``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import encoded
from revscope.sources.tables import materialize

ACCEPTED = 0.7
RIDGE = 1e-3
# Scores this far from the mean are told apart, in so many steps.
REACH = 16.0
STEPS = 128
FEATURES = ("upper", "digits", "symbols", "bars", "non_ascii", "symbol_ended_words", "repeated_words", "top_word",
            "distinct_words", "lone_symbols", "very_short", "line_repeats")

_UPPER, _DIGIT, _SYMBOL = (np.array([test(chr(i)) for i in range(256)]) for test in (
    lambda c: "A" <= c <= "Z", lambda c: "0" <= c <= "9", lambda c: c in "!#$%&*+/<=>?@[]^_`{}~\\"))


def features(text: object) -> list[float]:
    """Shares between 0 and 1 that describe how text-like a text is; all zero for an empty one but ``very_short``."""
    raw = encoded(text)
    words = raw.split()
    if not words:
        return [0.0] * 10 + [1.0, 0.0]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(words)
    tally = Counter(words)
    lines = raw.split(b"\n")
    ended = sum(c for w, c in tally.items() if _SYMBOL[w[-1]])
    alone = sum(c for w, c in tally.items() if not w.isalnum() and len(w) == 1 and w[0] < 128)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [counts[_UPPER].sum() / size, counts[_DIGIT].sum() / size, counts[_SYMBOL].sum() / size, counts[ord("|")] / n,
            counts[128:].sum() / size, ended / n, repeats / n, max(tally.values()) / n if n > 20 else 0.0,
            min(1.0, len(tally) / n ** 0.8), alone / n, 1.0 / (1.0 + n), 1 - len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the score that separates accepted from rejected documents."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """Score of a text column, 0 to 1; documents at ``ACCEPTED`` or more are accepted."""
        weights, threshold = np.array(self.weights), self.threshold

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found = np.array([features(t) for t in texts]).reshape(-1, len(weights)) @ weights - threshold
                yield pd.Series(1 / (1 + np.exp(-np.clip(found + np.log(ACCEPTED / (1 - ACCEPTED)), -35, 35))))

        return scored(text)


def _sums_by_score(rows: DataFrame, weights: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Sums over documents of one kind with nearly the same score: whether they are good, and count, features and products of features."""
    def sums(groups: np.ndarray, parts: np.ndarray) -> pd.DataFrame:
        found, at = np.unique(groups, return_inverse=True)
        total = np.zeros((len(found), parts.shape[1]))
        np.add.at(total, at, parts)
        return pd.DataFrame({"part": found, "sums": list(total)})

    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = np.array(pdf["features"].tolist())
                step = np.clip((x @ weights - mean + REACH) * (STEPS / 2 / REACH), 0, STEPS - 1).astype(int)
                products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
                yield sums(step * 2 + pdf["good"].to_numpy(bool), np.c_[np.ones(len(x)), x, products])

    schema = "part long, sums array<double>"
    found = (rows.mapInPandas(in_task, schema).groupBy("part")
             .applyInPandas(lambda pdf: sums(pdf["part"].to_numpy(), np.array(pdf["sums"].tolist())), schema).orderBy("part").collect())
    size = 1 + len(weights) + len(weights) ** 2
    return np.array([r.part % 2 == 1 for r in found], bool), np.array([r.sums for r in found], float).reshape(-1, size)


def _threshold(rows: DataFrame, weights: np.ndarray, rejected: int) -> float:
    """The middle between the ``rejected`` lowest scores and all others."""
    scores = rows.select(reduce(Column.__add__, (F.col("features")[i] * float(w) for i, w in enumerate(weights))).alias("score"))
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    below, last = 0, low
    while low < high:
        place = F.floor((F.col("score") - low) / (high - low) * 1000)
        parts = (scores.where(F.col("score").between(low, high)).groupBy(place.alias("place"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("place").collect())
        for part in parts:
            if below == rejected:
                return (last + part.low) / 2
            if below + part.n > rejected:
                low, high = part.low, part.high
                break
            below, last = below + part.n, part.high
    return low


def fit_preferences(rows: DataFrame) -> QualityModel:
    """Bradley-Terry weights over all (good, bad) pairs of ``rows`` (``good``, ``features``), by Newton steps.

    Without labels of both kinds nothing can be told apart: all documents get
    exactly ``ACCEPTED``.
    """
    size = len(FEATURES)
    weights = np.zeros(size)
    good, sums = _sums_by_score(rows, weights, 0.0)
    if not good.any() or good.all():
        return QualityModel((0.0,) * size, 0.0)
    total, bad = sums.sum(axis=0), int(sums[~good, 0].sum())
    mean = total[1:size + 1] / total[0]
    scale = np.sqrt(np.maximum(total[size + 1::size + 1] / total[0] - mean ** 2, 0)) + 1e-6
    for _ in range(25):
        n, x = sums[:, 0], sums[:, 1:size + 1] / scale
        products = sums[:, size + 1:].reshape(-1, size, size) / np.outer(scale, scale)
        scores = x @ weights / n
        preferred = 1 / (1 + np.exp(-np.clip(scores[good][:, None] - scores[~good], -35, 35)))
        pairs = n[good].sum() * n[~good].sum()
        missed, unsure = 1 - preferred, preferred * (1 - preferred)
        slope = ((missed @ n[~good]) @ x[good] - (n[good] @ missed) @ x[~good]) / pairs - RIDGE * weights
        across = x[good].T @ unsure @ x[~good]
        curve = (np.tensordot(unsure @ n[~good], products[good], 1) + np.tensordot(n[good] @ unsure, products[~good], 1)
                 - across - across.T) / pairs + RIDGE * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        # Errors square from step to step, so what is left after this one is far smaller.
        if np.abs(step).max() < 1e-3:
            break
        good, sums = _sums_by_score(rows, weights / scale, float(mean @ (weights / scale)))
    weights = weights / scale
    return QualityModel(tuple(weights.tolist()), _threshold(rows, weights, bad))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of ids kept out of learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents that are not held out.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``. Labels that are null, or have no document, teach nothing.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "features": [features(t) for t in pdf["text"]]})

    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    # Measured before the join, so that texts are never shuffled, however many labels there are.
    found = (documents.where(~held_out() & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
             .mapInPandas(measured, "doc_id long, features array<double>"))
    return fit_preferences(materialize(found.join(known, "doc_id").select("good", "features"), "quality_features"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a null text scores as an empty one."""
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
