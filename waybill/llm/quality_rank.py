"""Document quality as a ranking learnt from preferences (Bradley-Terry).

Of a good and a poor document the good one is preferred. A document's strength is
a weighted sum of a few properties of its writing, and the chance that one
document is preferred to another is the logistic function of the difference of
their strengths. The weights come from many such pairs; the cut between good and
poor is the quantile of the strengths that separates the labelled rows best.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each label that the ranking is fitted on, at most.
LABELLED_ROWS = 10_000

#: Characters added to a text's length where shares are taken.
SHORT = 50

#: Preference pairs drawn from them.
PAIRS = 100_000

_LOWER, _UPPER, _DIGIT, _COMMON, _OTHER, _HIGH = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for kind, chars in (
        (_LOWER, b"abcdefghijklmnopqrstuvwxyz"),
        (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (_DIGIT, b"0123456789"),
        (_COMMON, b" \t\n\r\v\f.,"),
    ):
        kinds[list(chars)] = kind
    kinds[128:] = _HIGH
    return kinds


_KINDS = _byte_kinds()


def text_features(text: str | None) -> list[float]:
    """Properties of a whole text's writing; a null text counts as empty.

    Shares are of the text's length and a few dozen characters more, so that one
    sign in a very short text doesn't count for much.
    """
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=6) / (len(raw) + SHORT)
    words = text.split()
    n, distinct = max(1, len(words)), max(1, len(set(words)))
    lines = text.split("\n")
    return [
        kinds[_OTHER],
        np.sqrt(kinds[_OTHER]),
        kinds[_UPPER],
        kinds[_DIGIT],
        min(len(text) / n, 40.0) / 10,
        np.log(distinct + 1) / np.log(n + 1),
        distinct / n,
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityRanking:
    """Feature weights, and the strength at which a document counts as good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of being preferred to a document at the cut, from 0 to 1."""
        strength = (features - self.centre) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut, -30, 30)))


def fit_ranking(good: np.ndarray, poor: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityRanking:
    """Fit the weights by logistic loss on the feature differences of random pairs.

    Without rows of both labels there is nothing to prefer: every score is 0.5.
    """
    width = len(text_features(None))
    if not len(good) or not len(poor):
        return QualityRanking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    both = np.concatenate([good, poor])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    good, poor = (good - centre) / scale, (poor - centre) / scale
    random = np.random.default_rng(0)
    gap = good[random.integers(len(good), size=pairs)] - poor[random.integers(len(poor), size=pairs)]
    weights = np.zeros(width)
    for _ in range(30):  # Newton steps
        preferred = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (1 - preferred) / pairs - penalty * weights
        curve = (gap * (preferred * (1 - preferred))[:, None]).T @ gap / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    strong, weak = np.sort(good @ weights), np.sort(poor @ weights)
    cuts = np.quantile(np.concatenate([strong, weak]), np.linspace(0, 1, 2001))
    right = (1 - np.searchsorted(strong, cuts) / len(strong)) + np.searchsorted(weak, cuts) / len(weak)
    best = cuts[right >= right.max() - 1e-12]
    return QualityRanking(centre, scale, weights, float((best[0] + best[-1]) / 2))


def _feature_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the features of each text."""

    def measure(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            features = pa.array([text_features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), features], names=[*columns, "features"])

    kept = documents.select(*columns, "text")
    schema = "".join(f"{name} {kept.schema[name].dataType.simpleString()}, " for name in columns)
    return kept.mapInArrow(measure, f"{schema}features array<double>")


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = LABELLED_ROWS) -> QualityRanking:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 poor) where ``usable`` holds.

    At most ``rows`` documents of each label are used, chosen by a hash of their
    id; their features, about a hundred bytes each, come to the driver.
    """
    known = labels.where(usable).select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("quality = 1").orderBy(*order).limit(rows)
    chosen = chosen.unionByName(known.where("quality = 0").orderBy(*order).limit(rows))
    found = _feature_rows(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality").collect()
    of = lambda label: np.array([row["features"] for row in found if row["quality"] == label]).reshape(-1, len(text_features(None)))
    return fit_ranking(of(1), of(0))


def score_quality(documents: DataFrame, ranking: QualityRanking) -> DataFrame:
    """``documents`` with ``quality_score`` from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(ranking.score(features) if len(texts) else [], dtype=float)

    return documents.withColumn("quality_score", score("text"))
