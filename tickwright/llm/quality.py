"""Text quality from positive and unlabelled examples.

Trusted good texts are the only labels.  The other class is never labelled: unlabelled web text
is a mixture of good and bad, and with an estimate of the share of good texts in it, the risk of
a classifier on the bad ones can be computed without seeing a single one (non-negative unbiased
risk).  That way a kind of junk that nobody labelled is learned as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwright.llm.hashing import grouped
from tickwright.llm.samples import sampled_rows
from tickwright.llm.text_features import MEASURES, shape_measures

#: Most texts of each kind that are taken to fit the classifier.
FIT_TEXTS = 10_000
#: Quantiles that cut each measure into intervals, finer towards both ends.
INTERVAL_ENDS = (0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 0.95, 0.98, 0.995)
INTERVALS = len(INTERVAL_ENDS) + 1


@dataclass(frozen=True)
class QualityModel:
    """An additive classifier: one weight per interval of each measure of a text."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        places = _intervals(shape_measures(texts), self.edges)
        raw = self.weights[places].sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _intervals(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each text and measure, the place of its interval in the weight table."""
    return np.column_stack([np.searchsorted(edges[i], measures[:, i], side="right") + i * INTERVALS
                            for i in range(MEASURES)])


def _ascend(places: np.ndarray, pull, weights: np.ndarray, steps: int) -> np.ndarray:
    """Minimise a risk over additive weights by Adam; ``pull`` maps raw outputs to gradients."""
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        raw = weights[places].sum(axis=1) + weights[-1]
        slope = pull(raw)
        gradient = np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), len(weights))
        gradient[-1] = slope.sum()
        gradient[:-1] += 1e-4 * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights = weights - 0.05 * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in unlabelled examples, given scores of both.

    Any region of scores holds at least that share of the positives' rate there, so the smallest
    ratio of the two rates, over regions with enough positives, bounds it and comes close where
    almost no negatives score.
    """
    ratios = []
    for part in np.linspace(0.1, 1, 19):
        cut = np.quantile(positive, 1 - part)
        ratios.append(np.mean(unlabelled >= cut) / max(np.mean(positive >= cut), 1e-9))
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_quality(good: np.ndarray, mixed: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit on the measures of trusted and of unlabelled texts, one row per text.

    Without either every text scores one half.
    """
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros((MEASURES, INTERVALS - 1)), np.zeros(MEASURES * INTERVALS), 0.0)
    edges = np.quantile(mixed, INTERVAL_ENDS, axis=0).T
    places = _intervals(np.concatenate((good, mixed)), edges)
    is_good = np.arange(len(places)) < len(good)
    n_good, n_mixed = len(good), len(mixed)
    start = np.zeros(MEASURES * INTERVALS + 1)

    def contrast(raw):
        p = _sigmoid(raw)
        return np.where(is_good, (p - 1) / n_good, p / n_mixed)

    weights = _ascend(places, contrast, start, steps // 2)
    raw = weights[places].sum(axis=1) + weights[-1]
    prior = estimate_prior(raw[is_good], raw[~is_good])

    def risk(raw):
        """Gradient of the non-negative risk with the logistic loss."""
        p = _sigmoid(raw)
        loss_as_bad = np.logaddexp(0, raw)
        bad = loss_as_bad[~is_good].mean() - prior * loss_as_bad[is_good].mean()
        of_bad = np.where(is_good, -prior * p / n_good, p / n_mixed)
        if bad < 0:  # the estimate has gone below what any risk can be: step back
            return -of_bad
        return np.where(is_good, prior * (p - 1) / n_good, 0) + of_bad

    weights = _ascend(places, risk, start, steps)
    return QualityModel(edges, weights[:-1], float(weights[-1]))


def _measured(texts: DataFrame) -> np.ndarray:
    def measure(batches):
        for batch in batches:
            for group in grouped(batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(shape_measures(group)), pa.list_(pa.float64()))], ["measures"])

    found = texts.mapInArrow(measure, "measures array<double>").toArrow()["measures"].to_pylist()
    return np.array(found, float).reshape(-1, MEASURES)


def train_quality(documents: DataFrame, trusted: Column, id_column: str = "doc_id",
                  text_column: str = "text", limit: int = FIT_TEXTS) -> QualityModel:
    """Fit on at most ``limit`` trusted texts and ``limit`` of all documents as unlabelled ones.

    Rows where ``trusted`` is true are the positive examples.  Rows are chosen by a hash of their
    id, so the same table gives the same classifier.  The texts are measured where they are read;
    only their measures reach the driver.
    """
    rows = documents.where(F.col(text_column).isNotNull())
    samples = (sampled_rows(rows.where(trusted), id_column, limit), sampled_rows(rows, id_column, limit))
    return fit_quality(*(_measured(s.select(F.col(text_column).cast("binary").alias("text")))
                         for s in samples))


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text",
                  name: str = "quality_score") -> DataFrame:
    """The documents with a score from 0 to 1, higher for better whole texts; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        values = (t.encode() if isinstance(t, str) else None for t in texts)
        parts = [shared.value.scores(group) for group in grouped(values)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(name, score(F.col(text_column)))
