"""Labelled samples and score calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A row's fold, from a checksum of its id, so every run splits alike."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, int]]:
    """Up to ``rows`` labelled texts of each class, chosen by a hash of the id.

    This is the only part of the corpus a classifier is fitted on; ``rows``
    bounds what reaches the Spark driver. Null labels and texts are left out.
    The order is fixed, so equal tables give equal models.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    first = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for y in (0, 1)]
    chosen = first[0].unionByName(first[1])
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    found = sorted(texts.collect(), key=lambda r: (r.doc_id * 0x9E3779B1 % 2**32, r.doc_id, r.text))
    return [(r.text, r.y) for r in found]


def positive_share(labels: DataFrame, label: str) -> float:
    """Share of ones among all known labels, kept off 0 and 1."""
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return min(0.99, max(0.01, 0.5 if share is None else share))


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def calibrate(margins: np.ndarray, y: np.ndarray, share: float, steps: int = 50) -> tuple[np.ndarray, float]:
    """Slopes and offset that turn margins, a column each, into probabilities.

    Newton steps on the logistic loss (Platt's method), with targets drawn in from 0 and 1 by
    the class sizes so that separable margins keep finite weights. The offset
    then moves from the sample's mix of classes to ``share`` positives.
    """
    positive, negative = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    weights, ridge = np.zeros(x.shape[1]), 1e-2
    loss = lambda w: np.logaddexp(0, x @ w).sum() - target @ (x @ w) + ridge / 2 * w @ w
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - target) + ridge * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
    shift = np.log(share / (1 - share)) - np.log(positive / negative)
    return weights[:-1], float(weights[-1] + shift)
