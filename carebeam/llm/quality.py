"""A text quality classifier: naive Bayes features in a linear support vector machine.

A text is the set of n-grams it contains: byte n-grams, n-grams over the
shapes of its characters (letter case, digits, marks), and how often words and
lines repeat. Each n-gram weighs as much as its log-count ratio between the
classes, and a linear hinge-loss model is fitted on top by dual coordinate
descent. The model is one vector, broadcast to the tasks that score the texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.labelled import calibrate, fold, labelled_sample, positive_share, sigmoid
from carebeam.llm.texts import as_bytes
from carebeam.sources.tables import read_table

FEATURE_BITS = 16
# Labelled texts of each class the model is fitted on, at most; the Spark driver holds them.
SAMPLE_ROWS = 2500
FOLDS, HELD_OUT = 4, 2
ACCEPT_SCORE = 0.7

# Lower case, upper case, digits, space and line breaks; marks stand for themselves.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[128:] = ord("a")


def _mark(seen: np.ndarray, codes: np.ndarray, salt: int) -> None:
    seen[((codes + np.uint32(salt)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)] = True


def features(text: bytes | None) -> np.ndarray:
    """Numbers of the n-grams present in a text."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    if not text:
        return np.flatnonzero(seen)
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    _mark(seen, raw, 0x1000000)
    if len(raw) > 2:
        _mark(seen, raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:], 0)
    shape = _SHAPES[np.frombuffer(text, np.uint8)]
    shape = shape[np.concatenate([[True], shape[1:] != shape[:-1]])].astype(np.uint32)
    if len(shape) > 3:
        _mark(seen, shape[:-3] << 24 | shape[1:-2] << 16 | shape[2:-1] << 8 | shape[3:], 0x55AA55AA)
    words = text.split()
    repeated = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    distinct = len(set(words)) / max(1, len(words))
    lines = text.split(b"\n")
    same_lines = 1 - len(set(lines)) / len(lines)
    levels = [int(16 * repeated), 20 + int(16 * distinct), 40 + int(16 * same_lines)]
    _mark(seen, np.array(levels, np.uint32), 0x77000000)
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, present: np.ndarray) -> float:
        return float(self.weights[present].sum()) / max(1.0, len(present)) ** 0.5 + self.bias

    def score(self, text: bytes | None) -> float:
        return float(sigmoid(self.slope * self.margin(features(text)) + self.offset))


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for present, label in zip(rows, y):
        counts[label, present] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(
    rows: list[np.ndarray], ratios: np.ndarray, y: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 3
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by dual coordinate descent.

    Each step solves one text's dual variable exactly and moves the weights
    along that text. Rows are scaled to the square root of their length.
    """
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(len(ratios)), 0.0
    scaled = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    diagonal = 1 / (2 * cost)
    norms = np.array([v @ v + 1.0 for v in scaled]) + diagonal
    alpha, sign = np.zeros(len(rows)), np.where(y == 1, 1.0, -1.0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            present, values = rows[i], scaled[i]
            slope = sign[i] * (weights[present] @ values + bias) - 1 + diagonal * alpha[i]
            moved = max(0.0, alpha[i] - slope / norms[i])
            if change := (moved - alpha[i]) * sign[i]:
                weights[present] += change * values
                bias += change
                alpha[i] = moved
    return weights, bias


def fit_quality(sample: list[tuple[str, int]], share: float) -> QualityModel:
    """Fit on labelled texts; every fifth one only calibrates the scores.

    ``share`` is the share of good texts outside the sample. Without texts of
    both classes it is every text's score.
    """
    y = np.array([label for _, label in sample], int)
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [features(text.encode()) for text, _ in sample]
    held = np.arange(len(rows)) % 5 == 4
    if len(set(y[held].tolist())) < 2 or len(set(y[~held].tolist())) < 2:
        held[:] = False
    fitted = [r for r, h in zip(rows, held) if not h]
    ratios = log_count_ratios(fitted, y[~held])
    weights, bias = fit_hinge(fitted, ratios, y[~held])
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    judged = held if held.any() else ~held
    margins = np.array([model.margin(r) for r, j in zip(rows, judged) if j])
    (model.slope,), model.offset = calibrate(margins[:, None], y[judged], share)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model fitted on labelled rows outside the held-out fold."""
    known = labels.where(fold(FOLDS) != HELD_OUT)
    return fit_quality(labelled_sample(docs, known, "quality", rows), positive_share(known, "quality"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a ``quality_score`` from 0 to 1, higher for better texts.

    A column of that name is replaced; all others pass unchanged. Null and
    empty texts share one score, that of a text without any n-gram.
    """
    docs = docs.drop("quality_score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(map(shared.value.score, as_bytes(batch.column(place))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("quality_score")).schema)


def keep_good_texts(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with their own columns."""
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.where(F.col("quality_score") >= accept).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, marking those no label was learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (fold(FOLDS) == HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
