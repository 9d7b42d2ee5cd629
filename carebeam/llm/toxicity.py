"""Toxicity scores of whole texts from a recurrent network over all their windows.

Labels say that a text is toxic, not where. Training therefore looks at
windows: a toxic text must hold at least one toxic window, a clean text none.
Training searches the sample for every text's worst window and learns from
those. A text's score rests on its worst window alone, so one insult in a book
counts as much as in a note.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm import recurrent
from carebeam.llm.decontamination import _WORD_BYTES
from carebeam.llm.labelled import calibrate, fold, labelled_sample, positive_share, sigmoid
from carebeam.llm.texts import as_bytes
from carebeam.sources.tables import read_table

WINDOW, STRIDE = 32, 16
# Labelled texts of each class the network is fitted on, at most; the Spark driver holds them.
SAMPLE_ROWS = 1200
FOLDS, HELD_OUT = 3, 1
FLAG_SCORE = 0.7
# Bytes of text scored together, and windows run at once.
GROUP_BYTES, GROUP_WINDOWS = 400_000, 4096


@dataclass
class Group:
    """Several texts as one run of words, with all their overlapping windows."""

    words: recurrent.Words
    windows: np.ndarray  # (WINDOW, n): word numbers, -1 past a text's end
    firsts: np.ndarray  # first window of each text; every text has one at least

    def worst(self, logits: np.ndarray) -> list[int]:
        """Each text's window with the highest logit."""
        ends = np.append(self.firsts[1:], len(logits))
        return [int(a + logits[a:b].argmax()) for a, b in zip(self.firsts, ends)]


def group_texts(texts: list[bytes], lookup: recurrent.Lookup) -> Group:
    plain = [t.translate(_WORD_BYTES) for t in texts]
    words, at = recurrent.encode_words(b" ".join(plain), lookup)
    ends = np.searchsorted(at, np.cumsum([len(t) + 1 for t in plain]))
    begins = np.concatenate([[0], ends[:-1]])
    counts = np.maximum(1, -(-(ends - begins - WINDOW) // STRIDE) + 1)
    firsts = np.cumsum(counts) - counts
    order = np.arange(counts.sum()) - np.repeat(firsts, counts)
    windows = np.arange(WINDOW)[:, None] + np.repeat(begins, counts) + order * STRIDE
    return Group(words, np.where(windows < np.repeat(ends, counts), windows, -1), firsts)


def _groups(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def window_logits(p: recurrent.Parameters, group: Group) -> np.ndarray:
    vectors = recurrent.word_vectors(p, group.words)
    n = group.windows.shape[1]
    parts = []
    for i in range(0, n, GROUP_WINDOWS):
        part = group.windows[:, i : i + GROUP_WINDOWS]
        low = part[0].min() if (part[0] >= 0).all() else 0
        near = np.concatenate([vectors[low : part.max() + 1], vectors[-1:]])
        parts.append(recurrent.forward(p, near, np.where(part >= 0, part - low, -1)))
    return np.concatenate(parts)


@dataclass
class ToxicityModel:
    parameters: recurrent.Parameters
    lookup: recurrent.Lookup
    slopes: np.ndarray
    offset: float

    def evidence(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """The logit of each text's worst window, as one column."""
        found = [np.zeros(0)]
        for together in _groups(texts):
            group = group_texts(together, self.lookup)
            logits = window_logits(self.parameters, group)
            found.append(np.maximum.reduceat(logits, group.firsts))
        return np.concatenate(found)[:, None] / 4

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        return sigmoid(self.evidence(texts) @ self.slopes + self.offset)


def _telling(seen: np.ndarray, y: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Give the hashes that tell the classes apart best a row each, and their log odds.

    ``seen`` counts toxic and clean texts per hash. Rare ones stay in row 0,
    so the network cannot learn single texts by heart.
    """
    sizes = np.array([(y == 0).sum(), (y == 1).sum()])[:, None]
    rates, overall = seen / sizes, seen.sum(axis=0) / sizes.sum()
    spread = np.sqrt(overall * (1 - overall) * (1 / sizes).sum()) + 1e-9
    strength = np.where(seen.sum(axis=0) >= 4, np.abs(rates[1] - rates[0]) / spread, 0)
    best = np.argsort(-strength, kind="stable")[: rows - 1]
    best = best[strength[best] > 3]
    row = np.zeros(seen.shape[1], np.int16)
    row[best] = np.arange(1, len(best) + 1)
    odds = np.zeros(rows, np.float32)
    odds[1 : len(best) + 1] = np.log((seen[1, best] + 0.5) / (sizes[1] + 1) / (seen[0, best] + 0.5) * (sizes[0] + 1))
    return row, odds


def _choose_rows(texts: list[bytes], y: np.ndarray) -> tuple[recurrent.Lookup, np.ndarray, np.ndarray]:
    seen = np.zeros((2, 2, 1 << recurrent.HASH_BITS), np.int32)
    for text, label in zip(texts, y):
        words, _ = recurrent.encode_words(text.translate(_WORD_BYTES))
        seen[0, label, np.unique(words.ids)] += 1
        seen[1, label, np.unique(words.grams)] += 1
    words, word_odds = _telling(seen[0], y, recurrent.WORD_ROWS)
    grams, gram_odds = _telling(seen[1], y, recurrent.GRAM_ROWS)
    return recurrent.Lookup(words, grams), word_odds, gram_odds


def fit_toxicity(
    sample: list[tuple[str, int]], share: float, steps: int = 480, searches: int = 6, batch: int = 64, seed: int = 7
) -> ToxicityModel:
    """Fit on labelled texts; every fifth one only calibrates the scores.

    ``share`` is the share of toxic texts outside the sample. Without texts of
    both classes it is every text's score. Vectors start from the log odds of
    their words and grams, which tells the first steps where in a toxic text to
    look; the network then searches for the worst windows ``searches`` times.
    """
    rng = np.random.default_rng(seed)
    p = recurrent.initial_parameters(rng)
    y = np.array([label for _, label in sample], int)
    if len(set(y.tolist())) < 2:
        none = np.zeros(1 << recurrent.HASH_BITS, np.int16)
        return ToxicityModel(p, recurrent.Lookup(none, none), np.zeros(1), float(np.log(share / (1 - share))))
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held].tolist())) < 2 or len(set(y[~held].tolist())) < 2:
        held[:] = False
    texts = [text.encode() for text, _ in sample]
    fitted = [t for t, h in zip(texts, held) if not h]
    labels = y[~held]
    lookup, word_odds, gram_odds = _choose_rows(fitted, labels)
    p["word"][:, 0], p["gram"][:, 0] = word_odds / 4, gram_odds / 4
    groups = [group_texts(together, lookup) for together in _groups(fitted)]
    home = [(g, a, b) for g in groups for a, b in zip(g.firsts, np.append(g.firsts[1:], g.windows.shape[1]))]
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    optimiser = recurrent.Adam(p, 0.01)
    for step in range(steps):
        if step == 0:
            odds = [recurrent.word_vectors(p, g.words)[:, [0, recurrent.WORD_SIZE]].sum(axis=1) for g in groups]
            worst = [w for g, o in zip(groups, odds) for w in g.worst(o[g.windows].max(axis=0))]
        elif step % (steps // searches) == 0:
            worst = [w for g in groups for w in g.worst(window_logits(p, g))]
        # Half toxic texts, half clean ones; a quarter of all windows are any clean ones.
        at = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 4)])
        chosen = [(home[i][0], worst[i]) for i in at]
        chosen += [(home[i][0], int(rng.integers(*home[i][1:]))) for i in rng.choice(clean, batch // 4)]
        words, windows = _gather(chosen)
        vectors, keep = recurrent.word_vectors(p, words), {}
        logits = recurrent.forward(p, vectors, windows, keep)
        truth = np.arange(len(chosen)) < batch // 2
        slope = (sigmoid(logits) - truth) / len(chosen)
        optimiser.step(recurrent.backward(p, words, vectors, windows, keep, slope.astype(np.float32)))
    model = ToxicityModel(p, lookup, np.zeros(1), 0.0)
    judged = held if held.any() else ~held
    evidence = model.evidence(t for t, j in zip(texts, judged) if j)
    model.slopes, model.offset = calibrate(evidence, y[judged], share)
    return model


def _gather(chosen: list[tuple[Group, int]]) -> tuple[recurrent.Words, np.ndarray]:
    """The words of single windows as one run, and the windows over it."""
    ids, grams, starts, windows, words_before, grams_before = [], [], [], [], 0, 0
    for group, w in chosen:
        at = group.windows[:, w]
        n = int((at >= 0).sum())
        window = np.full(WINDOW, -1)
        window[:n] = np.arange(n) + words_before
        windows.append(window)
        if n:
            first, last = at[0], at[0] + n
            begin = group.words.starts[first]
            end = group.words.starts[last] if last < len(group.words.ids) else len(group.words.grams)
            ids.append(group.words.ids[first:last])
            grams.append(group.words.grams[begin:end])
            starts.append(group.words.starts[first:last] - begin + grams_before)
            words_before += n
            grams_before += end - begin
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return recurrent.Words(join(ids), join(grams), join(starts)), np.stack(windows, axis=1)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model fitted on labelled rows outside the held-out fold."""
    known = labels.where(fold(FOLDS) != HELD_OUT)
    return fit_toxicity(labelled_sample(docs, known, "toxic", rows), positive_share(known, "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity_score`` from 0 to 1, higher for more toxic texts.

    A column of that name is replaced; all others pass unchanged. Null and
    empty texts share one score, that of a window without words.
    """
    docs = docs.drop("toxicity_score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(as_bytes(batch.column(place))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "toxicity_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("toxicity_score")).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, marking those no label was learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (fold(FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= FLAG_SCORE).cast("int").alias("predicted"),
    )
