"""Both text classifiers on texts made up for the test, with a planted signal."""

import random

import numpy as np
import pytest

from carebeam.llm import quality, recurrent, toxicity

INSULTS = ["blargface", "snotwit", "grumbler"]


def texts(count, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    for i in range(count):
        words = [word() for _ in range(rng.randint(20, 200))]
        junk, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        yield i, " ".join(w + "%&" if junk else w for w in words), 1 - junk, int(toxic)


def test_quality_on_held_out_texts():
    model = quality.fit_quality([(t, q) for _, t, q, _ in texts(300, 1)], 0.67)
    right = [(model.score(t.encode()) >= 0.7) == q for _, t, q, _ in texts(200, 2)]
    assert np.mean(right) > 0.97


def test_toxicity_on_held_out_texts():
    model = toxicity.fit_toxicity([(t, x) for _, t, _, x in texts(400, 1)], 0.25, steps=200, searches=3)
    rows = list(texts(200, 2))
    scores = model.scores(t.encode() for _, t, _, _ in rows)
    assert np.mean([(s >= 0.7) == x for s, (_, _, _, x) in zip(scores, rows)]) > 0.95
    # A toxic text stays toxic inside a long clean one.
    clean = [t for _, t, _, x in rows if not x]
    for among in (20, 100):
        long = [" ".join([*clean[:among], t, *clean[among:]]).encode() for (_, t, _, x), s in zip(rows, scores) if x and s >= 0.7]
        assert model.scores(long[:10]).min() >= 0.7


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    rows = np.arange(1 << recurrent.HASH_BITS)
    lookup = recurrent.Lookup(rows % recurrent.WORD_ROWS, rows % recurrent.GRAM_ROWS)
    group = toxicity.group_texts([b"some words to read here", b"", b"x y " * 30], lookup)
    p = recurrent.initial_parameters(rng)
    y = np.arange(group.windows.shape[1]) % 2

    def loss():
        logits = recurrent.forward(p, recurrent.word_vectors(p, group.words), group.windows)
        return float((np.logaddexp(0, logits) - y * logits).sum())

    vectors, keep = recurrent.word_vectors(p, group.words), {}
    logits = recurrent.forward(p, vectors, group.windows, keep)
    slope = (1 / (1 + np.exp(-logits)) - y).astype(np.float32)
    grads = recurrent.backward(p, group.words, vectors, group.windows, keep, slope)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value = p[name][at]
        p[name][at] = value + 0.01
        above = loss()
        p[name][at] = value - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(grad[at], rel=0.05, abs=1e-3), name
        p[name][at] = value


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "fine words", 5), (3, "fine words", 5), (4, "x" * 200_000, 5)],
        "doc_id long, text string, quality_score int",
    )
    labels = spark.createDataFrame([(3, 1, None), (None, 0, 0), (9, None, 1)], "doc_id long, quality int, toxic int")
    for job, column in (
        (quality.score_quality(docs, quality.train_quality(docs, labels)), "quality_score"),
        (toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.limit(0))), "toxicity_score"),
    ):
        rows = job.collect()
        assert len(rows) == 5 and all(0 <= r[column] <= 1 for r in rows)
        assert job.limit(0).count() == 0
    assert quality.keep_good_texts(docs, labels, accept=0.0).columns == docs.columns
