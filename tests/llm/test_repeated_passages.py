import random

import numpy as np

from carebeam.llm.repeated_passages import drop_repeated_passages
from carebeam.llm.shared_keys import held_keys


def plain_removal(rows, window):
    """Words left of each text when every window is looked up in all smaller ids."""
    left = {}
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - window + 1):
            part = words[at : at + window]
            for j, other in rows:
                o = (other or "").split()
                if j < i and any(o[k : k + window] == part for k in range(len(o) - window + 1)):
                    gone.update(range(at, at + window))
                    break
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def test_agrees_with_comparing_all_windows(spark):
    rng = random.Random(4)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(5, 30))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            words += rng.choices("xyzuvw", k=rng.randint(0, 9)) + passage[: rng.randint(1, len(passage))]
        rows.append((i, "\n ".join(words)))
    rows += [(100, None), (101, ""), (102, "short"), (103, " ".join(["the"] * 500)), (104, " ".join(["the"] * 40))]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, text string, windows string").repartition(5)
    cleaned = drop_repeated_passages(docs, window=7)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: (r.text or "").split() for r in cleaned.collect()} == plain_removal(rows, 7)


def test_keys_of_several_owners(spark):
    rng = np.random.default_rng(1)
    owned = {i: rng.integers(0, 60, rng.integers(0, 12)).astype(np.uint64) * np.uint64(2**58 + 1) for i in range(80)}
    owned |= {200: np.array([2**64 - 1], np.uint64), 201: np.array([2**64 - 1, 0], np.uint64)}
    table = spark.createDataFrame([(i, k.tobytes()) for i, k in owned.items()], "owner long, keys binary")
    for smaller in (False, True):
        found = {}
        for row in held_keys(table.repartition(6), smaller).collect():
            found.setdefault(row.owner, set()).update(np.frombuffer(row["keys"], np.uint64).tolist())
        expected = {}
        for i, keys in owned.items():
            shared = {int(k) for k in keys if any(k in v for j, v in owned.items() if (j < i if smaller else j != i))}
            if shared:
                expected[i] = shared
        assert found == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).count() == 0
