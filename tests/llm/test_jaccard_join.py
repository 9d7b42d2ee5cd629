import random

import numpy as np

from carebeam.llm import jaccard_join
from carebeam.operators.components import connected_components
from carebeam.llm.jaccard_join import document_groups, drop_near_duplicates, linked_groups, similar_groups


def plain_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows, similar=80):
    """Smallest id reachable over links, from comparing all pairs."""
    sets = {i: plain_shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= similar * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(rng):
    rows, passage = [], [f"p{i}" for i in range(25)]
    for _ in range(14):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 5, 8, 30, 90, 250]))]
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            rows.append(" ".join(words + passage * rng.choice([0, 0, 1])))
    rng.shuffle(rows)
    return [*enumerate(rows), (1000, None), (1001, " \n"), (1002, "One two"), (1003, "one TWO"), (1004, "one")]


def test_groups_equal_comparing_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 600)
    for seed in (1, 2):
        rows = near_copies(random.Random(seed))
        spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, component string").repartition(
            6
        ).write.parquet(f"{tmp_path}/{seed}/documents.parquet")
        found = document_groups(spark, f"{tmp_path}/{seed}").collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows)
        assert len(found) == len(rows)


def test_short_texts_from_a_template_link_with_longer_copies(spark, tmp_path):
    rows = []
    for t in range(30):
        template = [f"t{t}w{i}" for i in range(42)]
        # Texts that say much more make the template's shingles frequent, without a link.
        rows += [" ".join([*template, *(f"t{t}k{k}n{i}" for i in range(30))]) for k in range(8)]
        rows += [" ".join([*template, f"own{t}"]), " ".join([*template, f"own{t}", *(f"t{t}more{i}" for i in range(9))])]
    rows = list(enumerate(rows))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, str(tmp_path)).collect()}
    expected = plain_groups(rows)
    assert sum(group != i for i, (_, group) in expected.items()) == 30
    assert found == expected


def test_low_thresholds_lose_no_link(spark):
    rows = []
    for t in range(60):
        # 41 of 79 shingles in common, where half is enough.
        shared = [f"t{t}w{i}" for i in range(45)]
        rows += [" ".join([*shared, *(f"t{t}{side}{i}" for i in range(19))]) for side in "ab"]
    rows = list(enumerate(rows))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), similar=50).collect()
    assert len(found) == 60
    assert {r.doc_id: r.component_id for r in found} == {i: g for i, (_, g) in plain_groups(rows, 50).items() if g != i}


def test_one_document_of_each_group_stays(spark):
    rows = near_copies(random.Random(3))
    docs = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, component string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, g) in sorted(plain_groups(rows).items()) if g == i]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    for similar in (50, 80, 100):
        base = rng.choice(500, 40, replace=False).astype(np.uint64)
        sets = [np.unique(np.concatenate([base[: rng.integers(1, 41)], rng.integers(0, 500, rng.integers(0, 9)).astype(np.uint64)])) for _ in range(60)]
        ids = rng.permutation(60)
        group = dict(zip(ids, ids))
        for i, a in zip(ids, sets):
            for j, b in zip(ids, sets):
                shared = len(np.intersect1d(a, b))
                if 100 * shared >= similar * (len(a) + len(b) - shared):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {k: new if g == old else g for k, g in group.items()}
        assert linked_groups(ids, sets, similar).tolist() == [group[i] for i in ids]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5), (7, 6)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(2, 61)} | {1000 + i: 1000 for i in range(1, 200)}
