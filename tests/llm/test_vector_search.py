import math
import random

from carebeam.llm.vector_search import nearest_neighbours


def plain_search(queries, rows, k):
    """Score every candidate of every query and sort."""
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_agrees_with_scoring_every_pair(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, list(rows[7][1])) for i in range(20)]
    rows += [(400, None), (401, []), (402, [0.1, None, 0.2, 0.0]), (404, [math.nan] * 6), (406, [math.inf] * 6), (408, [1.0, 2.0]), (410, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 4 = 0 OR vec_id = 410"), table, k=5)
    queries = [i for i, _ in rows if i % 4 == 0 or i == 410]
    assert sorted(map(tuple, found.collect())) == plain_search(queries, rows, 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(table, table).count() == 0
