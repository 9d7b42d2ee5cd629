import pytest

from carebeam.llm.mixing import mix_sources, mixed_copies, source_targets


def plain_targets(sizes, weights=(1, 2, 3), repeats=3):
    """Shares of all words by weight; sources that overflow are capped, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in capped]
        left, shares = total - sum(capped.values()), sum(weight[s] for s in rest)
        target = capped | {s: left * weight[s] / shares for s in rest}
        over = [s for s in rest if target[s] > repeats * sizes[s]]
        if not over:
            return target
        capped |= {s: repeats * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 10, "c": 10}, {"a": 900, "b": 1, "c": 2, "d": 7, None: 3}, {"a": 5}, {"a": 10, "b": 20}, dict.fromkeys("abcdef", 10), {"a": 0, "b": 4}, {"é": 1, "z": 99, "Z": 3}],
)
def test_targets_follow_capped_shares(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def documents(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), f"s{i % 4}", "x") for i in range(400)]
    rows += [(1000, None, "s0", "x"), (1001, "lone words here", None, "x"), (1002, "again and again", "s1", "x")] + [(1002, "again and again", "s1", "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix_key string")


def test_each_source_meets_its_target_and_reruns_agree(spark):
    docs = documents(spark)
    first = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert len(first) == docs.count() and {r.mix_key for r in first} == {"x"}
    taken = {}
    for r in first:
        assert 0 <= r.taken <= 3 * r.size
        taken.setdefault((r.source, r.target), []).append(r.taken)
    for (_, target), parts in taken.items():
        assert abs(sum(parts) - target) <= 3


def test_copies_hold_the_words_taken(spark):
    mixed = mix_sources(documents(spark))
    copies = mixed_copies(mixed).collect()
    assert sum(len(r.text.split()) for r in copies) == sum(r.taken for r in mixed.collect())


def test_empty_table(spark):
    assert mix_sources(documents(spark).limit(0)).count() == 0
