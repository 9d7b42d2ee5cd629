import random

from carebeam.llm.decontamination import (
    BenchmarkMatcher,
    decontaminate,
    find_contamination,
    normalised_words,
)


def plain_hits(words, items, window):
    """Hit words and items by comparing every window with every position."""
    hit, found = [False] * len(words), set()
    for item, text in items:
        item_words = normalised_words(text)
        size = min(window, len(item_words))
        for i in range(len(item_words) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item_words[i : i + size]:
                    found.add(item)
                    hit[j : j + size] = [True] * size
    return hit, found


def test_matcher_agrees_with_comparing_all_windows():
    rng = random.Random(5)
    for window in (3, 4, 10):
        for _ in range(150):
            letters = [c.encode() for c in "abcd"[: rng.randint(1, 4)]]
            items = [(i, b" ".join(rng.choices(letters, k=rng.randint(0, 12)))) for i in range(rng.randint(0, 6))]
            words = rng.choices([*letters, b"zz"], k=rng.randint(0, 40))
            match = BenchmarkMatcher(items, window).match(words)
            assert (match.hit.tolist(), match.items) == plain_hits(words, items, window)


ITEM = "one two three four five six seven eight nine ten eleven"


def corpora(spark):
    docs = spark.createDataFrame(
        [
            (1, "Before it. One, two; THREE four five six seven eight nine ten eleven! After it all went well and on for long.", "a"),
            (2, "nothing to see here", None),
            (3, None, "b"),
            (4, "", "b"),
            (5, ITEM, "c"),
            (5, ITEM, "c"),
            (6, "short Question mark", "d"),
        ],
        "doc_id long, text string, items string",
    )
    bench = spark.createDataFrame(
        [(7, ITEM), (7, ITEM), (8, "short question"), (9, None), (10, ""), (None, "nothing to see here")],
        "item_id long, text string",
    )
    return docs, bench


def test_spans_and_items_of_odd_rows(spark):
    docs, bench = corpora(spark)
    rows = sorted(tuple(r) for r in find_contamination(docs, bench).collect())
    assert rows == [
        (1, 22, [2, 12], [7]),
        (2, 4, [], []),
        (3, 0, [], []),
        (4, 0, [], []),
        (5, 11, [0, 10], [7]),
        (5, 11, [0, 10], [7]),
        (6, 3, [0, 1], [8]),
    ]


def test_passages_are_cut_and_clean_rows_kept(spark):
    docs, bench = corpora(spark)
    cleaned = decontaminate(docs, bench)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in cleaned.collect() if r.text) == [
        (1, "Before it. ! After it all went well and on for long."),
        (2, "nothing to see here"),
    ]
    assert cleaned.where("doc_id IN (3, 4)").count() == 2


def test_empty_tables(spark):
    docs, bench = corpora(spark)
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert find_contamination(docs, bench.limit(0)).where("size(items) > 0").count() == 0
