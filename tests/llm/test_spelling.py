import random
import re
from collections import Counter

import numpy as np

from carebeam.llm.spelling import SYMBOLS, form_keys, near_words, neighbour_keys, spelling_variants


def edits(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def one_edit(a, b):
    """Whether ``a`` and ``b`` differ by one letter, by what they share at both ends."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a != b and (a[same + 1 :] == b[same + 1 :] or a[same + 1 :] == b[same:] or a[same:] == b[same + 1 :])


def plain_variants(texts, letters, least):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, around in near.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_neighbourhood_holds_every_form_once():
    rng = random.Random(3)
    for length in (1, 2, 5, 9):
        forms = [[rng.randrange(SYMBOLS) for _ in range(length)] for _ in range(20)] + [[2] * length]
        rows, keys = neighbour_keys(np.array(forms, np.uint32))
        for at, form in enumerate(forms):
            text = "".join(map(str, form))
            around = edits(text, "01234567") | {text}
            expected = {int(form_keys(np.array([list(map(int, t))], np.uint32))[0]) if t else 0 for t in around}
            assert len(expected) == len(around)
            assert sorted(keys[rows == at].tolist()) == sorted(expected)


def test_agrees_with_comparing_all_words(spark):
    rng = random.Random(9)
    known = ["colour", "Größe", "señor", "banana", "aaaaaa", "letter", "abcde", "long" * 300]
    texts = []
    for i in range(600):
        word = known[min(rng.randrange(12), rng.randrange(len(known)))]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] * 2]) + word[at + 1 :]
        texts.append(f"{word}, {word}3{word} <{word}> the")
    texts += [None, "", "x" * 100_000, "123 ł 中"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(5)
    found = spelling_variants(docs)
    assert sorted(map(tuple, found.collect())) == plain_variants(texts, 5, 3)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_chains_lead_to_their_last_word(spark):
    # Each spelling is twice as frequent as the one before it.
    chain = ["aaaaaaaa"[:i] + "bbbbbbbb"[i:] for i in range(9)]
    texts = [" ".join([word] * (3 * 2**i)) for i, word in enumerate(chain)]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert all(found[word].root == chain[-1] for word in chain)
    assert [found[word].form for word in chain] == [*chain[1:], None]


def test_no_side_of_a_join_is_gathered_in_one_process(spark, capsys):
    words = spark.createDataFrame([("letter", 9), ("leter", 3), ("lettr", 3)], "word string, n long")
    docs = spark.createDataFrame([("letter " * 9 + "leter " * 3,)], "text string")
    for found in (near_words(words), spelling_variants(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
