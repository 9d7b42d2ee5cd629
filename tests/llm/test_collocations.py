import random
import re
from collections import Counter

from carebeam.llm.collocations import collocations, frequent_map, frequent_pairs, phrase_counts, stretches


def plain_collocations(rows, longest, least, covered, best):
    """Every phrase counted by itself and compared with all longer ones."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, counted in counts.items():
        candidates = {p: a for p, a in counted.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= covered * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(counted[phrase[:k]], counted[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_agrees_with_counting_every_phrase(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "État", "a.b", "x", "Ωmega", "no,", "end!", " ", "y\n"]
    fixed = ["once upon a time there", "x x x x x x", "New York City", "\tof  the"]
    rows = []
    for _ in range(400):
        text = " ".join(rng.choice(fixed if rng.random() < 0.3 else words) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("de", "..."), ("fr", "long " * 20_000), ("en", "word" * 30_000)]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    for options in ((5, 20, 100, 2000), (4, 5, 60, 7), (2, 40, 100, 3)):
        found = collocations(docs, *options)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, *options)
    assert collocations(docs.limit(0)).count() == 0


def test_rare_pairs_of_frequent_words_are_not_counted_by_their_words(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    rows = [("en", " ".join([*rng.choices(words, k=100), ". red fox ."])) for _ in range(300)]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    frequent = phrase_counts(texts, 1).where("n >= 20")
    assert frequent.count() == 302
    known = frequent_map(frequent, 1)
    left = stretches(texts, frequent_pairs(texts, known, 20))
    assert [tuple(r) for r in phrase_counts(left, 2, known).collect()] == [("en", "red fox", 300)]
