"""Grouping spelling variants of words.

Letters are hashed to a few symbols, so each word has a reduced form of the same
length. Two words that differ by one edit have reduced forms that are equal or
differ by one edit. All forms one edit away from a word's reduced form are
therefore looked up among the reduced forms of the vocabulary, and the words
found are compared letter by letter. No word is compared with all others.

Reduced forms are handled as polynomial hashes: the hash of a form with one
symbol deleted, replaced or inserted follows from sums over what stands before
and after that place. A long word thus costs a few numbers per letter and
symbol, not a copy of itself for each of them. Most of these forms do not exist;
a map of fixed size tells tasks which to leave out before the join. Equal hashes of different forms
only add words to compare.

Spark takes the looked-up forms for no larger than the words they come from, though
they are many times as many. Joins here are therefore asked to sort and merge: no
side that grows with the vocabulary is gathered in one process.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeam.llm.key_maps import key_map, may_exist
from carebeam.llm.shared_keys import key_hashes
from carebeam.llm.texts import as_bytes, record_batch
from carebeam.operators.store import materialize

# A-Z, a-z and U+00C0 to U+00FF in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word is taken for a variant of a near word at least this many times as frequent.
DOMINANCE = 2

SYMBOLS = 8
# Letters of one chunk of words whose neighbours are computed together.
CHUNK_LETTERS = 20_000
# Words a task holds before it hands their counts on.
HELD_WORDS = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One hash value per symbol.
VALUES = np.random.default_rng(11).integers(1, 1 << 63, SYMBOLS, np.uint64)

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
FORMS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("id", pa.int64()), ("key", pa.int64())])
AROUND = pa.schema([("id", pa.int64()), ("key", pa.int64())])


def word_counts(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for runs of letters in ``text``, A-Z in lower case.

    Words of fewer than ``letters`` letters or ``least`` occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return record_batch(COUNTS, pa.array(list(counts), pa.binary()).cast(pa.string()), list(counts.values()))

        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts.update(RUN.findall(text.lower()) if text else [])
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.where(F.char_length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def reduced(words: list[str]) -> np.ndarray:
    """The symbols of words of one length, a row each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (letters * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(SYMBOLS)


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash sums up to each place, a column more than there are letters, and the power of each place."""
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(symbols.shape[1], BASE)]), dtype=np.uint64)
    terms = np.cumsum(VALUES[symbols] * powers[:-1], axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros((len(symbols), 1), np.uint64), terms], axis=1), powers


def form_keys(symbols: np.ndarray) -> np.ndarray:
    """A hash of each row of symbols."""
    return _sums(symbols)[0][:, -1]


def neighbour_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of all forms at most one edit away from each row of symbols, once each."""
    before, powers = _sums(symbols)
    whole = before[:, -1:]
    rows, keys = [np.arange(len(symbols))], [whole[:, 0]]

    def add(found: np.ndarray, wanted: np.ndarray) -> None:
        rows.append(np.nonzero(wanted)[0])
        keys.append(found[wanted])

    # Deleting any symbol of a run of equal ones gives the same form: delete its last.
    last = np.ones(symbols.shape, bool)
    last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
    add(before[:, :-1] + (whole - before[:, 1:]) * BASE_INVERSE, last)
    # A symbol inserted before an equal one gives the same form as behind it.
    following = np.concatenate([symbols, np.full((len(symbols), 1), SYMBOLS, symbols.dtype)], axis=1)
    for symbol, value in enumerate(VALUES):
        add(whole + (value - VALUES[symbols]) * powers[:-1], symbols != symbol)
        add(before + value * powers + (whole - before) * BASE, following != symbol)
    return np.concatenate(rows), np.concatenate(keys)


def word_ids(words: list[str]) -> np.ndarray:
    """A 64-bit number per word, which stands for it while its neighbours are looked up."""
    return key_hashes([word.encode() for word in words]).view(np.int64)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[int]]]:
    """The words and counts of a batch in chunks of words of equal length."""
    rows = sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), key=lambda row: len(row[0]))
    for size, same in itertools.groupby(rows, lambda row: len(row[0])):
        while chunk := list(itertools.islice(same, -(-CHUNK_LETTERS // size))):
            yield tuple(map(list, zip(*chunk)))


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs ``word``, ``near`` of ``words`` that differ by one inserted, deleted or replaced letter.

    ``near_n`` is the count ``n`` of the near word.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, counts in _by_length(batch):
                yield record_batch(FORMS, chunk, counts, word_ids(chunk), form_keys(reduced(chunk)).view(np.int64))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, _ in _by_length(batch):
                rows, keys = neighbour_keys(reduced(chunk))
                some = may_exist(known, keys)
                yield record_batch(AROUND, word_ids(chunk)[rows[some]], keys[some].view(np.int64))

    counted = words.select("word", "n")
    vocabulary = materialize(counted.mapInArrow(own, "word string, n long, id long, key long"), "reduced-words")
    known = key_map(vocabulary)
    looked_up = counted.mapInArrow(around, "id long, key long")
    near = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = looked_up.join(near.hint("merge"), "key").join(vocabulary.select("id", "word").hint("merge"), "id")
    # Hashes may coincide, so a pair may be found twice.
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word reached by following ``form`` from it.

    Each round doubles the steps taken, so a chain needs about as many rounds
    as the logarithm of its length.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(onward.hint("merge"), "root", "left"), "spelling-roots")
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Each word of ``docs`` with the more usual spelling it is probably a variant of.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) in ``text``, with
    A-Z in lower case, of at least ``letters`` letters and ``least``
    occurrences ``n``. ``form`` is the most frequent word one edit away, the
    first in code-point order among equals, if it is at least ``dominance``
    (more than 1) times as frequent; else null. ``root`` is the last word of
    the chain of forms, the word itself without one. ``n_near`` counts the
    words one edit away and ``form_n`` is the count of ``form``.

    Null and empty texts have no words; repeated rows count again. Other
    columns are ignored. An empty table gives an empty result.
    """
    words = materialize(word_counts(docs, letters, least), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    joined = words.join(nearest.hint("merge"), "word", "left")
    usual = -F.col("best.n") >= dominance * F.col("n")
    formed = materialize(
        joined.select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    ends = roots(formed.where("form IS NOT NULL"))
    return formed.join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
