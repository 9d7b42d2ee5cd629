"""Finding and removing benchmark passages in training texts.

The words of all benchmark items build one generalised suffix automaton. A
training text streams through it and the automaton tracks, word by word, the
longest stretch ending there that also occurs in an item. Stretches of at
least a window mark contaminated words. An item shorter than a window counts
when it occurs whole.

Most words never start a match, so tasks first look for runs of word pairs
known from the items, with one table lookup per word, and stream only those
runs. A match of two words or more lies inside one such run by definition.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.texts import as_bytes
from carebeam.sources.tables import read_table

WINDOW = 10

# Benchmark texts per automaton, in bytes. It bounds what one task holds in
# memory and what is broadcast; a larger benchmark is matched in several parts.
PART_BYTES = 8 << 20

# A text is dropped, not cleaned, when more than this share of it is hit.
MAX_COVERAGE = 0.5

PAIR_TABLE_BITS = 22

# Letters, digits and non-ASCII characters form words; A-Z is lower-cased.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

_EMPTY = np.zeros(0, np.int64)


def normalised_words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """A generalised suffix automaton over word sequences, one per item."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[set[int]] = [set()]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[state] = target if exact else self._split(last, word, target)
        return state

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that ``state`` leads to."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item: int, sequence: list[int]) -> None:
        """Add a word sequence; every state it ends prefixes in gets the item."""
        last = 0
        for word in sequence:
            last = self._extend(last, word)
            self.items[last].add(item)

    def finish(self) -> None:
        """Let each state know all items that contain its strings."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.items[self.link[state]] |= self.items[state]


@dataclass
class Match:
    """Hit words of one text (0 or 1 each) and the items whose windows occur."""

    hit: np.ndarray
    items: set[int]


class BenchmarkMatcher:
    """Marks the words of a text that lie in a window of any benchmark item."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        self.pairs = np.zeros(1 << PAIR_TABLE_BITS, bool)
        self.single: dict[int, set[int]] = {}
        shorter = []
        lengths = []
        for item, text in items:
            sequence = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normalised_words(text)]
            if not sequence:
                continue
            lengths.append(min(window, len(sequence)))
            if len(sequence) == 1:
                self.single.setdefault(sequence[0], set()).add(item)
                continue
            ids = np.array(sequence, np.int64)
            self.pairs[self._slot(ids[:-1], ids[1:])] = True
            self.automaton.add(item, sequence)
            if len(sequence) < window:
                shorter.append((item, sequence))
        self.automaton.finish()
        self.shortest = max(2, min(lengths, default=window))
        # Items shorter than a window, by the state that spells them out.
        self.whole: dict[int, set[int]] = {}
        for item, sequence in shorter:
            state = 0
            for word in sequence:
                state = self.automaton.next[state][word]
            self.whole.setdefault(state, set()).add(item)

    @staticmethod
    def _slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = (first * 0x9E3779B1 + second) * 0x85EBCA6B
        return (mixed >> 9) & ((1 << PAIR_TABLE_BITS) - 1)

    def match(self, words: list[bytes]) -> Match:
        hit = np.zeros(len(words) + 1, np.int64)
        items: set[int] = set()
        if not words:
            return Match(hit[:0], items)
        ids = np.fromiter(map(self.vocabulary.get, words, _zeros()), np.int64, len(words))
        for word in self.single:
            if (at := np.flatnonzero(ids == word)).size:
                items |= self.single[word]
                hit[at] += 1
                hit[at + 1] -= 1
        for start, end in self._runs(ids):
            self._stream(ids[start:end].tolist(), start, hit, items)
        return Match(np.cumsum(hit[:-1]) > 0, items)

    def _runs(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches whose neighbouring words all are neighbours in some item."""
        known = np.zeros(len(ids) + 1, np.int8)
        known[1:-1] = self.pairs[self._slot(ids[:-1], ids[1:])] & (ids[:-1] > 0) & (ids[1:] > 0)
        edges = np.flatnonzero(np.diff(known))
        starts, ends = edges[::2], edges[1::2] + 1
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def _stream(self, ids: list[int], offset: int, hit: np.ndarray, items: set[int]) -> None:
        follow, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        state = matched = 0
        for at, word in enumerate(ids):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            end = offset + at + 1
            if matched >= self.window:
                hit[end - matched] += 1
                hit[end] -= 1
                holder = state
                while length[link[holder]] >= self.window:
                    holder = link[holder]
                items |= self.automaton.items[holder]
            if self.whole:
                suffix = state
                while suffix > 0:
                    if suffix in self.whole and length[suffix] <= matched:
                        items |= self.whole[suffix]
                        hit[end - length[suffix]] += 1
                        hit[end] -= 1
                    suffix = link[suffix]


def _zeros() -> Iterator[int]:
    while True:
        yield 0


@functools.lru_cache(maxsize=1)
def _worker_matcher(items: tuple[tuple[int, bytes], ...], window: int) -> BenchmarkMatcher:
    return BenchmarkMatcher(list(items), window)


def cut_words(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without its hit words and the separators inside a hit stretch."""
    plain = text.translate(_WORD_BYTES)
    filled = np.frombuffer(plain, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], filled.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    flips = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    kept, at = [], 0
    for first, last in zip(flips[::2], flips[1::2] - 1):
        kept.append(text[at : starts[first]])
        at = int(ends[last])
    return b"".join([*kept, text[at:]])


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """The benchmark's items in parts of about ``part_bytes`` each.

    Item order inside a part is fixed, so equal benchmarks give equal parts.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield tuple(sorted((r.item_id, bytes(r.text)) for r in rows))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark hits of each text: ``n_words``, hit ``spans`` and ``items``.

    ``spans`` holds [first, last] word numbers from 0, apart from each other,
    and ``items`` the distinct ids of items with an occurring window, in
    number order. Words are runs of letters, digits and non-ASCII characters
    with A-Z lower-cased. A null or empty text has no words and no hits; null
    items and items without words match nothing; items repeated under one id
    count once. ``docs`` needs ``doc_id`` and ``text``; repeated rows stay.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.int64())),
            ("items", pa.list_(pa.int64())),
            ("text", pa.string()),
        ]
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def with_part(found: DataFrame, items: tuple[tuple[int, bytes], ...]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _worker_matcher(shared.value, window)
            for batch in batches:
                n_words, spans, hits = [], [], []
                earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for text, (old_spans, old_items) in zip(as_bytes(batch.column("text")), earlier):
                    words = normalised_words(text)
                    found = matcher.match(words)
                    hit = found.hit
                    for a, b in zip(old_spans[::2], old_spans[1::2]):
                        hit[a : b + 1] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))) if hit.any() else _EMPTY
                    edges[1::2] -= 1
                    n_words.append(len(words))
                    spans.append(edges.tolist())
                    hits.append(sorted(found.items.union(old_items)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, (n_words, spans, hits), schema.types[1:4]), batch.column("text")],
                    schema=schema,
                )

        return found.mapInArrow(match, "doc_id long, n_words long, spans array<long>, items array<long>, text string")

    nothing = F.array().cast("array<long>")
    found = texts.select("doc_id", F.lit(0).cast("long").alias("n_words"), nothing.alias("spans"), nothing.alias("items"), "text")
    for part in benchmark_parts(benchmark):
        found = with_part(found, part)
    return found.drop("text")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Rows of which more than ``max_coverage`` of the words are hit are dropped;
    rows without hits keep their text byte for byte. Columns named as in
    ``docs`` come back in the same order; all other columns pass unchanged.
    """
    columns = docs.columns
    matched = docs.mapInArrow(_cleaner(docs, benchmark, window, max_coverage), docs.schema)
    return matched.select(*columns)


def _cleaner(docs: DataFrame, benchmark: DataFrame, window: int, max_coverage: float):
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(part) for part in benchmark_parts(benchmark)]
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [_worker_matcher(s.value, window) for s in shared]
        for batch in batches:
            texts, kept = [], []
            for text in as_bytes(batch.column(place)):
                words = normalised_words(text)
                hit = functools.reduce(np.logical_or, [m.match(words).hit for m in matchers])
                kept.append(not len(hit) or hit.mean() <= max_coverage)
                texts.append(cut_words(text, hit) if len(hit) and hit.any() else text)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.binary()).cast(batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(kept, pa.bool_()))

    return clean


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words also stand in benchmark items, and in which."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    spans = F.col("spans")
    odd = F.filter(spans, lambda _, i: i % 2 == 1)
    even = F.filter(spans, lambda _, i: i % 2 == 0)
    total = lambda places: F.aggregate(places, F.lit(0).cast("long"), lambda a, b: a + b)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        (total(odd) - total(even) + F.size(odd)).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
