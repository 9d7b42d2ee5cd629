"""Removing passages that earlier documents already hold.

Two documents that share a passage of a window's length share its anchor: the
smallest hash among the short word runs inside the window (winnowing). Anchors
are few, so a first join on them finds the places worth a look. There a
second join compares whole windows by their hashes, and neighbouring repeated
windows merge into maximal repeats. Only the document with the smallest id keeps a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.shared_keys import HELD, gram_hashes, held_keys, key_hashes
from carebeam.llm.texts import WORD, as_bytes, record_batch, row_texts, whole_rows, with_found, words
from carebeam.sources.tables import read_table

WINDOW = 13
SEED_WORDS = 5


def window_anchors(hashes: np.ndarray, window: int = WINDOW, seed: int = SEED_WORDS) -> np.ndarray:
    """The anchor of each window: the smallest seed hash inside it."""
    seeds = gram_hashes(hashes, seed)
    n = len(seeds) - (window - seed)
    if n <= 0:
        return seeds[:0]
    anchors = seeds[:n].copy()
    for i in range(1, window - seed + 1):
        np.minimum(anchors, seeds[i : i + n], out=anchors)
    return anchors


def covered_words(n_words: int, starts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which words lie in a window starting at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    np.subtract.at(steps, starts + window, 1)
    return np.cumsum(steps[:-1]) > 0


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hashes of the windows of each document that a smaller ``doc_id`` holds too.

    Columns ``doc_id`` and ``windows`` (packed 64-bit numbers), one
    row for each document that has any.
    """
    rows = whole_rows(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (window_anchors(key_hashes(words(t)), window) for t in as_bytes(batch.column(1)))
            yield record_batch(HELD, batch.column(0), [np.unique(a).tobytes() for a in found])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for text, shared in zip(row_texts(batch.column(1)), batch.column(2).to_pylist()):
                hashes = key_hashes(words(text))
                near = np.isin(window_anchors(hashes, window), np.frombuffer(shared, np.uint64))
                grams.append(np.unique(gram_hashes(hashes, window)[near]).tobytes())
            yield record_batch(HELD, batch.column(0), grams)

    seeds = held_keys(rows.select("doc_id", "row.text").mapInArrow(anchors, "owner long, keys binary"))
    places = rows.join(seeds.withColumnRenamed("owner", "doc_id"), "doc_id")
    found = held_keys(places.mapInArrow(windows, "owner long, keys binary"), smaller=True)
    return found.select(F.col("owner").alias("doc_id"), F.col("keys").alias("windows"))


def mark_repeats(text: bytes | None, windows: bytes | None, window: int = WINDOW) -> np.ndarray:
    """Which words of a text lie in one of the given windows."""
    found = words(text)
    if not windows:
        return np.zeros(len(found), bool)
    grams = gram_hashes(key_hashes(found), window)
    return covered_words(len(found), np.flatnonzero(np.isin(grams, np.frombuffer(windows, np.uint64))), window)


def with_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` and, as last column, the packed hashes of their repeated windows."""
    return with_found(docs, repeated_windows(docs, window))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of passages that a smaller ``doc_id`` holds.

    A passage is ``window`` consecutive words or more; words are runs of
    characters other than white space, taken as they are. Windows are judged on
    the texts as given. Texts without repeats stay byte for byte, in others
    the remaining words keep the white space before them. Null, empty and
    short texts, and rows without an id, stay. Rows of one id never repeat
    each other. All other columns pass unchanged.
    """
    columns = docs.columns
    place = columns.index("text")
    joined = with_repeats(docs, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, windows in zip(as_bytes(batch.column(place)), batch.column(len(columns)).to_pylist()):
                if windows:
                    gone = mark_repeats(text, windows, window)
                    ends = [0, *(m.end() for m in WORD.finditer(text))]
                    kept = [text[a:b] for a, b, g in zip(ends, ends[1:], gone) if not g]
                    text = b"".join([*kept, text[ends[-1] :]])
                texts.append(text)
            arrays = list(batch.columns[:-1])
            arrays[place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return joined.mapInArrow(cut, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the rest."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, windows in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                gone = mark_repeats(text, windows)
                kept = [w for w, g in zip(words(text), gone.tolist()) if not g]
                rows.append((len(gone), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield record_batch(schema, batch.column(0), *(zip(*rows) if rows else ([], [], [])))

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_repeats(docs).mapInArrow(report, "doc_id long, n_words long, n_removed long, kept_sha256 string")
