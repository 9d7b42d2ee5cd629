"""Removing runs of lines that occur elsewhere in the corpus.

A run of two lines or more is as many overlapping pairs of neighbouring lines.
A text's pairs do not depend on what stands around them, so a repeated run is
found whole wherever it starts and ends. Pairs are matched by a short hash
first; those that several documents hold are then told apart by a SHA-256
digest of their bytes. The document with the smallest id keeps its copy. Runs of a
few words stay, since closing braces and the like repeat everywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.repeated_passages import covered_words
from carebeam.llm.shared_keys import HELD, gram_hashes, held_keys, key_hashes
from carebeam.llm.texts import as_bytes, record_batch, row_texts, whole_rows, with_found
from carebeam.sources.tables import read_table


# A repeated run of fewer words stays.
LEAST_WORDS = 10


def line_pairs(text: bytes | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's lines, a hash of each line with the next, and which of these pairs are not blank."""
    lines = text.split(b"\n") if text else []
    filled = np.fromiter((bool(line.strip()) for line in lines), bool, len(lines))
    return lines, gram_hashes(key_hashes(lines), 2), filled[:-1] | filled[1:]


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """Hashes of the line pairs of each document that a smaller ``doc_id`` holds too."""
    rows = whole_rows(docs)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (line_pairs(t) for t in as_bytes(batch.column(1)))
            yield record_batch(HELD, batch.column(0), [np.unique(pairs[filled]).tobytes() for _, pairs, filled in found])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("hash", pa.int64()), ("digest", pa.binary())])
        for batch in batches:
            for doc_id, text, held in zip(batch.column(0).to_pylist(), row_texts(batch.column(1)), batch.column(2).to_pylist()):
                lines, pairs, filled = line_pairs(text)
                keys, at = np.unique(pairs, return_index=True)
                shared = filled[at] & np.isin(keys, np.frombuffer(held, np.uint64))
                digests = [hashlib.sha256(b"\n".join(lines[i : i + 2])).digest() for i in at[shared].tolist()]
                yield record_batch(schema, np.full(len(digests), doc_id), keys[shared].view(np.int64), digests)

    held = held_keys(rows.select("doc_id", "row.text").mapInArrow(hashes, "owner long, keys binary"))
    pairs = rows.join(held.withColumnRenamed("owner", "doc_id"), "doc_id").mapInArrow(contents, "doc_id long, hash long, digest binary")
    keepers = pairs.groupBy("digest").agg(F.min("doc_id").alias("keeper"))
    return (
        pairs.join(keepers, "digest")
        .where("doc_id > keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("repeated"))
    )


def remaining_lines(
    text: bytes | None, repeated: list[int] | None, least_words: int = LEAST_WORDS
) -> tuple[bytes | None, int, int]:
    """A text without repeated runs of lines, its number of lines and how many went.

    Lines of pairs in ``repeated`` go, and so do later copies of a pair inside
    the text that do not overlap its first one. Between blank lines, runs of
    fewer than ``least_words`` words stay. A blank line goes with the line
    before it, so that the paragraphs left stay apart.
    """
    lines, pairs, filled = line_pairs(text)
    _, first, same = np.unique(pairs, return_index=True, return_inverse=True)
    again = np.arange(len(pairs)) > first[same] + 1
    again |= np.isin(pairs, np.array(repeated or [], np.int64).view(np.uint64))
    gone = covered_words(len(lines), np.flatnonzero(again & filled), 2)
    blank = np.fromiter((not line.strip() for line in lines), bool, len(lines))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (gone & ~blank).astype(np.int8), [0]]))).tolist()
    for first, end in zip(edges[::2], edges[1::2]):
        if len(b" ".join(lines[first:end]).split()) < least_words:
            gone[first:end] = False
    for line in np.flatnonzero(gone & blank).tolist():
        gone[line] = line > 0 and gone[line - 1]
    kept = b"\n".join(line for line, g in zip(lines, gone.tolist()) if not g)
    return (kept if gone.any() else text), len(lines), int(gone.sum())


def with_repeated_pairs(docs: DataFrame) -> DataFrame:
    """``docs`` and, as last column, the hashes of their repeated line pairs."""
    return with_found(docs, repeated_pairs(docs))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without runs of lines that a smaller ``doc_id`` or the text itself holds already.

    A run is two neighbouring lines or more and has ``least_words`` words at
    least; runs of blank lines only stay.
    Rows stay, even if nothing of their text is left. Null and empty texts,
    single lines, and texts without repeats stay as they are; rows without an
    id are compared with none but themselves. Other columns pass unchanged.
    """
    columns = docs.columns
    place = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(as_bytes(batch.column(place)), batch.column(len(columns)).to_pylist())
            arrays = list(batch.columns[:-1])
            arrays[place] = pa.array([remaining_lines(*row, least_words)[0] for row in rows], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return with_repeated_pairs(docs).mapInArrow(cut, docs.schema)


def document_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many are in repeated runs, and a digest of the rest."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [remaining_lines(*row) for row in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())]
            digests = [hashlib.sha256(text or b"").hexdigest() for text, _, _ in found]
            yield record_batch(schema, batch.column(0), [n for _, n, _ in found], [r for _, _, r in found], digests)

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_repeated_pairs(docs).mapInArrow(report, "doc_id long, n_lines long, n_removed long, kept_sha256 string")
