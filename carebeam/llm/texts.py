"""Reading text columns inside Arrow tasks.

Texts reach Python as UTF-8 bytes, because splitting and lower-casing bytes is
several times faster than the same work on strings. ASCII bytes never occur
inside a multi-byte character, so both give the same words.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, null where the text is null."""
    return column.cast(pa.binary()).to_pylist()


def words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than space, tab and line breaks; none for null."""
    return text.split() if text else []


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
        schema=schema,
    )


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_rows(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that have an id, as ``doc_id`` (long) and ``row`` with all columns.

    All joins of one query with this frame on ``doc_id`` need the same columns
    in the same order, so Spark shuffles the texts once for all of them.
    """
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.struct(*docs.columns).alias("row"))


def row_texts(rows: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of the texts in a column ``row`` of ``whole_rows``."""
    return as_bytes(rows.field("text"))


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the second column of ``found``, by ``doc_id``, as last column; null where none."""
    name = found.columns[1]
    free = free_name(docs.columns, name)
    joined = whole_rows(docs).join(found, "doc_id", "left").select("row.*", F.col(name).alias(free))
    return joined.union(docs.where("doc_id IS NULL").withColumn(free, F.lit(None).cast(found.schema[name].dataType)))
