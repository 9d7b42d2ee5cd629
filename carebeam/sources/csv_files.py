"""Reading delivered CSV files of any size, with the line each record starts on.

Spark cuts large files into byte ranges and reads them in parallel. Whether a
range starts inside a quoted field, and on which line, follows from the number
of quotes and lines in the ranges before it: a table with one row per range. A
line starts a record when an even number of quotes stands before it in the file.
Records are put together inside their range; only those that reach into the next
one are shuffled once more. The result does not depend on how files are cut.

``read_lines`` and ``read_csv_records`` are for the appointment exports, whose
fields are mostly written without quotes: there every line stands for itself,
so that a stray quote spoils one line and not the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.nulls import null_if_token, strip_white_space
from carebeam.operators.store import materialize
from carebeam.sources.text_lines import classify, drop_carriage_return, malformed, records, split_lines, split_outside_quotes, unquote

RANGE = ("source_file", "range_start")
PIECE_COLUMNS = "source_file string, start_line long, first_line long, text string, at_edge boolean"
PIECE = pa.schema(
    [("source_file", pa.string()), ("start_line", pa.int64()), ("first_line", pa.int64()), ("text", pa.string()), ("at_edge", pa.bool_())]
)


def _ranged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the byte range they were read in and their quotes; a task reads the lines of a range in order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("value").alias("line"),
    )
    quotes = F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit("")))
    return lines.withColumn("quotes", quotes)


def _range_starts(lines: DataFrame) -> DataFrame:
    """One row per byte range: the lines and quotes that stand before it in its file."""
    ranges = materialize(
        lines.groupBy(*RANGE).agg(F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes")), "csv-ranges"
    )
    before = Window.partitionBy("source_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0)).alias(f"{column}_before")
    return ranges.select(*RANGE, earlier("lines"), earlier("quotes"))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their number in the file."""
    lines = _ranged_lines(spark, path)
    inside = Window.partitionBy(*RANGE).orderBy("at")
    counted = lines.withColumn("at", F.monotonically_increasing_id()).withColumn("place", F.row_number().over(inside))
    placed = counted.join(_range_starts(lines), list(RANGE))
    return placed.select("source_file", (F.col("lines_before") + F.col("place")).alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, line) for every physical line of the files under ``path``."""
    return _numbered_lines(spark, path)


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records and quarantined lines from appointment exports under ``path``."""
    classified = classify(split_lines(read_lines(spark, path)))
    return records(classified), malformed(classified)


def _joined(parts: Column) -> Column:
    """The texts of (position, text) pairs in order, with the line feeds between them."""
    return F.array_join(F.transform(F.array_sort(parts), lambda part: part["text"]), "\n")


def record_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Lines put together to records as far as their byte range reaches, in the tasks that read them.

    Only the table with one row per range travels to them.

    The piece before a range's first record has no ``start_line``. It and the
    range's last piece are ``at_edge``: other ranges may hold more of them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, line_no, quotes = None, 0, 0
        start, first, texts = None, 0, []
        done = []

        def close(at_edge: bool) -> None:
            if texts:
                done.append((place[0], start, first, "\n".join(texts), at_edge or start is None))

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in (*RANGE, "lines_before", "quotes_before", "quotes", "line")]
            for source_file, range_start, lines_before, quotes_before, in_line, line in zip(*columns):
                if (source_file, range_start) != place:
                    close(at_edge=True)
                    place, line_no, quotes = (source_file, range_start), lines_before, quotes_before
                    start, first, texts = None, lines_before + 1, []
                line_no += 1
                if quotes % 2 == 0:
                    close(at_edge=False)
                    start, first, texts = line_no, line_no, []
                texts.append(line)
                quotes += in_line
            yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, piece)) for piece in done], schema=PIECE)
            done.clear()
        close(at_edge=True)
        yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, piece)) for piece in done], schema=PIECE)

    lines = _ranged_lines(spark, path)
    placed = lines.join(F.broadcast(_range_starts(lines)), list(RANGE))
    return placed.mapInArrow(pieces, PIECE_COLUMNS)


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, start_line, text) for every record, line feeds inside quotes included."""
    pieces = materialize(record_pieces(spark, path), "csv-records")
    # What is left open at a range's end, and what the next ranges add to it.
    so_far = Window.partitionBy("source_file").orderBy("first_line")
    edges = (
        pieces.where("at_edge")
        .withColumn("start_line", F.last("start_line", ignorenulls=True).over(so_far))
        .groupBy("source_file", "start_line")
        .agg(_joined(F.collect_list(F.struct("first_line", "text"))).alias("text"))
    )
    return pieces.where("NOT at_edge").select("source_file", "start_line", "text").unionByName(edges)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Records of the CSV files under ``path`` as text columns, and those with too many fields.

    The first table has ``source_file``, ``start_line`` and ``columns``. Fields
    keep their white space and line breaks; null tokens become null, and so do
    fields missing at the end of a record. The second table has
    ``source_file``, ``start_line``, ``text`` and ``field_count``. Line 1 is
    skipped with ``header``, and so are blank lines between records. A quote
    that is never closed makes one record of the rest of its file.
    """
    texts = read_record_texts(spark, path).withColumn("text", drop_carriage_return(F.col("text")))
    content = texts.where((strip_white_space(F.col("text")) != "") & (F.col("start_line") > int(header)))
    split = content.withColumn("fields", split_outside_quotes(F.col("text")))
    fits = F.size("fields") <= len(columns)
    values = [null_if_token(unquote(F.get("fields", F.lit(i)))).alias(name) for i, name in enumerate(columns)]
    surplus = split.where(~fits).select("source_file", "start_line", "text", F.size("fields").alias("field_count"))
    return split.where(fits).select("source_file", "start_line", *values), surplus
