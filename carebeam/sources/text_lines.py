"""Reading CSV text lines into ten-field records with Spark expressions.

Each physical line is handled on its own, so the work is a narrow projection
over any number of files:

1. One trailing carriage return is dropped; header lines (wherever they
   occur) and blank lines are skipped.
2. The line is split on commas outside double quotes, reading quotes left to
   right: a comma is outside quotes when an even number of quotes precedes
   it. A quoted field loses its outer quotes and ``""`` becomes ``"``.
3. Ten fields are a record. Eleven fields whose fifth starts, after trimming,
   with four digits come from an unquoted comma inside the appointment date
   (``March 3, 2022 9:15 AM``): fields four and five are joined with one
   space. Fewer than ten fields are padded with nulls. Anything else is
   malformed and set aside with its field count.
4. Missing-value tokens become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebeam.functions.nulls import null_if_token, strip_white_space
from carebeam.schemas import CSV_HEADER, RECORD_FIELDS

FIELD_COUNT = len(RECORD_FIELDS)
DATE_FIELD = 3  # zero-based position of the appointment date-time field

# A comma followed by an even number of double quotes up to the end of text.
# Possessive repeats never backtrack, so any number of quotes is safe.
_COMMA_BEFORE_EVEN_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def drop_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_outside_quotes(line: Column) -> Column:
    """Raw fields (quotes kept) of one CSV line.

    Splitting the reversed line on commas followed by an even number of
    quotes finds exactly the commas preceded by an even number of quotes in
    the original, which is a left-to-right quote toggle.
    """
    pieces = F.split(F.reverse(line), _COMMA_BEFORE_EVEN_QUOTES, -1)
    return F.reverse(F.transform(pieces, lambda x: F.reverse(x)))


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes without them, with ``""`` read as ``"``."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_lines(lines: DataFrame) -> DataFrame:
    """Content lines with their raw fields and field count (headers and blanks skipped)."""
    text = lines.withColumn("line", drop_carriage_return(F.col("line")))
    content = text.where((F.col("line") != F.lit(CSV_HEADER)) & (strip_white_space(F.col("line")) != ""))
    fields = content.withColumn("fields", split_outside_quotes(F.col("line")))
    return fields.withColumn("field_count", F.size("fields").cast("int"))


def is_date_comma(fields: Column, count: Column) -> Column:
    """Eleven fields whose fifth field, trimmed, starts with four digits."""
    return (count == FIELD_COUNT + 1) & strip_white_space(unquote(F.get(fields, DATE_FIELD + 1))).rlike(r"^\d{4}")


def repaired_fields(fields: Column) -> Column:
    """The ten raw fields with fields four and five, unquoted, joined by one space."""
    head = F.slice(fields, 1, DATE_FIELD)
    halves = [unquote(F.get(fields, DATE_FIELD)), unquote(F.get(fields, DATE_FIELD + 1))]
    joined = F.array(F.concat(halves[0], F.lit(" "), halves[1]))
    tail = F.slice(fields, DATE_FIELD + 3, FIELD_COUNT + 1)
    return F.concat(head, joined, tail)


def classify(split: DataFrame) -> DataFrame:
    """Add ``status`` ('accepted', 'repaired' or 'malformed') and the ten raw ``record`` fields."""
    count = F.col("field_count")
    status = (
        F.when(count <= FIELD_COUNT, F.lit("accepted"))
        .when(is_date_comma(F.col("fields"), count), F.lit("repaired"))
        .otherwise(F.lit("malformed"))
    )
    record = F.when(status == "repaired", repaired_fields(F.col("fields"))).otherwise(F.col("fields"))
    return split.withColumn("status", status).withColumn("record", F.when(status != "malformed", record))


def records(classified: DataFrame) -> DataFrame:
    """Accepted lines as ten typed-as-text record fields, tokens made null, short lines padded."""
    ok = classified.where(F.col("status") != "malformed")
    cols = [F.col("source_file"), F.col("line_no")]
    for i, name in enumerate(RECORD_FIELDS):
        raw = F.get(F.col("record"), i)
        cols.append(null_if_token(unquote(raw)).alias(name))
    return ok.select(*cols)


def malformed(classified: DataFrame) -> DataFrame:
    """Lines with too many fields that the date repair does not explain."""
    bad = classified.where(F.col("status") == "malformed")
    return bad.select("source_file", "line_no", "line", "field_count")


def repairs(classified: DataFrame) -> DataFrame:
    """Lines repaired by joining the split date, rebuilt with their original quoting."""
    fixed = classified.where(F.col("status") == "repaired")
    fields = F.col("fields")
    date = F.concat_ws(" ", F.get(fields, DATE_FIELD), F.get(fields, DATE_FIELD + 1))
    rebuilt = F.concat(F.slice(fields, 1, DATE_FIELD), F.array(date), F.slice(fields, DATE_FIELD + 3, FIELD_COUNT))
    return fixed.select(
        "source_file",
        "line_no",
        F.concat_ws(",", rebuilt).alias("repaired_line"),
        "field_count",
    )
