"""Exporting a stored layer as CSV files for downstream tools.

Timestamps and booleans are rendered as text first, so the files do not
depend on writer defaults: dates as 'yyyy-MM-dd HH:mm:ss', arrival and
ingestion times with microseconds, flags as 'True'/'False'. Nulls are empty
fields; fields with commas, quotes or line breaks are quoted with inner
quotes doubled; outer spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeam.operators.store import new_version

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICRO_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MICRO_COLUMNS = ("received_at", "ingestion_date")

# Fields may hold line breaks, so each file is read by one task.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            # The plain text form does not pass through the session's time zone.
            text = c.cast("string")
            micros = F.rpad(F.concat(text, F.when(F.length(text) == 19, ".").otherwise("")), 26, "0")
            c = micros if f.name in MICRO_COLUMNS else F.substring(text, 1, 19)
        elif isinstance(f.dataType, T.TimestampType):
            fmt = MICRO_FORMAT if f.name in MICRO_COLUMNS else SECOND_FORMAT
            c = F.date_format(c, fmt)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write a new version of the CSV export under ``path``; returns the version folder.

    Each part file starts with one header line and has at most ``rows_per_file``
    rows, however many a task writes. The latest finished version
    replaces earlier ones for readers (see ``operators.store``).
    """
    version = new_version(path)
    as_text(df).write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(version)
    return version


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files written by ``write_csv`` back with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
