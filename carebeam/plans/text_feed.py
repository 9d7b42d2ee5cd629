"""Jobs over delivered CSV text: records, repaired lines and quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.store import write_layer
from carebeam.plans.bronze import to_bronze
from carebeam.plans.medallion import run_layers
from carebeam.plans.silver import to_silver
from carebeam.plans.warehouse import database_name
from carebeam.schemas import RECORD_FIELDS, WAREHOUSE_TABLES
from carebeam.session import lake_dir
from carebeam.sources.headers import header_names
from carebeam.sources.tables import read_feed_lines
from carebeam.sources.text_lines import classify, malformed, records, repairs, split_lines


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return classify(split_lines(read_feed_lines(spark, folder)))


def text_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-field records from every readable content line."""
    return records(classified_lines(spark, folder))


def csv_line_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose appointment date held an unquoted comma, with the repaired line."""
    return repairs(classified_lines(spark, folder))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with more fields than a record and no known repair."""
    return malformed(classified_lines(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered column names of every text file and the names reports use for them."""
    return header_names(read_feed_lines(spark, folder))


def as_feed(parsed: DataFrame) -> DataFrame:
    """Parsed records in the form of the feed.

    Text lines carry no arrival time, so their order is that of file and line.
    """
    return parsed.select(
        F.col("source_file").alias("batch_file"),
        "line_no",
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        *RECORD_FIELDS,
    )


def run_text_feed(lines: DataFrame, root: str, database: str) -> DataFrame:
    """Take text lines through all layers to published tables; returns the published appointments.

    Lines that cannot be read are stored first, with their file and number. If
    no line can, only bronze is written besides, and the result is empty.
    """
    classified = classify(split_lines(lines))
    write_layer(malformed(classified), f"{root}/rejected/unreadable_lines")
    layers = run_layers(as_feed(records(classified)), root, database=database)
    if "warehouse_appointments" in layers:
        return layers["warehouse_appointments"]
    types = {"TIMESTAMP": "TIMESTAMP_NTZ"}
    columns = [(name, "STRING" if t.startswith("VARCHAR") else types.get(t, t)) for name, t, _ in WAREHOUSE_TABLES["appointments"]]
    return lines.sparkSession.createDataFrame([], ", ".join(f"{name} {t}" for name, t in columns))


def text_feed_medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the delivered text files; their layers and tables stand beside those of the feed."""
    return run_text_feed(read_feed_lines(spark, folder), f"{lake_dir(spark)}/text_feed", f"{database_name(spark)}_text_feed")


def text_feed_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer from delivered text lines: records cleaned and deduplicated like the feed.

    Text lines carry no arrival time, so the first row of a visit is the one
    earliest by file and line.
    """
    return to_silver(to_bronze(as_feed(records(classified_lines(spark, folder)))))
