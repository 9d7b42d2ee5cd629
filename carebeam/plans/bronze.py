"""Bronze layer: the delivered feed as it landed, with missing-value tokens made null.

No text is trimmed or re-cased here, so bronze can always be re-cleaned. Two
audit columns record lineage: ``source_file`` (the delivered file) and
``ingestion_date`` (one timestamp for the whole run).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.nulls import null_if_token
from carebeam.operators.profile import null_profile
from carebeam.operators.spread import moved_together
from carebeam.operators.store import write_layer
from carebeam.plans import sql_text
from carebeam.schemas import BRONZE_SCHEMA, FEED_SCHEMA, RECORD_FIELDS
from carebeam.session import lake_dir, run_timestamp
from carebeam.sources.tables import read_feed

log = logging.getLogger(__name__)


def normalize_null_tokens(feed: DataFrame) -> DataFrame:
    """Each record field null when null or a missing-value token, else unchanged."""
    return feed.withColumns({name: null_if_token(F.col(name)) for name in RECORD_FIELDS})


def single_records(feed: DataFrame) -> DataFrame:
    """One of the copies of each delivered record.

    Rows are moved before they are compared: few have copies, and a task would
    have to sort all it reads to find those among them.
    """
    place = ["batch_file", "line_no"]
    return moved_together(feed, *place).dropDuplicates(place)


def to_bronze(feed: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows for every feed row, copies included."""
    ts = ingested_at or run_timestamp()
    out = normalize_null_tokens(feed).withColumns(
        {
            "source_file": F.col("batch_file"),
            "ingestion_date": F.lit(ts).cast("timestamp_ntz"),
        }
    )
    return out.select(*[f.name for f in BRONZE_SCHEMA.fields])


def bronze_path(root: str) -> str:
    return f"{root}/bronze/appointments"


def store_bronze(feed: DataFrame, root: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Overwrite the bronze layer and log missing values per column; returns bronze read back.

    The missing-value counts are observed while bronze is written, so they
    cost no second pass over the feed.
    """
    observation = Observation("bronze_missing_values")
    counts = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(F.col(name).isNull()).alias(name) for name in RECORD_FIELDS
    ]
    observed = to_bronze(feed, ingested_at).observe(observation, *counts)
    stored = write_layer(observed, bronze_path(root), BRONZE_SCHEMA)
    metrics = observation.get
    for name in RECORD_FIELDS:
        if metrics.get(name):
            log.warning("column %s has %d missing values of %d", name, metrics[name], metrics["total_rows"])
    return stored


def null_token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered record (copies are identical) with tokens made null."""
    cols = ["batch_file", "line_no", *RECORD_FIELDS]
    return normalize_null_tokens(single_records(read_feed(spark, folder)).select(*cols))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bronze layer from the landed feed and return it."""
    return store_bronze(read_feed(spark, folder), lake_dir(spark))


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per feed column, tokens counted as missing in record fields."""
    feed = read_feed(spark, folder)
    return null_profile(feed, RECORD_FIELDS, [f.name for f in FEED_SCHEMA.fields])


# DuckDB statements stating what the jobs above return, for checking them.

NULL_TOKEN_NORMALIZE_SQL = f"""
WITH {sql_text.BRONZE_CTE}
SELECT DISTINCT batch_file, line_no, {", ".join(RECORD_FIELDS)} FROM bronze
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{f.name}' AS column_name,
  count_if({f.name} IS NULL{' OR ' + sql_text.null_if_token(f.name) + ' IS NULL' if f.name in RECORD_FIELDS else ''}) AS missing_count,
  count(*) AS total_rows FROM appointment_feed) WHERE missing_count > 0"""
    for f in FEED_SCHEMA.fields
)
