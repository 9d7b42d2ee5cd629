"""Delivery bookkeeping: per-file manifest, redeliveries, late records and stage counts.

Per-file reports aggregate in two steps — first per (file, line), then per
file — and both steps combine partially inside each task, so a very large
file is counted in parallel rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.calendar import epoch_micros
from carebeam.functions.codes import standardize_follow_up, standardize_gender
from carebeam.functions.dates import with_parsed_dates
from carebeam.functions.nulls import null_if_token
from carebeam.plans.bronze import normalize_null_tokens
from carebeam.plans.gold import attach_keys, dim_doctors
from carebeam.operators.store import materialize
from carebeam.plans import sql_text
from carebeam.plans.silver import silver_from_feed, unparsed_dates
from carebeam.schemas import FEED_SCHEMA, RECORD_FIELDS
from carebeam.sources.tables import read_feed

LATE_AFTER_HOURS = 720
MICROS = 1_000_000


def line_copies(feed: DataFrame) -> DataFrame:
    """(batch_file, line_no, received_at, n): how often each delivered line appears."""
    return feed.groupBy("batch_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("received_at").alias("received_at")
    )


def file_manifest(feed: DataFrame) -> DataFrame:
    per_line = line_copies(feed)
    per_file = per_line.groupBy("batch_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("n").cast("long").alias("delivered_rows"),
        F.max("n").alias("max_n"),
        F.min("n").alias("min_n"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    copies = F.when(F.col("max_n") == F.col("min_n"), F.col("delivered_rows") / F.col("distinct_lines")).otherwise(
        F.col("max_n")
    )
    return per_file.select(
        "batch_file",
        "received_at",
        "distinct_lines",
        "delivered_rows",
        copies.cast("long").alias("copies"),
        "first_line",
        "last_line",
    )


def feed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger row per delivered file: arrival, lines, rows and copies."""
    return file_manifest(read_feed(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files in which some line appears more than once, and the extra rows caused."""
    per_line = line_copies(read_feed(spark, folder))
    per_file = per_line.groupBy("batch_file").agg(
        F.max("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("n").cast("long").alias("rows"),
    )
    return per_file.where(F.col("copies") > 1).select(
        "batch_file", "copies", "distinct_lines", (F.col("rows") - F.col("distinct_lines")).alias("extra_rows")
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: dated records, those older than 30 days on arrival, future ones, and the largest lag."""
    feed = read_feed(spark, folder).dropDuplicates(["batch_file", "line_no"])
    feed = feed.withColumn("appointment_text", null_if_token(F.col("appointment_datetime")))
    parsed = with_parsed_dates(feed, {"appointment_at": "appointment_text"}).where(F.col("appointment_at").isNotNull())
    lag_micros = epoch_micros(F.col("received_at")) - epoch_micros(F.col("appointment_at"))
    lagged = parsed.withColumn("lag_us", lag_micros)
    per_file = lagged.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count_if(F.col("lag_us") > LATE_AFTER_HOURS * 3600 * MICROS).alias("late_rows"),
        F.count_if(F.col("lag_us") < 0).alias("future_rows"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return per_file.select(
        "batch_file",
        "dated_rows",
        "late_rows",
        "future_rows",
        F.floor(F.col("max_lag_us") / F.lit(86400 * MICROS)).cast("long").alias("max_lag_days"),
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of a run, from one pass per stage over the same plan."""
    feed = read_feed(spark, folder)
    silver = silver_from_feed(spark, folder)
    feed_rows = feed.agg(F.count(F.lit(1)).alias("v"))
    silver_counts = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("patient_name").isNull()).alias("rejected_rows"),
    )
    fact_rows = attach_keys(silver, materialize(dim_doctors(silver), "doctors")).agg(F.count(F.lit(1)).alias("fact_rows"))
    unparsed = unparsed_dates(spark, folder).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("v"))
    row = feed_rows.crossJoin(silver_counts).crossJoin(fact_rows).crossJoin(unparsed.withColumnRenamed("v", "unparsed"))
    metrics = [
        ("feed_rows", F.col("v")),
        ("feed_columns", F.lit(len(FEED_SCHEMA.fields)).cast("long")),
        ("bronze_rows", F.col("v")),
        ("silver_rows", F.col("silver_rows")),
        ("duplicates_removed", F.col("v") - F.col("silver_rows")),
        ("rejected_rows", F.col("rejected_rows")),
        ("unparsed_dates", F.col("unparsed")),
        ("fact_rows", F.col("fact_rows")),
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value")) for name, value in metrics])
    )
    return row.select(stacked.alias("m")).select("m.*")


def quality_scores(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Completeness, validity, uniqueness and their mean in percent for each delivered file.

    ``silver`` is the cleaned feed. Rows are reduced to a few numbers before
    anything is shuffled, and a record delivered again counts once.
    """
    read = with_parsed_dates(normalize_null_tokens(feed), {"__born": "patient_dob", "__visit": "appointment_datetime"})
    cleaned = {
        "patient_dob": F.col("__born"),
        "appointment_datetime": F.col("__visit"),
        "patient_gender": standardize_gender(F.col("patient_gender")),
        "follow_up": standardize_follow_up(F.col("follow_up")),
    }
    present = lambda columns: sum((c.isNotNull().cast("int") for c in columns), F.lit(0))
    numbers = read.select(
        "batch_file",
        "line_no",
        present(F.col(c) for c in RECORD_FIELDS).alias("filled"),
        present(F.col(c) for c in cleaned).alias("typed"),
        present(cleaned.values()).alias("valid"),
    )
    one = numbers.groupBy("batch_file", "line_no").agg(*[F.max(c).alias(c) for c in ("filled", "typed", "valid")])
    files = one.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in ("filled", "typed", "valid")]
    )
    kept = silver.groupBy("batch_file").agg(F.count(F.lit(1)).alias("kept"))
    shares = files.join(kept, "batch_file", "left").select(
        "batch_file",
        "records",
        (F.col("filled") / (F.col("records") * len(RECORD_FIELDS))).alias("completeness"),
        F.when(F.col("typed") > 0, F.col("valid") / F.col("typed")).alias("validity"),
        (F.coalesce("kept", F.lit(0)) / F.col("records")).alias("uniqueness"),
    )
    total = F.col("completeness") + F.coalesce("validity", F.lit(0.0)) + F.col("uniqueness")
    return shares.withColumn("quality_score", 100 * total / F.when(F.col("validity").isNull(), 2).otherwise(3))


def feed_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How complete, readable and new the records of each delivered file are."""
    return quality_scores(read_feed(spark, folder), silver_from_feed(spark, folder))


# DuckDB statements stating what the reports above return, for checking them.

FEED_FILE_MANIFEST_SQL = """
SELECT batch_file, max(received_at) AS received_at, count(*) AS distinct_lines, sum(n) AS delivered_rows,
  CAST(CASE WHEN max(n) = min(n) THEN sum(n) // count(*) ELSE max(n) END AS BIGINT) AS copies,
  min(line_no) AS first_line, max(line_no) AS last_line
FROM (SELECT batch_file, line_no, max(received_at) AS received_at, count(*) AS n FROM appointment_feed GROUP BY 1, 2)
GROUP BY batch_file
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT batch_file, max(n) AS copies, count(*) AS distinct_lines, sum(n) - count(*) AS extra_rows
FROM (SELECT batch_file, line_no, count(*) AS n FROM appointment_feed GROUP BY 1, 2)
GROUP BY batch_file HAVING max(n) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql_text.BRONZE_CTE},
one AS (SELECT DISTINCT ON (batch_file, line_no) * FROM bronze),
parsed AS (
  SELECT batch_file, received_at,
    {sql_text.parsed_date(sql_text.date_groups(sql_text.normalized_date("appointment_datetime")))} AS appt_at
  FROM one
)
SELECT batch_file, count(*) AS dated_rows,
  count_if(epoch_us(received_at) - epoch_us(appt_at) > CAST(720 AS BIGINT) * 3600 * 1000000) AS late_rows,
  count_if(epoch_us(received_at) - epoch_us(appt_at) < 0) AS future_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us(appt_at)) / (86400 * 1000000.0)) AS BIGINT) AS max_lag_days
FROM parsed WHERE appt_at IS NOT NULL GROUP BY batch_file
"""

STAGE_COUNTS_SQL = sql_text.with_silver(
    f"""SELECT metric, value FROM (VALUES
  ('feed_rows', (SELECT count(*) FROM appointment_feed)),
  ('feed_columns', 13),
  ('bronze_rows', (SELECT count(*) FROM appointment_feed)),
  ('silver_rows', (SELECT count(*) FROM silver)),
  ('duplicates_removed', (SELECT count(*) FROM appointment_feed) - (SELECT count(*) FROM silver)),
  ('rejected_rows', (SELECT count(*) FROM silver WHERE patient_name IS NULL)),
  ('unparsed_dates', (SELECT count(*) FROM bronze, (VALUES (1), (2)) AS c(i)
      WHERE (CASE i WHEN 1 THEN patient_dob ELSE appointment_datetime END) IS NOT NULL
        AND lower(trim(CASE i WHEN 1 THEN patient_dob ELSE appointment_datetime END, {sql_text.WS})) <> 'unknown'
        AND (CASE i WHEN 1 THEN {sql_text.parsed_date(sql_text.date_groups(sql_text.normalized_date('patient_dob')))}
             ELSE {sql_text.parsed_date(sql_text.date_groups(sql_text.normalized_date('appointment_datetime')))} END) IS NULL)),
  ('fact_rows', (SELECT count(*) FROM facts))
) AS t(metric, value)"""
)
