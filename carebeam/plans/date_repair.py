"""Appointment dates whose day and month may be swapped, settled by the time of delivery.

``03/04/2021`` is read day first, but some sites type the month first. A visit
is recorded after it took place and mostly soon after, so of two valid readings
the later one that does not lie after the delivery is taken. If both lie after
it, the earlier one is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.dates import apply_corrections, normalize_date_text, with_parsed_dates
from carebeam.operators.store import write_layer
from carebeam.plans import sql_text
from carebeam.plans.bronze import normalize_null_tokens, to_bronze
from carebeam.plans.silver import clean_records, drop_repeated_visits
from carebeam.schemas import FEED_KEYS, SILVER_SCHEMA
from carebeam.session import lake_dir
from carebeam.sources.tables import read_feed

_NUMBERS_THEN_YEAR = r"^\d{1,2}[-/. ]\d{1,2}[-/. ]\d{4}( |$)"


def numbers_then_year(text: Column, corrections: Mapping[str, str] | None = None) -> Column:
    """True for a date typed as two numbers and the year, whose order is open."""
    return normalize_date_text(apply_corrections(text, corrections)).rlike(_NUMBERS_THEN_YEAR)


def month_first_reading(day_first: Column) -> Column:
    """The same time with day and month swapped; null where that is no other valid date."""
    day, month = F.dayofmonth(day_first), F.month(day_first)
    swapped = F.try_make_timestamp_ntz(
        F.year(day_first), day, month, F.hour(day_first), F.minute(day_first), F.second(day_first)
    )
    return F.when((day <= 12) & (day != month), swapped)


def likelier_reading(one: Column, other: Column, received: Column) -> Column:
    """The later reading that is not after ``received``, or else the earlier one."""
    later = F.greatest(one, other)
    return F.when(later <= received, later).otherwise(F.least(one, other))


def ambiguous_dates(feed: DataFrame) -> DataFrame:
    """Both readings and the likelier one for each record whose appointment date has two."""
    records = normalize_null_tokens(feed).select(*FEED_KEYS, "received_at", F.col("appointment_datetime").alias("raw_value"))
    typed = records.where(numbers_then_year(F.col("raw_value"))).dropDuplicates(list(FEED_KEYS))
    read = with_parsed_dates(typed, {"day_first": "raw_value"})
    both = read.withColumn("month_first", month_first_reading(F.col("day_first"))).where("month_first IS NOT NULL")
    repaired = both.withColumn("repaired", likelier_reading(F.col("day_first"), F.col("month_first"), F.col("received_at")))
    return repaired.select(
        *FEED_KEYS, "raw_value", "day_first", "month_first", "repaired", (F.col("repaired") == F.col("month_first")).alias("swapped")
    )


def repaired_silver(feed: DataFrame) -> DataFrame:
    """The silver layer with repaired appointment dates in place before repeated visits are removed."""
    open_order = "__open_order"
    typed = to_bronze(feed).withColumn(open_order, F.coalesce(numbers_then_year(F.col("appointment_datetime")), F.lit(False)))
    cleaned = clean_records(typed, passed=[open_order])
    read = F.col("appointment_datetime")
    other = F.when(F.col(open_order), month_first_reading(read))
    settled = F.when(other.isNotNull(), likelier_reading(read, other, F.col("received_at"))).otherwise(read)
    return drop_repeated_visits(cleaned.withColumn("appointment_datetime", settled).drop(open_order))


def appointment_date_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Records with an ambiguous appointment date and the reading chosen for each.

    The silver layer with the chosen dates is stored as ``silver/repaired_appointments``.
    """
    feed = read_feed(spark, folder)
    write_layer(repaired_silver(feed), f"{lake_dir(spark)}/silver/repaired_appointments", SILVER_SCHEMA)
    return ambiguous_dates(feed)


# DuckDB statement stating what the job above returns, for checking it.

_GROUPS = sql_text.date_groups(sql_text.normalized_date("appointment_datetime"))

APPOINTMENT_DATE_REPAIR_SQL = f"""
WITH {sql_text.BRONZE_CTE},
typed AS (
  SELECT DISTINCT batch_file, line_no, received_at, appointment_datetime AS raw_value, {_GROUPS} AS g FROM bronze
),
numeric AS (
  SELECT *, {sql_text.parsed_date('g')} AS day_first, CAST(g.t1 AS INTEGER) AS a, CAST(g.t2 AS INTEGER) AS b
  FROM typed
  WHERE regexp_full_match(g.t1, '\\d{{1,2}}') AND regexp_full_match(g.t2, '\\d{{1,2}}') AND regexp_full_match(g.t3, '\\d{{4}}')
),
readings AS (
  SELECT *, make_timestamp(year(day_first), a, b, hour(day_first), minute(day_first), second(day_first)) AS month_first
  FROM numeric WHERE day_first IS NOT NULL AND a BETWEEN 1 AND 12 AND b BETWEEN 1 AND 12 AND a <> b
),
chosen AS (
  SELECT *, CASE WHEN day_first <= received_at AND month_first <= received_at THEN greatest(day_first, month_first)
                 WHEN day_first <= received_at THEN day_first
                 WHEN month_first <= received_at THEN month_first
                 ELSE least(day_first, month_first) END AS repaired
  FROM readings
)
SELECT batch_file, line_no, raw_value, day_first, month_first, repaired, repaired = month_first AS swapped FROM chosen
"""
