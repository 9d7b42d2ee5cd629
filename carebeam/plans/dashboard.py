"""Datasets behind the appointments dashboard.

``analytics_view`` prepares facts for analysis; every panel is then a function
of that view and the filter parameters — a doctor name (``'All'`` for every
doctor) and a date range whose both end days are included whole. Binning and
shares run on the cluster; only the small aggregated results leave it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.calendar import add_minutes, age_by_calendar_year, as_date, iso_week, visit_duration_minutes, weekday_name
from carebeam.plans.gold import Gold, dim_patients, gold_from_feed
from carebeam.plans.reports import date_bounds_of
from carebeam.plans.silver import silver_from_feed
from carebeam.plans.sql_text import with_silver

ALL_DOCTORS = "All"
HOURS = list(range(24))


def with_visit_interval(facts: DataFrame, seed: int = 42) -> DataFrame:
    """start_time, duration_minutes and end_time of each fact.

    The invented duration depends on patient and start only, so it stays the
    same when other appointments arrive.
    """
    start = F.col("appointment_datetime")
    minutes = F.when(start.isNotNull(), visit_duration_minutes(F.concat_ws("|", "patient_id", start.cast("string")), seed))
    return facts.withColumns(
        {
            "start_time": start,
            "duration_minutes": minutes,
            "end_time": add_minutes(start, minutes),
        }
    )


def analytics_view(gold: Gold, seed: int = 42) -> DataFrame:
    """Facts with appointment date, visit interval and their doctor's name and specialty.

    The left join keeps facts whose doctor is missing; the doctor side is the
    small dimension, broadcast by adaptive execution after measuring it.
    """
    facts = with_visit_interval(gold.facts, seed).withColumn("appointment_date", F.to_date("appointment_datetime"))
    view = facts.join(gold.doctors, "doctor_id", "left")
    return view.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_datetime",
        "location",
        "reason",
        "notes",
        "follow_up",
        "appointment_date",
        "start_time",
        "end_time",
        "doctor_name",
        "specialty",
    )


def filter_visits(
    view: DataFrame,
    doctor: str = ALL_DOCTORS,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Facts of one doctor (or all) on the days from start_date to end_date inclusive.

    Missing bounds default to the first and last appointment dates. Facts
    without a time never pass. The bounds are compared on the calendar date,
    so the whole end day is included.
    """
    out = view.where(F.col("appointment_datetime").isNotNull())
    if doctor != ALL_DOCTORS:
        out = out.where(F.col("doctor_name") == F.lit(doctor))
    day = F.to_date("appointment_datetime")
    if start_date is not None:
        out = out.where(day >= as_date(start_date))
    if end_date is not None:
        out = out.where(day <= as_date(end_date))
    # With no bounds given, the default range is the full span of dated facts,
    # which every dated fact falls in, so no further filter is needed.
    return out


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return analytics_view(gold_from_feed(spark, folder))


def weekday_hour(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy(
        weekday_name(F.col("appointment_datetime")).alias("day_of_week"),
        F.hour("appointment_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("appointment_count"))


def hour_matrix(counts: DataFrame) -> DataFrame:
    """Days by hours h00..h23, zero-filled; the hours are listed so the schema is fixed."""
    wide = counts.groupBy("day_of_week").pivot("hour", HOURS).agg(F.sum("appointment_count"))
    cols: list[Column] = [F.col("day_of_week")]
    for h in HOURS:
        cols.append(F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}"))
    return wide.select(*cols)


# Jobs over a folder of landed tables.


def analytics_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics view, also registered as the temporary view ``appointments_view``."""
    view = _view(spark, folder)
    view.createOrReplaceTempView("appointments_view")
    return view


def filtered_visits(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    f = filter_visits(_view(spark, folder), doctor, start_date, end_date)
    return f.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "doctor_name",
        "specialty",
        "appointment_datetime",
        "location",
        "reason",
        "follow_up",
    )


def appointment_timeline(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    f = filter_visits(_view(spark, folder), doctor, start_date, end_date)
    return f.select("appointment_id", "doctor_name", "start_time", "end_time")


def visit_end_time(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    facts = gold_from_feed(spark, folder).facts
    return with_visit_interval(facts, seed).select("appointment_id", "start_time", "duration_minutes", "end_time")


def patient_ages(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return patients.withColumn("age", age_by_calendar_year(F.col("date_of_birth"), as_of))


def patient_age(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    patients = dim_patients(silver_from_feed(spark, folder))
    return patient_ages(patients, as_of)


def age_bins(ages: DataFrame, nbins: int = 20) -> DataFrame:
    """Equal-width integer bins over non-null ages; one row per non-empty bin.

    The smallest and largest age come from a one-row aggregate joined to the
    rows, so the bin of each row is computed where the row is.
    """
    known = ages.where(F.col("age").isNotNull())
    bounds = known.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).withColumn(
        "width", F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(nbins)).cast("int")
    )
    binned = known.crossJoin(bounds).withColumn("bin", F.floor((F.col("age") - F.col("lo")) / F.col("width")).cast("int"))
    counts = binned.groupBy("bin", "lo", "width").agg(F.count(F.lit(1)).alias("patient_count"))
    age_from = (F.col("lo") + F.col("bin") * F.col("width")).cast("int")
    return counts.select(
        "bin",
        age_from.alias("age_from"),
        (age_from + F.col("width") - 1).cast("int").alias("age_to"),
        "patient_count",
    )


def age_histogram(spark: SparkSession, folder: str, nbins: int = 20, as_of: dt.date | str | None = None) -> DataFrame:
    return age_bins(patient_age(spark, folder, as_of), nbins)


def weekday_hour_counts(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    return weekday_hour(filter_visits(_view(spark, folder), doctor, start_date, end_date))


def weekday_hour_matrix(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    return hour_matrix(weekday_hour_counts(spark, folder, doctor, start_date, end_date))


def doctor_workload(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    f = filter_visits(_view(spark, folder), doctor, start_date, end_date)
    return (
        f.where(F.col("doctor_name").isNotNull())
        .groupBy("doctor_name")
        .agg(F.count(F.lit(1)).alias("total_appointments"))
    )


def weekly_appointments(spark: SparkSession, folder: str, doctor: str = ALL_DOCTORS, start_date=None, end_date=None) -> DataFrame:
    f = filter_visits(_view(spark, folder), doctor, start_date, end_date)
    return f.groupBy(iso_week(F.col("appointment_datetime")).alias("week")).agg(
        F.count(F.lit(1)).alias("appointment_count")
    )


def default_range(spark: SparkSession, folder: str) -> DataFrame:
    return date_bounds_of(silver_from_feed(spark, folder))


# DuckDB statements stating what the panels above return with default filters, for checking them.

FILTERED_VISITS_SQL = with_silver(
    """SELECT appointment_id, patient_id, doctor_id, doctor_name, specialty, appointment_datetime, location, reason, follow_up
FROM view"""
)

WEEKDAY_HOUR_COUNTS_SQL = with_silver(
    """SELECT dayname(appointment_datetime) AS day_of_week, CAST(hour(appointment_datetime) AS INTEGER) AS hour,
  count(*) AS appointment_count
FROM view GROUP BY 1, 2"""
)

WEEKDAY_HOUR_MATRIX_SQL = with_silver(
    "SELECT dayname(appointment_datetime) AS day_of_week, "
    + ", ".join(f"count(*) FILTER (WHERE hour(appointment_datetime) = {h}) AS h{h:02d}" for h in HOURS)
    + " FROM view GROUP BY 1"
)

DOCTOR_WORKLOAD_SQL = with_silver(
    "SELECT doctor_name, count(*) AS total_appointments FROM view WHERE doctor_name IS NOT NULL GROUP BY doctor_name"
)

WEEKLY_APPOINTMENTS_SQL = with_silver(
    "SELECT CAST(weekofyear(appointment_datetime) AS INTEGER) AS week, count(*) AS appointment_count FROM view GROUP BY 1"
)

PATIENT_AGE_SQL = with_silver(
    """SELECT md5(coalesce(patient_name, 'nan') || '_' || coalesce(strftime(date_of_birth, '%Y-%m-%d %H:%M:%S'), 'NaT')) AS patient_id,
  patient_name, date_of_birth, gender, CAST(year(current_date) - year(date_of_birth) AS INTEGER) AS age
FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver)"""
)

AGE_HISTOGRAM_SQL = with_silver(
    """SELECT CAST(bin AS INTEGER) AS bin, CAST(lo + bin * width AS INTEGER) AS age_from,
  CAST(lo + bin * width + width - 1 AS INTEGER) AS age_to, count(*) AS patient_count
FROM (SELECT a.age, b.lo, b.width, floor((a.age - b.lo) / b.width) AS bin
      FROM (SELECT year(current_date) - year(date_of_birth) AS age
            FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver) WHERE date_of_birth IS NOT NULL) a,
           (SELECT min(year(current_date) - year(date_of_birth)) AS lo,
                   CAST(ceil((max(year(current_date) - year(date_of_birth)) - min(year(current_date) - year(date_of_birth)) + 1) / 20) AS INTEGER) AS width
            FROM silver WHERE date_of_birth IS NOT NULL) b)
GROUP BY bin, lo, width"""
)
