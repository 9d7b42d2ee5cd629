"""Visit analytics over the published facts: trends, returns, gaps, bookings and rankings.

All of them aggregate facts by a group key with partial aggregation before
the shuffle. Those that follow one patient's visits in time number visits by
(patient, time) over range partitions and find neighbours by equi-joins on
that number, so a patient with very many visits is not confined to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.calendar import age_in_full_years, epoch_micros, month_label
from carebeam.functions.keys import patient_key
from carebeam.functions.rates import rounded_percentage
from carebeam.operators.dedup import keep_first
from carebeam.operators.sequence import next_distinct, with_previous
from carebeam.operators.shares import top_per_group
from carebeam.plans.dashboard import with_visit_interval
from carebeam.plans.reports import facts_for_reports
from carebeam.plans.silver import silver_from_feed
from carebeam.plans.sql_text import rate, with_silver
from carebeam.sources.tables import read_feed

SECONDS_PER_DAY = 86400.0
RETURN_WINDOW_SECONDS = 30 * 86400

# Upper bounds (inclusive) of the age bands; older ages fall in the last band.
AGE_BANDS = (("0-17", 17), ("18-34", 34), ("35-49", 49), ("50-64", 64))
OLDEST_BAND = "65+"
UNKNOWN_BAND = "unknown"


def dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("appointment_datetime").isNotNull()).withColumn(
        "month", month_label(F.col("appointment_datetime"))
    )


def schedule_gaps(visits: DataFrame) -> DataFrame:
    """Idle time of each doctor and day from ``doctor_name``, ``start_time`` and ``end_time``.

    A gap opens where a visit starts after all earlier ones of the day have
    ended; the latest end so far covers overlapping and nested visits. A visit
    belongs to the day on which it starts. Visits without a doctor or time are
    left out.
    """
    known = visits.where("doctor_name IS NOT NULL AND start_time IS NOT NULL").select(
        "doctor_name", F.to_date("start_time").alias("visit_date"), "start_time", "end_time"
    )
    earlier = (
        Window.partitionBy("doctor_name", "visit_date").orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    )
    idle = epoch_micros(F.col("start_time")) - epoch_micros(F.max("end_time").over(earlier))
    minutes = lambda micros: F.coalesce(micros / 60_000_000, F.lit(0.0))
    return (
        known.withColumn("idle", idle)
        .withColumn("idle", F.when(F.col("idle") > 0, F.col("idle")))
        .groupBy("doctor_name", "visit_date")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.count("idle").alias("gaps"),
            minutes(F.sum("idle")).alias("idle_minutes"),
            minutes(F.max("idle")).alias("longest_gap_minutes"),
        )
    )


def doctor_schedule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time between the visits of each doctor and day."""
    silver = silver_from_feed(spark, folder)
    keyed = silver.withColumn("patient_id", patient_key(F.col("patient_name"), F.col("date_of_birth")))
    return schedule_gaps(with_visit_interval(keyed))


def overdue_patients(facts: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Patients whose latest visit asked for a return and lies over ``days`` days before ``as_of``.

    Any later visit counts as the return, also one after ``as_of``. Visits
    without a time and patients without a name are left out.
    """
    known = facts.where("appointment_datetime IS NOT NULL AND patient_name IS NOT NULL")
    latest = keep_first(known, ["patient_id"], [F.col("appointment_datetime").desc()])
    waiting = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz") - F.col("appointment_datetime")
    return latest.where(F.col("follow_up") & (waiting > F.make_dt_interval(F.lit(days)))).select(
        "patient_id",
        "patient_name",
        "date_of_birth",
        F.col("appointment_datetime").alias("last_visit"),
        "doctor_name",
        "specialty",
        "location",
        "reason",
        F.extract(F.lit("DAY"), waiting).cast("long").alias("days_waiting"),
    )


def overdue_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Patients to call when the latest file arrived."""
    facts = facts_for_reports(spark, folder)
    as_of = read_feed(spark, folder).agg(F.max("received_at")).first()[0]
    return overdue_patients(facts, as_of or dt.datetime.min)


def doctor_monthly_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    facts = dated(facts_for_reports(spark, folder, doctor_ids=True))
    agg = facts.groupBy("doctor_id", "month").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("follow_up")).alias("follow_ups"),
        F.count("follow_up").alias("flagged"),
    )
    return agg.select(
        "doctor_id",
        "month",
        "appointments",
        "follow_ups",
        rounded_percentage(F.col("follow_ups"), F.col("flagged")).alias("follow_up_percentage"),
    )


def specialty_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    facts = dated(facts_for_reports(spark, folder))
    agg = facts.groupBy("specialty", "month").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.count_if(F.col("follow_up")).alias("follow_ups"),
        F.count("follow_up").alias("flagged"),
    )
    return agg.select(
        "specialty",
        "month",
        "appointments",
        "distinct_patients",
        rounded_percentage(F.col("follow_ups"), F.col("flagged")).alias("follow_up_percentage"),
    )


def new_vs_returning_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: patients first seen then, and patients seen in an earlier month too."""
    facts = dated(facts_for_reports(spark, folder))
    active = facts.groupBy("patient_id", "month").agg(F.min("appointment_datetime").alias("first_in_month"))
    w = Window.partitionBy("patient_id")
    first = active.withColumn("first_month", F.min("month").over(w))
    flagged = first.withColumn("is_new", F.col("month") == F.col("first_month"))
    per_month = flagged.groupBy("month").agg(
        F.count_if(F.col("is_new")).alias("new_patients"),
        F.count_if(~F.col("is_new")).alias("returning_patients"),
    )
    return per_month.withColumn("active_patients", F.col("new_patients") + F.col("returning_patients"))


def follow_up_return_within_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialty: flagged visits, and those whose patient came back within 30 days.

    Each patient's next strictly later visit time (any doctor) comes from
    ``next_distinct`` over the distinct (patient, time) pairs, which needs no
    window per patient; flagged facts then look up their own pair.
    """
    facts = dated(facts_for_reports(spark, folder))
    timed = facts.withColumn("t", epoch_micros(F.col("appointment_datetime")))
    following = next_distinct(timed.select("patient_id", "t"), "patient_id", "t", "next_t")
    flagged = timed.where(F.col("follow_up")).join(following, ["patient_id", "t"], "left")
    returned = F.col("next_t").isNotNull() & ((F.col("next_t") - F.col("t")) <= RETURN_WINDOW_SECONDS * 1_000_000)
    agg = flagged.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(returned).alias("returned"),
    )
    return agg.withColumn("return_rate", F.col("returned") / F.col("flagged"))


def repeat_visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient with two or more dated visits: span, mean gap and longest gap in days.

    The gap to the previous visit comes from ``with_previous``, so a patient
    with a very large number of visits is spread over many tasks.
    """
    facts = dated(facts_for_reports(spark, folder))
    secs = epoch_micros(F.col("appointment_datetime")) / 1_000_000
    timed = facts.select("patient_id", "appointment_datetime", secs.alias("s"))
    gaps = with_previous(timed, "patient_id", "s", "prev_s").withColumn("gap", F.col("s") - F.col("prev_s"))
    agg = gaps.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("appointment_datetime").alias("first_visit"),
        F.max("appointment_datetime").alias("last_visit"),
        F.min("s").alias("s_first"),
        F.max("s").alias("s_last"),
        F.max("gap").alias("max_gap"),
    )
    repeat = agg.where(F.col("visits") >= 2)
    return repeat.select(
        "patient_id",
        "visits",
        "first_visit",
        "last_visit",
        ((F.col("s_last") - F.col("s_first")) / SECONDS_PER_DAY / (F.col("visits") - 1)).alias("mean_gap_days"),
        (F.col("max_gap") / SECONDS_PER_DAY).alias("max_gap_days"),
    )


def doctor_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    facts = dated(facts_for_reports(spark, folder, doctor_ids=True))
    slots = facts.groupBy("doctor_id", "appointment_datetime").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
    return slots.where(F.col("bookings") >= 2)


def top_reasons_by_specialty(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent reasons per specialty with their share of its facts."""
    facts = facts_for_reports(spark, folder)
    per_reason = facts.groupBy("specialty", "reason").agg(F.count(F.lit(1)).alias("visits"))
    w_total = Window.partitionBy("specialty")
    with_total = per_reason.withColumn("specialty_total", F.sum("visits").over(w_total))
    ranked = top_per_group(
        with_total.where(F.col("reason").isNotNull()),
        ["specialty"],
        [F.col("visits").desc(), F.col("reason").asc()],
        k,
    )
    return ranked.select(
        "specialty",
        F.col("rank").cast("int").alias("rank"),
        "reason",
        "visits",
        (F.col("visits") / F.col("specialty_total")).alias("share"),
    )


def busiest_doctor_per_specialty(spark: SparkSession, folder: str) -> DataFrame:
    facts = facts_for_reports(spark, folder, doctor_ids=True)
    per_doctor = facts.groupBy("specialty", "doctor_id", "doctor_name").agg(F.count(F.lit(1)).alias("appointments"))
    w_total = Window.partitionBy("specialty")
    with_total = per_doctor.withColumn("specialty_total", F.sum("appointments").over(w_total))
    top = top_per_group(with_total, ["specialty"], [F.col("appointments").desc(), F.col("doctor_id").asc()], 1)
    return top.select(
        "specialty",
        "doctor_id",
        "doctor_name",
        "appointments",
        (F.col("appointments") / F.col("specialty_total")).alias("share"),
    )


def age_band(age) -> F.Column:
    band = F.when(age.isNull() | (age < 0), F.lit(UNKNOWN_BAND))
    for label, upper in AGE_BANDS:
        band = band.when(age <= upper, F.lit(label))
    return band.otherwise(F.lit(OLDEST_BAND))


def with_age_at_visit(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "age_at_visit",
        age_in_full_years(F.col("date_of_birth"), F.to_date("appointment_datetime")),
    )


def age_band_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    facts = with_age_at_visit(facts_for_reports(spark, folder))
    return facts.groupBy("specialty", age_band(F.col("age_at_visit")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("appointments")
    )


# DuckDB statements stating what the analyses above return, for checking them.

_DATED = "(SELECT *, strftime(appointment_datetime, '%Y-%m') AS month FROM report WHERE appointment_datetime IS NOT NULL)"

DOCTOR_MONTHLY_FOLLOW_UP_SQL = with_silver(
    f"""SELECT doctor_id, month, count(*) AS appointments, count(*) FILTER (WHERE follow_up) AS follow_ups,
  {rate('count(*) FILTER (WHERE follow_up)', 'count(follow_up)')} AS follow_up_percentage
FROM {_DATED} GROUP BY doctor_id, month"""
)

SPECIALTY_MONTHLY_TREND_SQL = with_silver(
    f"""SELECT specialty, month, count(*) AS appointments, count(DISTINCT patient_id) AS distinct_patients,
  {rate('count(*) FILTER (WHERE follow_up)', 'count(follow_up)')} AS follow_up_percentage
FROM {_DATED} GROUP BY specialty, month"""
)

NEW_VS_RETURNING_PATIENTS_SQL = with_silver(
    f"""SELECT month, count_if(month = first_month) AS new_patients, count_if(month > first_month) AS returning_patients,
  count(*) AS active_patients
FROM (SELECT DISTINCT patient_id, month, min(month) OVER (PARTITION BY patient_id) AS first_month FROM {_DATED})
GROUP BY month"""
)

FOLLOW_UP_RETURN_WITHIN_30D_SQL = with_silver(
    f"""SELECT specialty, count(*) AS flagged,
  count_if(EXISTS (SELECT 1 FROM {_DATED} o WHERE o.patient_id = f.patient_id
                   AND o.appointment_datetime > f.appointment_datetime
                   AND o.appointment_datetime <= f.appointment_datetime + INTERVAL 30 DAY)) AS returned,
  count_if(EXISTS (SELECT 1 FROM {_DATED} o WHERE o.patient_id = f.patient_id
                   AND o.appointment_datetime > f.appointment_datetime
                   AND o.appointment_datetime <= f.appointment_datetime + INTERVAL 30 DAY)) / count(*) AS return_rate
FROM {_DATED} f WHERE follow_up GROUP BY specialty"""
)

REPEAT_VISIT_GAPS_SQL = with_silver(
    f"""SELECT patient_id, count(*) AS visits, min(appointment_datetime) AS first_visit, max(appointment_datetime) AS last_visit,
  (epoch(max(appointment_datetime)) - epoch(min(appointment_datetime))) / 86400.0 / (count(*) - 1) AS mean_gap_days,
  max(gap) / 86400.0 AS max_gap_days
FROM (SELECT patient_id, appointment_datetime,
        epoch(appointment_datetime) - epoch(lag(appointment_datetime) OVER (PARTITION BY patient_id ORDER BY appointment_datetime)) AS gap
      FROM {_DATED})
GROUP BY patient_id HAVING count(*) >= 2"""
)

DOCTOR_DOUBLE_BOOKINGS_SQL = with_silver(
    f"""SELECT doctor_id, appointment_datetime, count(*) AS bookings, count(DISTINCT patient_id) AS distinct_patients
FROM {_DATED} GROUP BY doctor_id, appointment_datetime HAVING count(*) >= 2"""
)

TOP_REASONS_BY_SPECIALTY_SQL = with_silver(
    """SELECT specialty, CAST(rank AS INTEGER) AS rank, reason, visits, share FROM (
  SELECT specialty, reason, visits, visits / total AS share,
         row_number() OVER (PARTITION BY specialty ORDER BY visits DESC, reason ASC) AS rank
  FROM (SELECT specialty, reason, count(*) AS visits, sum(count(*)) OVER (PARTITION BY specialty) AS total
        FROM report GROUP BY specialty, reason)
  WHERE reason IS NOT NULL)
WHERE rank <= 3"""
)

BUSIEST_DOCTOR_PER_SPECIALTY_SQL = with_silver(
    """SELECT specialty, doctor_id, doctor_name, appointments, share FROM (
  SELECT specialty, doctor_id, doctor_name, n AS appointments, n / sum(n) OVER (PARTITION BY specialty) AS share,
         row_number() OVER (PARTITION BY specialty ORDER BY n DESC, doctor_id) AS rk
  FROM (SELECT specialty, doctor_id, doctor_name, count(*) AS n FROM report GROUP BY specialty, doctor_id, doctor_name))
WHERE rk = 1"""
)

AGE_BAND_BY_SPECIALTY_SQL = with_silver(
    """SELECT specialty,
  CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
       WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
  count(*) AS appointments
FROM (SELECT specialty,
        year(appointment_datetime) - year(date_of_birth)
          - CASE WHEN month(appointment_datetime) < month(date_of_birth)
                   OR (month(appointment_datetime) = month(date_of_birth) AND day(appointment_datetime) < day(date_of_birth))
                 THEN 1 ELSE 0 END AS age
      FROM report)
GROUP BY 1, 2"""
)

OVERDUE_FOLLOW_UPS_SQL = with_silver(
    """SELECT patient_id, patient_name, date_of_birth, appointment_datetime AS last_visit, doctor_name, specialty, location, reason,
  date_part('day', as_of - appointment_datetime) AS days_waiting
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY appointment_datetime DESC) AS latest
      FROM report WHERE appointment_datetime IS NOT NULL AND patient_name IS NOT NULL)
CROSS JOIN (SELECT max(received_at) AS as_of FROM appointment_feed)
WHERE latest = 1 AND follow_up AND as_of - appointment_datetime > INTERVAL 30 DAY"""
)
