"""Warehouse reports: counts, distributions, follow-up rates and visit frequency.

Reports read the published fact rows together with the published attributes
of each fact's doctor and patient (``report_facts``), so none of them needs a
join back to a dimension. Every report is a partial-then-final hash aggregate
over the facts; ordering and top-k run on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.calendar import month_label
from carebeam.functions.keys import patient_key
from carebeam.functions.rates import rounded_percentage
from carebeam.operators.shares import count_share
from carebeam.plans.gold import build_gold, dim_doctors, dim_patients
from carebeam.plans.silver import silver_from_feed
from carebeam.plans.sql_text import rate, with_silver
from carebeam.plans.warehouse import cut_text, report_facts
from carebeam.schemas import text_limits


def facts_for_reports(spark: SparkSession, folder: str, doctor_ids: bool = False) -> DataFrame:
    """Published facts with their doctor's and patient's published attributes.

    Without ``doctor_ids`` the doctor numbering is skipped: reports by
    specialty or doctor name do not need it.
    """
    silver = silver_from_feed(spark, folder)
    if doctor_ids:
        return report_facts(build_gold(silver, numbered=False))
    facts = silver.withColumn("patient_id", patient_key(F.col("patient_name"), F.col("date_of_birth")))
    facts = cut_text(cut_text(facts, "appointments"), "doctors")
    return facts.withColumn("patient_name", F.substring("patient_name", 1, text_limits("patients")["patient_name"]))


def follow_up_rates(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: total facts, true flags (null without any non-null flag) and the rounded rate."""
    agg = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.sum(F.col("follow_up").cast("int")).cast("long").alias("follow_ups"),
        F.count("follow_up").alias("flagged"),
    )
    return agg.withColumn("follow_up_percentage", rounded_percentage(F.col("follow_ups"), F.col("flagged")))


def follow_up_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, follow-ups and follow-up rate per specialty, ranked by rate."""
    rates = follow_up_rates(facts_for_reports(spark, folder), ["specialty"])
    w = Window.orderBy(F.col("follow_up_percentage").desc_nulls_last(), F.col("specialty").asc_nulls_first())
    return rates.select(
        "specialty",
        "total_appointments",
        "follow_ups",
        "follow_up_percentage",
        F.row_number().over(w).alias("rank"),
    )


def specialty_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors per specialty of the published doctors table."""
    doctors = cut_text(dim_doctors(silver_from_feed(spark, folder)), "doctors")
    return doctors.groupBy("specialty").agg(F.count(F.lit(1)).alias("doctor_count"))


def appointments_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments per published (doctor_name, specialty)."""
    facts = facts_for_reports(spark, folder, doctor_ids=True)
    per_doctor = facts.groupBy("doctor_id", "doctor_name", "specialty").agg(F.count(F.lit(1)).alias("n"))
    return per_doctor.groupBy("doctor_name", "specialty").agg(F.sum("n").cast("long").alias("appointment_count"))


def patient_visit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per published patient name; namesakes merge, null names form one group."""
    facts = facts_for_reports(spark, folder)
    return facts.groupBy("patient_name").agg(F.count(F.lit(1)).alias("visit_count"))


def top_patients_by_visits(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` names with most visits, ties by name (null first); a top-k sort."""
    freq = patient_visit_frequency(spark, folder)
    top = freq.orderBy(F.col("visit_count").desc(), F.col("patient_name").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("visit_count").desc(), F.col("patient_name").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "patient_name", "visit_count")


def monthly_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments per 'yyyy-MM' month; facts without a time form the null month."""
    facts = facts_for_reports(spark, folder)
    return facts.groupBy(month_label(F.col("appointment_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("appointment_count")
    )


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Patients, doctors, appointments and rejected records in one row."""
    silver = silver_from_feed(spark, folder)
    gold = build_gold(silver, numbered=False)
    p = gold.patients.agg(F.count(F.lit(1)).alias("total_patients"))
    d = gold.doctors.agg(F.count(F.lit(1)).alias("total_doctors"))
    f = silver.agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("patient_name").isNull()).alias("rejected_records"),
    )
    return p.crossJoin(d).crossJoin(f).select("total_patients", "total_doctors", "total_appointments", "rejected_records")


def doctor_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct doctor names ordered by their smallest doctor_id."""
    doctors = dim_doctors(silver_from_feed(spark, folder))
    names = doctors.where(F.col("doctor_name").isNotNull()).groupBy("doctor_name").agg(
        F.min("doctor_id").alias("first_doctor_id")
    )
    w = Window.orderBy("first_doctor_id")
    return names.withColumn("position", F.row_number().over(w))


def date_bounds_of(facts: DataFrame) -> DataFrame:
    b = facts.agg(
        F.min("appointment_datetime").alias("first_appointment"),
        F.max("appointment_datetime").alias("last_appointment"),
    )
    return b.select(
        "first_appointment",
        "last_appointment",
        F.to_date("first_appointment").alias("first_date"),
        F.to_date("last_appointment").alias("last_date"),
    )


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest appointment and their dates."""
    return date_bounds_of(silver_from_feed(spark, folder))


def specialty_share(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors per specialty and their share of all doctor rows."""
    doctors = dim_doctors(silver_from_feed(spark, folder))
    return count_share(doctors, "specialty", "doctor_count")


def gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows per gender and their share of all patient rows."""
    patients = dim_patients(silver_from_feed(spark, folder))
    return count_share(patients, "gender", "patient_count")


# DuckDB statements stating what the reports above return, for checking them.

FOLLOW_UP_BY_SPECIALTY_SQL = with_silver(
    f"""SELECT specialty, total_appointments, follow_ups, follow_up_percentage,
  CAST(row_number() OVER (ORDER BY follow_up_percentage DESC NULLS LAST, specialty ASC NULLS FIRST) AS INTEGER) AS rank
FROM (
  SELECT specialty, count(*) AS total_appointments,
         CAST(sum(CAST(follow_up AS INTEGER)) AS BIGINT) AS follow_ups,
         {rate('count(*) FILTER (WHERE follow_up)', 'count(follow_up)')} AS follow_up_percentage
  FROM report GROUP BY specialty)"""
)

PATIENT_VISIT_FREQUENCY_SQL = with_silver("SELECT patient_name, count(*) AS visit_count FROM report GROUP BY patient_name")

TOP_PATIENTS_BY_VISITS_SQL = with_silver(
    """SELECT CAST(row_number() OVER (ORDER BY visit_count DESC, patient_name ASC NULLS FIRST) AS INTEGER) AS rank,
  patient_name, visit_count
FROM (SELECT patient_name, count(*) AS visit_count FROM report GROUP BY patient_name)
ORDER BY visit_count DESC, patient_name ASC NULLS FIRST LIMIT 10"""
)

MONTHLY_APPOINTMENTS_SQL = with_silver(
    "SELECT strftime(appointment_datetime, '%Y-%m') AS month, count(*) AS appointment_count FROM report GROUP BY 1"
)

APPOINTMENTS_BY_DOCTOR_SQL = with_silver(
    "SELECT doctor_name, specialty, count(*) AS appointment_count FROM report GROUP BY doctor_name, specialty"
)

SPECIALTY_DISTRIBUTION_SQL = with_silver(
    "SELECT substr(specialty, 1, 50) AS specialty, count(*) AS doctor_count FROM doctors GROUP BY 1"
)

KPI_TOTALS_SQL = with_silver(
    """SELECT (SELECT count(*) FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver)) AS total_patients,
  (SELECT count(*) FROM doctors) AS total_doctors,
  (SELECT count(*) FROM silver) AS total_appointments,
  (SELECT count(*) FROM silver WHERE patient_name IS NULL) AS rejected_records"""
)

DOCTOR_OPTIONS_SQL = with_silver(
    """SELECT doctor_name, first_doctor_id, CAST(row_number() OVER (ORDER BY first_doctor_id) AS INTEGER) AS position
FROM (SELECT doctor_name, min(doctor_id) AS first_doctor_id FROM doctors WHERE doctor_name IS NOT NULL GROUP BY doctor_name)"""
)

DATE_BOUNDS_SQL = with_silver(
    """SELECT min(appointment_datetime) AS first_appointment, max(appointment_datetime) AS last_appointment,
  CAST(min(appointment_datetime) AS DATE) AS first_date, CAST(max(appointment_datetime) AS DATE) AS last_date
FROM silver"""
)

SPECIALTY_SHARE_SQL = with_silver(
    """SELECT specialty, count(*) AS doctor_count, count(*) / (SELECT count(*) FROM doctors) AS share
FROM doctors GROUP BY specialty"""
)

GENDER_SHARE_SQL = with_silver(
    """SELECT gender, count(*) AS patient_count,
  count(*) / (SELECT count(*) FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver)) AS share
FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver) GROUP BY gender"""
)
