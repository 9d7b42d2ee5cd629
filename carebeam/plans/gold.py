"""Gold layer: patient and doctor dimensions, the appointment fact table and a summary.

Keys:

* ``patient_id`` is a digest of (name, birth timestamp), computed on each
  fact row directly, so attaching it needs no join against the large
  patient dimension.
* ``doctor_id`` numbers distinct (name, specialty) pairs by first appearance.
  Facts get it through a null-safe equi-join with the stored doctor dimension,
  whose size Spark knows: it is broadcast under the broadcast threshold, so that
  facts are not shuffled, and joined by sort and merge beyond it.
* ``appointment_id`` numbers facts by (doctor_id, source order) with a
  range-partitioned dense numbering, never a single-partition window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.keys import patient_key, patient_text
from carebeam.operators.dedup import keep_first
from carebeam.operators.numbering import dense_number, first_seen_number
from carebeam.operators.spread import moved_together
from carebeam.operators.store import has_layer, materialize, read_layer, write_layer
from carebeam.plans.silver import copy_path, read_silver, silver_from_feed
from carebeam.plans.sql_text import with_silver
from carebeam.schemas import SOURCE_ORDER
from carebeam.session import lake_dir

DOCTOR_KEY = ("doctor_name", "specialty")
_TEXT = "__carebeam_patient_text"


def dim_doctors(silver: DataFrame) -> DataFrame:
    """(doctor_id, doctor_name, specialty): pairs numbered by earliest source order."""
    return first_seen_number(silver, DOCTOR_KEY, SOURCE_ORDER, "doctor_id")


def dim_patients(silver: DataFrame) -> DataFrame:
    """Distinct (name, birth date, gender) with the patient digest key."""
    distinct = silver.select("patient_name", "date_of_birth", "gender").distinct()
    return distinct.select(
        patient_key(F.col("patient_name"), F.col("date_of_birth")).alias("patient_id"),
        "patient_name",
        "date_of_birth",
        "gender",
    )


def patient_key_digests(silver: DataFrame) -> DataFrame:
    """Distinct (name, birth date) with the key computed from them."""
    distinct = silver.select("patient_name", "date_of_birth").distinct()
    return distinct.withColumn("patient_id", patient_key(F.col("patient_name"), F.col("date_of_birth")))


def attach_keys(silver: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every silver row with patient_id and doctor_id, nulls matching nulls.

    All silver columns are carried along, so reports can read a fact's doctor
    and patient attributes — the values its keys were made from — without
    joining back to the dimensions.
    """
    s = silver.alias("s")
    d = doctors.alias("d")
    cond = F.col("s.doctor_name").eqNullSafe(F.col("d.doctor_name")) & F.col("s.specialty").eqNullSafe(
        F.col("d.specialty")
    )
    return with_patient_key(s.join(d, cond, "inner").select("s.*", F.col("d.doctor_id")))


def with_patient_key(rows: DataFrame) -> DataFrame:
    """Add patient_id. It takes more room than all it is made from, so rows are moved and stored without it."""
    return rows.withColumn("patient_id", patient_key(F.col("patient_name"), F.col("date_of_birth")))


FACT_KEY_COLUMNS = (
    "batch_file",
    "line_no",
    "patient_id",
    "doctor_id",
    "appointment_datetime",
    "location",
    "reason",
    "notes",
    "follow_up",
)


# What the fact table is made from; other attributes need not be moved to number it.
FACT_SOURCES = (*SOURCE_ORDER, "patient_name", "date_of_birth", *FACT_KEY_COLUMNS[3:])


def number_appointments(facts: DataFrame) -> DataFrame:
    """Dense appointment_id 1..n by doctor_id, then source order."""
    return dense_number(facts, ["doctor_id", *SOURCE_ORDER], "appointment_id")


def gold_facts(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_datetime",
        "location",
        "reason",
        "notes",
        "follow_up",
    )


def summary_stats(patients: DataFrame, doctors: DataFrame, facts: DataFrame) -> DataFrame:
    """One row of totals, specialties in first-seen order, date range and follow-up ratio."""
    p = patients.agg(F.count(F.lit(1)).alias("total_patients"))
    first_specialty = doctors.groupBy("specialty").agg(F.min("doctor_id").alias("first_id"))
    d = doctors.agg(F.count(F.lit(1)).alias("total_doctors"))
    s = first_specialty.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("first_id", "specialty"))),
            lambda x: x["specialty"],
        ).alias("specialties")
    )
    f = facts.agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.min("appointment_datetime").alias("first"),
        F.max("appointment_datetime").alias("last"),
        F.count_if(F.col("follow_up")).alias("follow_ups"),
    )
    row = p.crossJoin(d).crossJoin(s).crossJoin(f)
    date_range = F.when(
        F.col("first").isNotNull(),
        F.concat(F.date_format("first", "yyyy-MM-dd"), F.lit(" to "), F.date_format("last", "yyyy-MM-dd")),
    )
    return row.select(
        "total_patients",
        "total_doctors",
        "total_appointments",
        "specialties",
        date_range.alias("date_range"),
        F.concat(F.col("follow_ups").cast("string"), F.lit("/"), F.col("total_appointments").cast("string")).alias(
            "follow_up_ratio"
        ),
    )


@dataclass
class Gold:
    """The gold tables built from one silver layer."""

    silver: DataFrame
    patients: DataFrame
    doctors: DataFrame
    keyed: DataFrame
    numbered: DataFrame | None = None

    @property
    def facts(self) -> DataFrame:
        if self.numbered is None:
            raise ValueError("facts are not numbered; build with numbered=True")
        return gold_facts(self.numbered)


def build_gold(silver: DataFrame, numbered: bool = True, stored: bool = False, attributes: bool = False) -> Gold:
    """Dimensions and keyed facts; with ``numbered`` the facts also get appointment ids.

    With ``attributes``, numbered facts keep all silver columns, not only those of the fact table.

    Numbering facts reads silver several times (to sample the ordering key,
    then to place rows), so silver is first stored once under the checkpoint
    folder unless it already comes from storage (``stored``).
    """
    if numbered and not stored:
        silver = materialize(silver, "silver")
    doctors = materialize(dim_doctors(silver), "doctors")
    keyed = attach_keys(silver, doctors)
    gold = Gold(silver=silver, patients=dim_patients(silver), doctors=doctors, keyed=keyed)
    if numbered:
        moved = keyed.drop("patient_id") if attributes else keyed.select(*FACT_SOURCES)
        gold.numbered = with_patient_key(number_appointments(moved))
    return gold


def gold_from_feed(spark: SparkSession, folder: str) -> Gold:
    """Gold of the landed feed with numbered facts, as reports read it: stored once per input."""
    silver = silver_from_feed(spark, folder)
    doctors, facts = (copy_path(spark, folder, layer) for layer in ("doctors", "facts"))
    if not has_layer(spark, facts):
        gold = build_gold(silver, stored=True, attributes=True)
        write_layer(gold.doctors, doctors)
        write_layer(gold.numbered.drop("patient_id"), facts)
    numbered = with_patient_key(read_layer(spark, facts))
    return Gold(silver, dim_patients(silver), read_layer(spark, doctors), numbered.drop("appointment_id"), numbered)


def gold_path(root: str, table: str) -> str:
    return f"{root}/gold/{table}"


def store_gold(silver: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write gold patients, doctors, appointments and the summary; return them read back."""
    gold = build_gold(silver, stored=True)
    doctors = write_layer(gold.doctors, gold_path(root, "doctors"))
    patients = write_layer(gold.patients, gold_path(root, "patients"))
    facts = write_layer(gold.facts, gold_path(root, "appointments"))
    summary = write_layer(summary_stats(patients, doctors, facts), gold_path(root, "summary_stats"))
    return {"patients": patients, "doctors": doctors, "appointments": facts, "summary_stats": summary}


def published_patients(silver: DataFrame) -> DataFrame:
    """One patient row per patient_id: the dimension row of its earliest silver row.

    Rows with one id have the same ``patient_text``. It is compared instead, since
    it takes less room, beside the name, than the id. Rows are moved first: a task
    that reads large files would have to sort all of them on disk.
    """
    text = patient_text(F.col("patient_name"), F.col("date_of_birth"))
    rows = silver.select(text.alias(_TEXT), "patient_name", "date_of_birth", "gender", *SOURCE_ORDER)
    first = keep_first(moved_together(rows, _TEXT), [_TEXT], SOURCE_ORDER)
    return first.select(F.md5(_TEXT).alias("patient_id"), "patient_name", "date_of_birth", "gender")


# Jobs over a folder of landed tables.


def gold_model(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze, silver and gold from the landed feed; return the stored fact table."""
    from carebeam.plans.silver import silver_clean

    silver_clean(spark, folder)
    root = lake_dir(spark)
    return store_gold(read_silver(spark, root), root)["appointments"]


def dim_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_patients(silver_from_feed(spark, folder))


def dim_doctors_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_doctors(silver_from_feed(spark, folder))


def patient_key_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_key_digests(silver_from_feed(spark, folder)).select("patient_name", "date_of_birth", "patient_id")


def fact_appointments_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = build_gold(silver_from_feed(spark, folder), numbered=False)
    return gold.keyed.select(*FACT_KEY_COLUMNS)


def appointment_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = gold_from_feed(spark, folder)
    return gold.numbered.select("batch_file", "line_no", "appointment_id")


def summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = build_gold(silver_from_feed(spark, folder), numbered=False)
    return summary_stats(gold.patients, gold.doctors, gold.keyed)


def patient_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patient keys shared by several dimension rows, with the visits carrying them."""
    gold = build_gold(silver_from_feed(spark, folder), numbered=False)
    variants = gold.patients.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.first("patient_name").alias("patient_name"),
        F.first("date_of_birth").alias("date_of_birth"),
    )
    shared = variants.where(F.col("variants") > 1)
    visits = gold.keyed.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return shared.join(visits, "patient_id", "left").select(
        "patient_id",
        "patient_name",
        "date_of_birth",
        "variants",
        F.coalesce("visits", F.lit(0)).alias("visits"),
    )


def doctor_attribute_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors recorded with more than one specialty or location."""
    silver = silver_from_feed(spark, folder).where(F.col("doctor_name").isNotNull())
    # Distinct counts with null counted as a value: count distinct of a struct
    # holding the value, since a struct with a null field is itself not null.
    per = silver.groupBy("doctor_name").agg(
        F.count_distinct(F.struct("specialty")).alias("specialties"),
        F.count_distinct(F.struct("location")).alias("locations"),
        F.count(F.lit(1)).alias("visits"),
    )
    return per.where((F.col("specialties") > 1) | (F.col("locations") > 1))


# DuckDB statements stating what the jobs above return, for checking them.

DIM_PATIENTS_SQL = with_silver(
    """SELECT md5(coalesce(patient_name, 'nan') || '_' || coalesce(strftime(date_of_birth, '%Y-%m-%d %H:%M:%S'), 'NaT')) AS patient_id,
  patient_name, date_of_birth, gender
FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver)"""
)

PATIENT_KEY_DIGEST_SQL = with_silver(
    """SELECT patient_name, date_of_birth,
  md5(coalesce(patient_name, 'nan') || '_' || coalesce(strftime(date_of_birth, '%Y-%m-%d %H:%M:%S'), 'NaT')) AS patient_id
FROM (SELECT DISTINCT patient_name, date_of_birth FROM silver)"""
)

DIM_DOCTORS_SQL = with_silver("SELECT doctor_id, doctor_name, specialty FROM doctors")

FACT_APPOINTMENTS_SQL = with_silver(
    """SELECT batch_file, line_no, patient_id, doctor_id, appointment_datetime, location, reason, notes, follow_up FROM facts"""
)

APPOINTMENT_NUMBERING_SQL = with_silver(
    """SELECT batch_file, line_no, row_number() OVER (ORDER BY doctor_id, received_at, batch_file, line_no) AS appointment_id
FROM facts"""
)

PATIENT_KEY_CONFLICTS_SQL = with_silver(
    """SELECT p.patient_id, p.patient_name, p.date_of_birth, p.variants, coalesce(v.visits, 0) AS visits
FROM (SELECT patient_id, any_value(patient_name) AS patient_name, any_value(date_of_birth) AS date_of_birth, count(*) AS variants
      FROM (SELECT DISTINCT patient_id, patient_name, date_of_birth, gender FROM facts) GROUP BY patient_id HAVING count(*) > 1) p
LEFT JOIN (SELECT patient_id, count(*) AS visits FROM facts GROUP BY patient_id) v ON p.patient_id = v.patient_id"""
)

DOCTOR_ATTRIBUTE_CONFLICTS_SQL = with_silver(
    """SELECT doctor_name, count(DISTINCT {'s': specialty}) AS specialties, count(DISTINCT {'l': location}) AS locations,
  count(*) AS visits
FROM silver WHERE doctor_name IS NOT NULL GROUP BY doctor_name
HAVING count(DISTINCT {'s': specialty}) > 1 OR count(DISTINCT {'l': location}) > 1"""
)

SUMMARY_STATS_SQL = with_silver(
    """SELECT (SELECT count(*) FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver)) AS total_patients,
  (SELECT count(*) FROM doctors) AS total_doctors,
  (SELECT count(*) FROM facts) AS total_appointments,
  (SELECT list(specialty ORDER BY first_id) FROM (SELECT specialty, min(doctor_id) AS first_id FROM doctors GROUP BY specialty)) AS specialties,
  (SELECT strftime(min(appointment_datetime), '%Y-%m-%d') || ' to ' || strftime(max(appointment_datetime), '%Y-%m-%d') FROM facts) AS date_range,
  (SELECT CAST(count(*) FILTER (WHERE follow_up) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) FROM facts) AS follow_up_ratio"""
)

GOLD_MODEL_SQL = with_silver(
    "SELECT appointment_id, patient_id, doctor_id, appointment_datetime, location, reason, notes, follow_up FROM numbered"
)
