"""Merging a run's published dimensions into the long-lived master tables.

* Patients: a full outer join on patient_id. New keys are inserted; for
  known keys a non-null published gender replaces the stored one, and
  ``last_loaded_at`` moves only when the gender really changed.
* Doctors: pairs (name, specialty) not yet in the master (exact text, null
  equal to null) get ids after the master's largest, in the order of their
  run doctor_id; stored ids never change.

Both merges are idempotent: a second run with the same feed changes nothing.
The merged master is stored under the lake, and the next run over the same
landed master goes on from it, so load times and new ids stay as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.operators.store import has_layer, read_layer, write_layer
from carebeam.plans.gold import dim_doctors, published_patients
from carebeam.plans.silver import silver_from_feed
from carebeam.plans.warehouse import cut_text
from carebeam.session import lake_dir, run_timestamp
from carebeam.sources.tables import input_fingerprint, read_doctor_master, read_patient_master

PATIENT_MASTER_COLUMNS = (
    "patient_id",
    "patient_name",
    "date_of_birth",
    "gender",
    "first_loaded_at",
    "last_loaded_at",
)
DOCTOR_MASTER_COLUMNS = ("doctor_id", "doctor_name", "specialty", "first_loaded_at")


def merge_patients(master: DataFrame, published: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The merged patient master, one row per patient_id in either input."""
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    m = master.alias("m")
    p = published.select("patient_id", "patient_name", "date_of_birth", "gender").alias("p")
    joined = m.join(p, F.col("m.patient_id") == F.col("p.patient_id"), "full_outer")
    in_master = F.col("m.patient_id").isNotNull()
    in_run = F.col("p.patient_id").isNotNull()
    new_gender = F.when(in_run & F.col("p.gender").isNotNull(), F.col("p.gender")).otherwise(F.col("m.gender"))
    changed = in_master & in_run & ~new_gender.eqNullSafe(F.col("m.gender"))
    return joined.select(
        F.coalesce(F.col("m.patient_id"), F.col("p.patient_id")).alias("patient_id"),
        F.when(in_master, F.col("m.patient_name")).otherwise(F.col("p.patient_name")).alias("patient_name"),
        F.when(in_master, F.col("m.date_of_birth")).otherwise(F.col("p.date_of_birth")).alias("date_of_birth"),
        F.when(in_master, new_gender).otherwise(F.col("p.gender")).alias("gender"),
        F.when(in_master, F.col("m.first_loaded_at")).otherwise(ts).alias("first_loaded_at"),
        F.when(~in_master, ts).when(changed, ts).otherwise(F.col("m.last_loaded_at")).alias("last_loaded_at"),
    )


def merge_doctors(master: DataFrame, doctors: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The master with unseen (name, specialty) pairs appended under new ids.

    Only the new pairs are numbered, in one small window over them; the
    master's largest id comes from a one-row aggregate.
    """
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    d = doctors.select("doctor_id", "doctor_name", "specialty").alias("d")
    m = master.select("doctor_name", "specialty").alias("m")
    cond = F.col("d.doctor_name").eqNullSafe(F.col("m.doctor_name")) & F.col("d.specialty").eqNullSafe(
        F.col("m.specialty")
    )
    unseen = d.join(m, cond, "left_anti")
    top = master.agg(F.coalesce(F.max("doctor_id"), F.lit(0)).alias("top_id"))
    order = Window.orderBy("doctor_id")
    added = unseen.crossJoin(top).select(
        (F.col("top_id") + F.row_number().over(order)).cast("long").alias("doctor_id"),
        "doctor_name",
        "specialty",
        ts.alias("first_loaded_at"),
    )
    return master.select(*DOCTOR_MASTER_COLUMNS).unionByName(added)


def master_path(root: str, name: str) -> str:
    return f"{root}/masters/{name}"


def current_master(landed: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The newest merged copy of a landed master, or the landed one, and where copies go."""
    spark = landed.sparkSession
    path = f"{master_path(lake_dir(spark), name)}/{input_fingerprint(landed)}"
    return (read_layer(spark, path) if has_layer(spark, path) else landed), path


def patient_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge this run's published patients into the patient master and store the result."""
    silver = silver_from_feed(spark, folder)
    published = cut_text(published_patients(silver), "patients")
    master, path = current_master(read_patient_master(spark, folder), "patient_master")
    return write_layer(merge_patients(master, published, run_timestamp()), path)


def doctor_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add doctors first seen in this feed to the doctor master and store the result."""
    doctors = dim_doctors(silver_from_feed(spark, folder))
    master, path = current_master(read_doctor_master(spark, folder), "doctor_master")
    return write_layer(merge_doctors(master, doctors, run_timestamp()), path)
