"""Extending stored patients, doctors and appointments by newly delivered files.

One call loads all files that are not in the ledger yet, however many, with a
fixed number of passes over them; of what is stored it reads keys only. Every
table grows by one part per load, and nothing stored is changed:

* ``visits``: cleaned rows of new visits. A visit is known by its patient's key
  and its time, so stored appointments tell which visits are not new.
* ``doctors`` and ``patients``: those seen for the first time. Ids go on from the
  largest stored one, in order of first appearance.
* ``appointments``: facts of the new visits, numbered after the stored ones.
* ``ledger``: the files of the load. It is written last, and only parts that
  have a finished ledger entry are ever read.

A stop at any point leaves parts that nobody reads, and the next call loads the
same files again.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeam.functions.keys import patient_key
from carebeam.operators.dedup import keep_first
from carebeam.operators.numbering import dense_number
from carebeam.operators.store import finished_parts, materialize
from carebeam.plans.bronze import to_bronze
from carebeam.plans.gold import DOCTOR_KEY
from carebeam.plans.silver import to_silver
from carebeam.schemas import SILVER_SCHEMA, SOURCE_ORDER

_SILVER = {f.name: f for f in SILVER_SCHEMA.fields}
_PATIENT_ID = T.StructField("patient_id", T.StringType())
_DOCTOR_ID = T.StructField("doctor_id", T.LongType())

STORED = {
    "visits": T.StructType([_PATIENT_ID, *SILVER_SCHEMA.fields]),
    "patients": T.StructType([_PATIENT_ID, *[_SILVER[c] for c in ("patient_name", "date_of_birth", "gender")]]),
    "doctors": T.StructType([_DOCTOR_ID, *[_SILVER[c] for c in DOCTOR_KEY]]),
    "appointments": T.StructType(
        [
            *[_SILVER[c] for c in ("batch_file", "line_no")],
            T.StructField("appointment_id", T.LongType()),
            _PATIENT_ID,
            _DOCTOR_ID,
            *[_SILVER[c] for c in ("appointment_datetime", "location", "reason", "notes", "follow_up")],
        ]
    ),
    "ledger": T.StructType([_SILVER["batch_file"], _SILVER["received_at"]]),
}


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of a stored table that finished loads added."""
    parts = finished_parts(spark, f"{root}/ledger")
    if not parts:
        return spark.createDataFrame([], STORED[table])
    return spark.read.schema(STORED[table]).parquet(*[f"{root}/{table}/{part}" for part in parts])


def _same(left: str, right: str, columns: tuple[str, ...]) -> Column:
    """Equality of the columns of two aliased tables, null equal to null."""
    return functools.reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _write(df: DataFrame, root: str, table: str, part: str) -> DataFrame:
    """Write a load's part of a table with its declared types; returns it read back."""
    schema = STORED[table]
    path = f"{root}/{table}/{part}"
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def new_visits(feed: DataFrame, files: DataFrame, appointments: DataFrame) -> DataFrame:
    """Silver rows of ``files`` whose visit is not among the stored ``appointments``."""
    rows = feed.join(files.select("batch_file"), "batch_file", "left_semi")
    silver = to_silver(to_bronze(rows)).withColumn("patient_id", patient_key(F.col("patient_name"), F.col("date_of_birth")))
    visit = ("patient_id", "appointment_datetime")
    return silver.alias("s").join(appointments.select(*visit).alias("a"), _same("s", "a", visit), "left_anti")


def new_doctors(visits: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors of ``visits`` that are not stored, with ids after the largest stored one.

    One task numbers them; it holds new doctors only, not their visits.
    """
    first = visits.groupBy(*DOCTOR_KEY).agg(F.min(F.struct(*SOURCE_ORDER)).alias("first"))
    unseen = first.alias("n").join(doctors.alias("d"), _same("n", "d", DOCTOR_KEY), "left_anti")
    largest = doctors.agg(F.coalesce(F.max("doctor_id"), F.lit(0))).first()[0]
    number = F.row_number().over(Window.orderBy("first", *DOCTOR_KEY))
    return unseen.select((number + largest).alias("doctor_id"), *DOCTOR_KEY)


def load_new_gold(feed: DataFrame, root: str) -> None:
    """Add all files of ``feed`` that are not loaded yet to the gold tables under ``root``.

    Files are told apart by ``batch_file``; one delivered again adds nothing.
    Stored rows, ids included, stay as they are. If files come in order of
    arrival, the stored tables equal a full rebuild but for appointment ids.
    """
    spark = feed.sparkSession
    stored = {table: read_stored(spark, root, table) for table in STORED}
    delivered = feed.groupBy("batch_file").agg(F.min("received_at").alias("received_at"))
    files = materialize(delivered.join(stored["ledger"].select("batch_file"), "batch_file", "left_anti"), "new-files")
    if files.isEmpty():
        return
    part = f"part={uuid.uuid4().hex}"
    visits = _write(new_visits(feed, files, stored["appointments"]), root, "visits", part)
    added = _write(new_doctors(visits, stored["doctors"]), root, "doctors", part)
    unseen = keep_first(visits, ["patient_id"], SOURCE_ORDER).join(stored["patients"].select("patient_id"), "patient_id", "left_anti")
    _write(unseen, root, "patients", part)
    doctors = stored["doctors"].unionByName(added)
    keyed = visits.alias("v").join(doctors.alias("d"), _same("v", "d", DOCTOR_KEY)).select("v.*", "d.doctor_id")
    largest = stored["appointments"].agg(F.coalesce(F.max("appointment_id"), F.lit(0))).first()[0]
    numbered = dense_number(keyed, SOURCE_ORDER, "appointment_id")
    _write(numbered.withColumn("appointment_id", F.col("appointment_id") + largest), root, "appointments", part)
    _write(files, root, "ledger", part)


def stored_appointments(spark: SparkSession, root: str) -> DataFrame:
    """The stored appointments with the attributes of their patient and doctor."""
    patients, doctors = read_stored(spark, root, "patients"), read_stored(spark, root, "doctors")
    joined = read_stored(spark, root, "appointments").join(patients, "patient_id").join(doctors, "doctor_id")
    return joined.select(
        "batch_file",
        "line_no",
        "appointment_id",
        *STORED["patients"].names,
        *STORED["doctors"].names,
        *STORED["appointments"].names[5:],
    )
