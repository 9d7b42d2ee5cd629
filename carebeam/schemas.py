"""Declared schemas of the feed and of every stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten record fields of a delivered appointment, in file order, as named in
# the landed tables. The text header of the files spells them differently.
RECORD_FIELDS = (
    "patient_name",
    "patient_dob",
    "patient_gender",
    "appointment_datetime",
    "doctor_name",
    "doctor_specialty",
    "appointment_location",
    "reason_for_visit",
    "note",
    "follow_up",
)

# Header line of delivered CSV text files (its misspellings belong to the format).
CSV_HEADER = (
    "Patient Name,Patint DOB,Patient Gendr,Appointment date time,Doctor name,"
    "Doctor specialty,Appointment location,Reason for visit,Note,Follow up"
)

# Columns that identify a delivered record and order the feed.
FEED_KEYS = ("batch_file", "line_no")
SOURCE_ORDER = ("received_at", "batch_file", "line_no")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RECORD_FIELDS]
)

BRONZE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_date", T.TimestampNTZType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("date_of_birth", T.TimestampNTZType()),
        T.StructField("gender", T.StringType()),
        T.StructField("appointment_datetime", T.TimestampNTZType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("follow_up", T.BooleanType()),
        T.StructField("ingestion_date", T.TimestampNTZType()),
    ]
)

# Silver text columns and the raw field each is cleaned from.
SILVER_TEXT_SOURCES = {
    "patient_name": "patient_name",
    "doctor_name": "doctor_name",
    "specialty": "doctor_specialty",
    "location": "appointment_location",
    "reason": "reason_for_visit",
    "notes": "note",
}

# Silver rows that repeat one visit share these values (null equal to null).
VISIT_KEY = ("patient_name", "date_of_birth", "appointment_datetime")

PATIENT_COLUMNS = ("patient_id", "patient_name", "date_of_birth", "gender")
DOCTOR_COLUMNS = ("doctor_id", "doctor_name", "specialty")
FACT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "doctor_id",
    "appointment_datetime",
    "location",
    "reason",
    "notes",
    "follow_up",
)

# Warehouse tables: (column, SQL type, key) in table order. Text longer than
# a VARCHAR length is cut to it on publish.
WAREHOUSE_TABLES = {
    "patients": (
        ("patient_id", "VARCHAR(32)", True),
        ("patient_name", "VARCHAR(100)", False),
        ("date_of_birth", "TIMESTAMP", False),
        ("gender", "VARCHAR(10)", False),
    ),
    "doctors": (
        ("doctor_id", "BIGINT", True),
        ("doctor_name", "VARCHAR(100)", False),
        ("specialty", "VARCHAR(50)", False),
    ),
    "appointments": (
        ("appointment_id", "BIGINT", True),
        ("patient_id", "VARCHAR(32)", False),
        ("doctor_id", "BIGINT", False),
        ("appointment_datetime", "TIMESTAMP", False),
        ("location", "VARCHAR(200)", False),
        ("reason", "VARCHAR(200)", False),
        ("notes", "VARCHAR(500)", False),
        ("follow_up", "BOOLEAN", False),
    ),
}

# Foreign keys of the fact table: column -> parent table.
WAREHOUSE_FOREIGN_KEYS = {"patient_id": "patients", "doctor_id": "doctors"}


def varchar_length(sql_type: str) -> int | None:
    """n of 'VARCHAR(n)', else None."""
    if sql_type.startswith("VARCHAR("):
        return int(sql_type[len("VARCHAR(") : -1])
    return None


def text_limits(table: str) -> dict[str, int]:
    """Declared text lengths of one warehouse table."""
    out = {}
    for name, sql_type, _ in WAREHOUSE_TABLES[table]:
        n = varchar_length(sql_type)
        if n is not None:
            out[name] = n
    return out
