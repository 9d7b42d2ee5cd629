"""Silver layer: typed, cleaned records with repeated visits removed.

Cleaning happens before deduplication so that one visit typed in different
shapes (dates, padding, tokens) collapses to one row. The first delivered row
of each visit — by (received_at, batch_file, line_no) — is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.codes import standardize_follow_up, standardize_gender
from carebeam.functions.dates import with_parsed_dates
from carebeam.functions.nulls import clean_text, is_null_token, strip_white_space
from carebeam.operators.dedup import dropped_rows, keep_first_stored
from carebeam.operators.profile import value_counts
from carebeam.operators.store import has_layer, read_layer, write_layer
from carebeam.plans import sql_text
from carebeam.plans.sql_text import with_silver
from carebeam.plans.bronze import normalize_null_tokens, store_bronze, to_bronze
from carebeam.schemas import SILVER_SCHEMA, SILVER_TEXT_SOURCES, SOURCE_ORDER, VISIT_KEY
from carebeam.session import lake_dir
from carebeam.sources.csv_export import read_csv_text, write_csv
from carebeam.sources.tables import input_fingerprint, read_feed

DATE_FIELDS = {"date_of_birth": "patient_dob", "appointment_datetime": "appointment_datetime"}

# Part of the key of stored silver copies; raise it whenever cleaning rules
# change, so copies made under older rules are no longer read.
CLEANING_RULES_VERSION = 1


def clean_records(
    bronze: DataFrame,
    corrections: Mapping[str, str] | None = None,
    year_first: str = "ymd",
    passed: Sequence[str] = (),
) -> DataFrame:
    """Typed silver columns for every bronze row (no rows removed).

    A narrow projection: it fuses with the scan and runs in generated code.
    Columns named in ``passed`` follow unchanged.
    """
    parsed = with_parsed_dates(
        bronze,
        {"__dob": "patient_dob", "__appointment": "appointment_datetime"},
        corrections,
        year_first,
    )
    cols = {
        "batch_file": F.col("batch_file"),
        "line_no": F.col("line_no"),
        "received_at": F.col("received_at"),
        "patient_name": clean_text(F.col(SILVER_TEXT_SOURCES["patient_name"])),
        "date_of_birth": F.col("__dob"),
        "gender": standardize_gender(F.col("patient_gender")),
        "appointment_datetime": F.col("__appointment"),
    }
    for silver_name in ("doctor_name", "specialty", "location", "reason", "notes"):
        cols[silver_name] = clean_text(F.col(SILVER_TEXT_SOURCES[silver_name]))
    cols["follow_up"] = standardize_follow_up(F.col("follow_up"))
    cols["ingestion_date"] = F.col("ingestion_date")
    return parsed.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields], *passed)


def drop_repeated_visits(cleaned: DataFrame) -> DataFrame:
    """Keep the first row in source order of each visit key, null equal to null."""
    return keep_first_stored(cleaned, VISIT_KEY, SOURCE_ORDER)


def to_silver(bronze: DataFrame, corrections: Mapping[str, str] | None = None, year_first: str = "ymd") -> DataFrame:
    return drop_repeated_visits(clean_records(bronze, corrections, year_first))


def silver_path(root: str) -> str:
    return f"{root}/silver/appointments"


def store_silver(bronze: DataFrame, root: str) -> DataFrame:
    """Overwrite the silver layer from bronze; returns it read back."""
    return write_layer(to_silver(bronze), silver_path(root), SILVER_SCHEMA)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver layer; a missing layer raises."""
    return read_layer(spark, silver_path(root), SILVER_SCHEMA)


def copy_path(spark: SparkSession, folder: str, layer: str) -> str:
    """Where a layer's copy for the landed feed as it is now belongs."""
    fingerprint = input_fingerprint(read_feed(spark, folder))
    return f"{lake_dir(spark)}/{layer}_by_input/rules{CLEANING_RULES_VERSION}-{fingerprint}"


def silver_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the landed feed, as reports read it: stored once per input.

    The first job over an input stores its silver under the lake, keyed by a
    fingerprint of the input files and the version of the cleaning rules;
    later jobs over the same files read that copy instead of cleaning the raw
    text again. Changed files or rules give a new key and a new copy.
    """
    path = copy_path(spark, folder, "silver")
    if not has_layer(spark, path):
        write_layer(to_silver(to_bronze(read_feed(spark, folder))), path, SILVER_SCHEMA)
    return read_layer(spark, path, SILVER_SCHEMA)


# Jobs over a folder of landed tables.


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze and silver from the landed feed and return the stored silver."""
    root = lake_dir(spark)
    bronze = store_bronze(read_feed(spark, folder), root)
    return store_silver(bronze, root)


def parsed_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text of both date fields with its parsed timestamp."""
    bronze = normalize_null_tokens(read_feed(spark, folder))
    parts = []
    for field in DATE_FIELDS.values():
        values = bronze.select(F.lit(field).alias("column_name"), F.col(field).alias("raw_value")).where(
            F.col("raw_value").isNotNull()
        )
        parts.append(values)
    distinct = parts[0].unionByName(parts[1]).distinct()
    return with_parsed_dates(distinct, {"parsed": "raw_value"})


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts that are present but cannot be read, with how many rows carry each."""
    feed = read_feed(spark, folder)
    parts = []
    for field in DATE_FIELDS.values():
        raw = F.col(field)
        unknown = F.lower(strip_white_space(raw)) == "unknown"
        values = feed.where(raw.isNotNull() & ~is_null_token(raw) & ~unknown).select(
            F.lit(field).alias("column_name"), raw.alias("raw_value")
        )
        parts.append(values)
    counts = parts[0].unionByName(parts[1]).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    parsed = with_parsed_dates(counts, {"__parsed": "raw_value"})
    return parsed.where(F.col("__parsed").isNull()).drop("__parsed")


def gender_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed gender value (null included) with its standard code and frequency."""
    feed = read_feed(spark, folder)
    return value_counts(feed, "patient_gender", standardize_gender, "gender")


def follow_up_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed follow-up value (null included) with its boolean and frequency."""
    feed = read_feed(spark, folder)
    return value_counts(feed, "follow_up", standardize_follow_up, "follow_up")


def trimmed_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text values changed by cleaning, with their cleaned form and frequency."""
    feed = read_feed(spark, folder)
    parts = []
    for field in SILVER_TEXT_SOURCES.values():
        raw = F.col(field)
        parts.append(feed.where(raw.isNotNull()).select(F.lit(field).alias("column_name"), raw.alias("raw_value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))
    cleaned = counts.withColumn("cleaned_value", clean_text(F.col("raw_value")))
    changed = cleaned.where(~F.col("cleaned_value").eqNullSafe(F.col("raw_value")))
    return changed.select("column_name", "raw_value", "cleaned_value", "occurrences")


def dedup_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned record dropped as a repeated visit, with the record kept in its place."""
    cleaned = clean_records(to_bronze(read_feed(spark, folder)))
    kept = silver_from_feed(spark, folder)
    return dropped_rows(cleaned, kept, VISIT_KEY, ["batch_file", "line_no"])


def rejected_path(root: str) -> str:
    return f"{root}/rejected/missing_patient"


def rejected_rows(silver: DataFrame) -> DataFrame:
    """Silver rows without a patient name; they also stay in silver and gold."""
    return silver.where(F.col("patient_name").isNull())


def store_rejected(silver: DataFrame, root: str) -> DataFrame:
    """Overwrite the rejected layer (written empty when there are none)."""
    return write_layer(rejected_rows(silver), rejected_path(root), SILVER_SCHEMA)


def rejected_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze, silver and the rejected layer; return the rejected rows."""
    silver = silver_clean(spark, folder)
    return store_rejected(silver, lake_dir(spark))


def silver_csv_path(root: str) -> str:
    return f"{root}/export/silver_csv"


def layer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver, export it as CSV with a header, and return the files read back as text."""
    root = lake_dir(spark)
    silver = silver_clean(spark, folder)
    version = write_csv(silver, silver_csv_path(root))
    return read_csv_text(spark, version, silver.columns)


# DuckDB statements stating what the jobs above return, for checking them.

SILVER_CLEAN_SQL = with_silver(
    "SELECT batch_file, line_no, received_at, patient_name, date_of_birth, gender, appointment_datetime,"
    " doctor_name, specialty, location, reason, notes, follow_up FROM silver"
)

STANDARDIZE_GENDER_SQL = f"""
SELECT patient_gender AS raw_value, {sql_text.gender('patient_gender')} AS gender, count(*) AS occurrences
FROM appointment_feed GROUP BY patient_gender
"""

STANDARDIZE_FOLLOW_UP_SQL = f"""
SELECT follow_up AS raw_value, {sql_text.follow_up('follow_up')} AS follow_up, count(*) AS occurrences
FROM appointment_feed GROUP BY follow_up
"""

TRIM_TEXT_FIELDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS column_name, {field} AS raw_value, {sql_text.clean_text(field)} AS cleaned_value, count(*) AS occurrences
FROM appointment_feed WHERE {field} IS NOT NULL GROUP BY {field}
HAVING {sql_text.clean_text(field)} IS DISTINCT FROM {field}"""
    for field in SILVER_TEXT_SOURCES.values()
)

PARSE_MIXED_DATES_SQL = f"""
WITH {sql_text.BRONZE_CTE},
vals AS (
  SELECT DISTINCT 'patient_dob' AS column_name, patient_dob AS raw_value FROM bronze WHERE patient_dob IS NOT NULL
  UNION
  SELECT DISTINCT 'appointment_datetime', appointment_datetime FROM bronze WHERE appointment_datetime IS NOT NULL
)
SELECT column_name, raw_value, {sql_text.parsed_date(sql_text.date_groups(sql_text.normalized_date('raw_value')))} AS parsed
FROM vals
"""

UNPARSED_DATES_SQL = f"""
WITH vals AS (
  SELECT 'patient_dob' AS column_name, patient_dob AS raw_value FROM appointment_feed
  UNION ALL
  SELECT 'appointment_datetime', appointment_datetime FROM appointment_feed
)
SELECT column_name, raw_value, count(*) AS occurrences
FROM vals
WHERE raw_value IS NOT NULL
  AND trim(raw_value, {sql_text.WS}) NOT IN {sql_text.TOKENS}
  AND lower(trim(raw_value, {sql_text.WS})) <> 'unknown'
  AND {sql_text.parsed_date(sql_text.date_groups(sql_text.normalized_date('raw_value')))} IS NULL
GROUP BY column_name, raw_value
"""

REJECTED_QUARANTINE_SQL = with_silver(
    "SELECT batch_file, line_no, received_at, patient_name, date_of_birth, gender, appointment_datetime,"
    " doctor_name, specialty, location, reason, notes, follow_up FROM silver WHERE patient_name IS NULL"
)

DEDUP_VISITS_SQL = with_silver(
    """SELECT DISTINCT c.batch_file, c.line_no, s.batch_file AS kept_batch_file, s.line_no AS kept_line_no
FROM cleaned c JOIN silver s
  ON c.patient_name IS NOT DISTINCT FROM s.patient_name
 AND c.date_of_birth IS NOT DISTINCT FROM s.date_of_birth
 AND c.appointment_datetime IS NOT DISTINCT FROM s.appointment_datetime
WHERE NOT (c.batch_file = s.batch_file AND c.line_no = s.line_no)"""
)
