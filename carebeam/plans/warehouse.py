"""Publishing gold as three typed, constrained warehouse tables.

Spark's file tables accept no primary or foreign keys, so the constraints are
checked as Spark jobs before anything is written: if a key is null or
repeated, or a fact points at a missing parent, the job fails and the target
tables stay as they were. Then parents are written before the fact table,
each by full refresh: the rows go to a new version folder and the catalog
table is pointed at it. Three catalog tables cannot be replaced in one
transaction; a failure between the writes leaves earlier tables new and later
ones old, and a rerun repairs that. ``releases.py`` publishes all three at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.store import new_version
from carebeam.operators.checks import column_audit, key_violations, orphan_keys, union_all
from carebeam.plans.gold import Gold, gold_from_feed, published_patients
from carebeam.plans.sql_text import with_silver
from carebeam.schemas import WAREHOUSE_FOREIGN_KEYS, WAREHOUSE_TABLES, text_limits
from carebeam.session import lake_dir

DATABASE_CONF = "carebeam.warehouse.database"
DEFAULT_DATABASE = "clinic_warehouse"


def cut_text(df: DataFrame, table: str) -> DataFrame:
    """Cut text longer than the table's declared lengths."""
    limits = text_limits(table)
    return df.withColumns({name: F.substring(F.col(name), 1, n) for name, n in limits.items() if name in df.columns})


@dataclass
class Published:
    """The rows of the three warehouse tables, before and after cutting text."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    raw: dict[str, DataFrame]


def to_published(gold: Gold) -> Published:
    """Warehouse rows from gold: one patient per key, text cut to declared lengths."""
    return published_from(gold.silver, gold.doctors, gold.facts)


def published_from(silver: DataFrame, doctors: DataFrame, facts: DataFrame) -> Published:
    """Warehouse rows from stored silver and the gold doctors and facts."""
    raw = {
        "patients": published_patients(silver),
        "doctors": doctors.select("doctor_id", "doctor_name", "specialty"),
        "appointments": facts.select(*[c for c, _, _ in WAREHOUSE_TABLES["appointments"]]),
    }
    return Published(
        patients=cut_text(raw["patients"], "patients"),
        doctors=cut_text(raw["doctors"], "doctors"),
        appointments=cut_text(raw["appointments"], "appointments"),
        raw=raw,
    )


def report_facts(gold: Gold) -> DataFrame:
    """Published fact rows with the published attributes of their doctor and patient.

    A fact's keys were computed from its own doctor name, specialty, patient
    name and birth date, so the published dimension rows for those keys carry
    exactly these values (cut to the declared lengths). Reports read them here
    instead of joining the fact table back to the dimensions.
    """
    cols = gold.keyed.select(
        "patient_id",
        "doctor_id",
        "appointment_datetime",
        "location",
        "reason",
        "notes",
        "follow_up",
        "doctor_name",
        "specialty",
        "patient_name",
        "date_of_birth",
    )
    cols = cut_text(cols, "appointments")
    cols = cut_text(cols, "doctors")
    return cols.withColumn("patient_name", F.substring("patient_name", 1, text_limits("patients")["patient_name"]))


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys of the three tables."""
    keys = {name: next(c for c, _, k in cols if k) for name, cols in WAREHOUSE_TABLES.items()}
    return union_all([key_violations(tables[name], key, f"gold_{name}") for name, key in keys.items()])


def orphan_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts whose non-null patient or doctor key has no parent row."""
    facts = tables["appointments"]
    return union_all(
        [orphan_keys(facts, "appointment_id", tables[parent], column) for column, parent in WAREHOUSE_FOREIGN_KEYS.items()]
    )


def database_name(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, DEFAULT_DATABASE)


def _ddl(columns) -> str:
    return ", ".join(f"{name} {_ddl_type(t)}" + (" NOT NULL" if key else "") for name, t, key in columns)


def _ddl_type(sql_type: str) -> str:
    return "TIMESTAMP_NTZ" if sql_type == "TIMESTAMP" else sql_type


class PublishCheckFailed(RuntimeError):
    pass


def require_sound_keys(tables: dict[str, DataFrame]) -> None:
    """Raise if a primary key is null or repeated, or a fact has no parent row."""
    problems = key_checks(tables).limit(5).collect() + orphan_checks(tables).limit(5).collect()
    if problems:
        raise PublishCheckFailed(f"warehouse not written; constraint violations: {problems}")


def publish(published: Published, root: str, database: str | None = None) -> dict[str, DataFrame]:
    """Check keys, then replace the three warehouse tables, parents first.

    Each table's rows are written as a new version folder, then the catalog
    table is created on it (first run) or pointed at it; earlier versions stay
    on storage. Returns the published tables read from the catalog.
    """
    spark = published.appointments.sparkSession
    database = database or database_name(spark)
    tables = {"patients": published.patients, "doctors": published.doctors, "appointments": published.appointments}
    require_sound_keys(tables)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    for table in ("patients", "doctors", "appointments"):
        columns = WAREHOUSE_TABLES[table]
        version = new_version(f"{root}/warehouse/{table}")
        tables[table].select(*[c for c, _, _ in columns]).write.mode("errorifexists").parquet(version)
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.sql(f"CREATE TABLE {name} ({_ddl(columns)}) USING parquet LOCATION '{version}'")
    return {t: spark.table(f"{database}.{t}") for t in WAREHOUSE_TABLES}


# Jobs over a folder of landed tables.


def published_from_feed(spark: SparkSession, folder: str) -> Published:
    return to_published(gold_from_feed(spark, folder))


def warehouse_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the landed feed and publish it; returns the appointments table."""
    published = published_from_feed(spark, folder)
    return publish(published, lake_dir(spark))["appointments"]


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    gold = gold_from_feed(spark, folder)
    tables = {"patients": gold.patients, "doctors": gold.doctors, "appointments": gold.facts}
    return key_checks(tables)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    gold = gold_from_feed(spark, folder)
    tables = {"patients": gold.patients, "doctors": gold.doctors, "appointments": gold.facts}
    return orphan_checks(tables)


def table_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    published = published_from_feed(spark, folder)
    return column_audit(published.raw, WAREHOUSE_TABLES)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each published table."""
    published = published_from_feed(spark, folder)
    tables = {"patients": published.patients, "doctors": published.doctors, "appointments": published.appointments}
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


# DuckDB statements stating what the jobs above return, for checking them.

TABLE_COUNTS_SQL = with_silver(
    """SELECT table_name, row_count FROM (VALUES
  ('patients', (SELECT count(*) FROM published_patients)),
  ('doctors', (SELECT count(*) FROM doctors)),
  ('appointments', (SELECT count(*) FROM facts))) AS t(table_name, row_count)"""
)

PRIMARY_KEY_VIOLATIONS_SQL = with_silver(
    """SELECT 'gold_patients' AS table_name, patient_id AS key_value, count(*) AS occurrences
FROM (SELECT DISTINCT patient_id, patient_name, date_of_birth, gender FROM facts)
GROUP BY patient_id HAVING count(*) > 1 OR patient_id IS NULL
UNION ALL
SELECT 'gold_doctors', CAST(doctor_id AS VARCHAR), count(*) FROM doctors GROUP BY doctor_id HAVING count(*) > 1 OR doctor_id IS NULL
UNION ALL
SELECT 'gold_appointments', CAST(appointment_id AS VARCHAR), count(*) FROM numbered
GROUP BY appointment_id HAVING count(*) > 1 OR appointment_id IS NULL"""
)

FOREIGN_KEY_ORPHANS_SQL = with_silver(
    """SELECT appointment_id, 'patient_id' AS fk_column, patient_id AS fk_value FROM numbered
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM facts)
UNION ALL
SELECT appointment_id, 'doctor_id', CAST(doctor_id AS VARCHAR) FROM numbered
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)"""
)

WAREHOUSE_PUBLISH_SQL = with_silver(
    """SELECT appointment_id, patient_id, doctor_id, appointment_datetime, substr(location, 1, 200) AS location,
  substr(reason, 1, 200) AS reason, substr(notes, 1, 500) AS notes, follow_up
FROM numbered"""
)


def _audit_sql() -> str:
    sources = {
        "patients": "(SELECT patient_id, patient_name, date_of_birth, gender FROM (SELECT *, row_number() OVER "
        "(PARTITION BY patient_id ORDER BY received_at, batch_file, line_no) AS rn FROM facts) WHERE rn = 1)",
        "doctors": "doctors",
        "appointments": "numbered",
    }
    parts = []
    for table, columns in WAREHOUSE_TABLES.items():
        for name, sql_type, is_key in columns:
            n = text_limits(table).get(name)
            over = f"count_if(length({name}) > {n})" if n else "CAST(0 AS BIGINT)"
            longest = f"CAST(max(length({name})) AS INTEGER)" if n else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{sql_type.lower()}' AS data_type, "
                f"{'false' if is_key else 'true'} AS nullable, {'true' if is_key else 'false'} AS is_key, "
                f"count_if({name} IS NULL) AS null_count, {over} AS over_length_count, {longest} AS max_length "
                f"FROM {sources[table]}"
            )
    return with_silver("\nUNION ALL\n".join(parts))


TABLE_CONTRACT_AUDIT_SQL = _audit_sql()
