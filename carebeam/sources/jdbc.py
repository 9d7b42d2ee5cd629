"""Loading the published warehouse tables into an external database over JDBC.

Order matters for databases that enforce the foreign keys: existing rows are
deleted child table first, over one connection opened on the Spark driver,
then parents are appended before the fact table. Appends run in parallel
from the executors, in batches, with the connection count capped by
``num_partitions``. The constraint checks run before anything is deleted,
so a failed check leaves the target as it was. The delete and the appends
are separate transactions: a failure during the appends leaves the target
partly loaded until the next run replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.plans.warehouse import PublishCheckFailed, key_checks, orphan_checks

PARENTS_FIRST = ("patients", "doctors", "appointments")


def _delete_rows(spark: SparkSession, url: str, properties: Mapping[str, str], tables: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for table in tables:
            stmt.executeUpdate(f"DELETE FROM {table}")
        conn.commit()
    finally:
        conn.close()


def load_over_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> DataFrame:
    """Replace the rows of the three target tables; returns (table_name, rows_written)."""
    spark = tables["appointments"].sparkSession
    problems = key_checks(dict(tables)).limit(5).collect() + orphan_checks(dict(tables)).limit(5).collect()
    if problems:
        raise PublishCheckFailed(f"target not touched; constraint violations: {problems}")
    _delete_rows(spark, url, properties, list(reversed(PARENTS_FIRST)))
    written = []
    for name in PARENTS_FIRST:
        df = tables[name]
        count = df.count()
        (
            df.coalesce(num_partitions)
            .write.mode("append")
            .option("batchsize", batch_size)
            .option("numPartitions", num_partitions)
            .jdbc(url, name, properties=dict(properties))
        )
        written.append((name, count))
    return spark.createDataFrame(written, "table_name string, rows_written long").select(
        "table_name", F.col("rows_written")
    )
