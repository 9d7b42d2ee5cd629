"""Incremental loading: only files not loaded before, resumable after a stop.

State under ``root``:

* ``silver/chunk=<id>``: silver rows added by one load step.
* ``doctors/chunk=<id>``: doctor pairs first seen in that step, with ids.
* ``ledger/chunk=<id>``: the files the step loaded. A step becomes visible
  only when its ledger entry is written, after its rows; readers list the
  committed chunks from the ledger and ignore any other folder. A stop
  before the ledger write leaves an uncommitted folder that is never read,
  and the next run loads those files again under a new chunk id.

A run cleans all new files at once: it keeps the first row of each visit in
source order and drops visits that an earlier run kept (null-safe anti-join on
the visit key). Since steps follow the order of arrival, this gives each step
the rows it would find by itself, with one pass over the feed and the loaded
visits for all of them. Loaded rows are never replaced, and the stored silver
equals a full reload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebeam.operators.dedup import null_safe_condition
from carebeam.operators.numbering import dense_number
from carebeam.operators.store import materialize
from carebeam.plans.bronze import to_bronze
from carebeam.plans.silver import to_silver
from carebeam.schemas import SILVER_SCHEMA, SOURCE_ORDER, VISIT_KEY
from carebeam.session import run_timestamp, scratch_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
DOCTOR_SCHEMA = T.StructType(
    [
        T.StructField("doctor_id", T.LongType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
    ]
)
FILES_PER_STEP = 16


def _committed(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` from chunks recorded in the ledger."""
    ledger = read_ledger(spark, root)
    chunks = [r.chunk for r in ledger.select("chunk").distinct().collect()]
    if not chunks:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{table}/chunk={c}" for c in chunks]
    return spark.read.schema(schema).parquet(*paths)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    full = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("chunk", T.StringType())])
    try:
        return spark.read.schema(full).parquet(f"{root}/ledger")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def read_loaded_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows of every committed step."""
    return _committed(spark, root, "silver", SILVER_SCHEMA)


def pending_files(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """(batch_file, received_at) of files not in the ledger, one row each."""
    files = feed.groupBy("batch_file").agg(F.min("received_at").alias("received_at"))
    return files.join(ledger.select("batch_file"), "batch_file", "left_anti")


def new_rows(feed: DataFrame, files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Silver rows of ``files`` whose visit is not in ``loaded``, with the step of their file."""
    rows = feed.join(files.select("batch_file"), "batch_file", "left_semi")
    candidates = to_silver(to_bronze(rows))
    known = loaded.select(*VISIT_KEY)
    same = null_safe_condition(candidates, known, VISIT_KEY)
    return candidates.join(known, same, "left_anti").join(files.select("batch_file", "step"), "batch_file")


def load_step(rows: DataFrame, files: DataFrame, root: str) -> None:
    """Add the new rows of the given files as one committed step."""
    spark = rows.sparkSession
    chunk = uuid.uuid4().hex
    rows.select(*SILVER_SCHEMA.names).write.mode("errorifexists").parquet(f"{root}/silver/chunk={chunk}")

    doctors = _committed(spark, root, "doctors", DOCTOR_SCHEMA)
    stored_fresh = spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/silver/chunk={chunk}")
    new_pairs = stored_fresh.groupBy("doctor_name", "specialty").agg(F.min(F.struct(*SOURCE_ORDER)).alias("first"))
    d = doctors.alias("d")
    n = new_pairs.alias("n")
    pair = F.col("n.doctor_name").eqNullSafe(F.col("d.doctor_name")) & F.col("n.specialty").eqNullSafe(F.col("d.specialty"))
    unseen = n.join(d, pair, "left_anti")
    top = doctors.agg(F.coalesce(F.max("doctor_id"), F.lit(0)).alias("top"))
    order = Window.orderBy(*[F.col(f"first.{c}") for c in SOURCE_ORDER], "doctor_name", "specialty")
    numbered = unseen.crossJoin(top).select(
        (F.col("top") + F.row_number().over(order)).cast("long").alias("doctor_id"), "doctor_name", "specialty"
    )
    numbered.write.mode("errorifexists").parquet(f"{root}/doctors/chunk={chunk}")

    entries = files.select("batch_file", "received_at", F.lit(run_timestamp()).cast("timestamp_ntz").alias("loaded_at"))
    entries.write.mode("errorifexists").parquet(f"{root}/ledger/chunk={chunk}")


def load_new_files(feed: DataFrame, root: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Load pending files in arrival order, ``files_per_step`` at a time; returns the stored silver.

    A run that stopped between steps is resumed by the next call.
    """
    spark = feed.sparkSession
    placed = dense_number(pending_files(feed, read_ledger(spark, root)), ["received_at", "batch_file"], "place")
    files = materialize(placed.withColumn("step", F.ceil(F.col("place") / files_per_step).cast("int")), "new-files")
    steps = files.agg(F.max("step")).first()[0] or 0
    if steps:
        path = scratch_path(spark, "new-rows")
        rows = new_rows(feed, files, read_loaded_silver(spark, root)).hint("rebalance", "step")
        rows.write.mode("errorifexists").partitionBy("step").parquet(path)
        stored = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, T.StructField("step", T.IntegerType())])).parquet(path)
    for step in range(1, steps + 1):
        load_step(stored.where(F.col("step") == step), files.where(F.col("step") == step), root)
    return read_loaded_silver(spark, root)
