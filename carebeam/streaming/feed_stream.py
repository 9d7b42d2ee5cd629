"""Continuous ingestion of landed feed files with Structured Streaming.

Landed files are read by Spark's file source, whose checkpoint records which
files each micro-batch took, so a restarted query resumes after the last
committed batch.

* ``start_bronze_stream``: delivered lines already seen (copies, redelivered
  files) are dropped against keys kept in the state store, and the file sink
  commits each micro-batch exactly once.
* ``start_silver_stream``: rows are cleaned as in the batch silver layer,
  then aggregated by visit key in the state store, which keeps for ever
  (repeats can arrive years later) where the first row of every visit stands,
  not the row itself; within a micro-batch the first row in source order wins.
  Rows of visits first seen in a micro-batch are read from its files again and
  appended.
* ``start_workload_stream``: a streaming count per (doctor, day) over the
  silver output, without a watermark so late rows still count; the complete
  result replaces the result table after every micro-batch.

Seen keys outgrow an executor's memory, so a session that names no state store
gets the RocksDB one, which keeps them on disk.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carebeam.plans.bronze import normalize_null_tokens, to_bronze
from carebeam.plans.silver import clean_records
from carebeam.schemas import BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA, SOURCE_ORDER, VISIT_KEY
from carebeam.operators.store import VERSION_PREFIX, is_complete, move_folder, read_layer
from carebeam.session import run_timestamp

BATCH_COLUMN = "micro_batch"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session names one."""
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each delivered line to bronze once; lines seen before, as in redelivered files, add nothing.

    Seen (batch_file, line_no) keys live in the state store, partitioned by
    key; the file sink records each committed micro-batch in its log, so a
    replayed batch is never appended twice and readers see only committed
    files.
    """
    keep_state_on_disk(spark)
    arrivals = read_landing(spark, landing, files_per_batch)
    bronze = to_bronze(arrivals, run_timestamp()).withColumn("ingestion_date", F.localtimestamp())
    once = bronze.dropDuplicates(["batch_file", "line_no"])
    writer = once.writeStream.format("parquet").option("path", bronze_path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_bronze_stream_output(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Write one micro-batch's rows to its own folder, unless a finished write is already there.

    Rows go to an attempt folder that readers skip, which takes its final name
    once it is finished. A stop during the write thus leaves nothing readers
    see, and the batch replayed after a restart writes a new attempt; if the
    earlier one did finish, the replay adds nothing.
    """
    if not is_complete(df.sparkSession, folder):
        parent, name = folder.rsplit("/", 1)
        attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(attempt)
        move_folder(df.sparkSession, attempt, folder)


ARRIVAL, LANDED, ROW = "__arrival", "__landed", "__row"


def cleaned_rows(landed: DataFrame) -> DataFrame:
    """Silver columns of every landed row, its file and its place in that file."""
    placed = landed.withColumns({LANDED: F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    bronze = normalize_null_tokens(placed).withColumn("ingestion_date", F.localtimestamp())
    return clean_records(bronze, passed=[LANDED, ROW])


def landed_rows(spark: SparkSession, files: list[str]) -> DataFrame:
    """Cleaned rows of the given landed files."""
    # The source gives encoded addresses; a reader takes plain names, as patterns unless escaped.
    names = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file)) for file in files]
    return cleaned_rows(spark.read.schema(FEED_SCHEMA).parquet(*names))


def start_silver_stream(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned rows whose visit was never kept before to the silver table.

    A streaming aggregation per visit key keeps, in the state store, where the
    earliest row by (arrival, received_at, batch_file, line_no) stands and the
    latest arrival time; arrival is the micro-batch's timestamp, which a
    replayed batch reuses. In update mode each micro-batch emits the keys it
    touched; a key whose first row arrived in this very batch is new, any other
    key only saw a repeat and adds nothing. The rows of new keys are read from
    the micro-batch's files. Each batch has its own folder, written once, so a
    replay lands each row once.
    """
    keep_state_on_disk(spark)
    cleaned = cleaned_rows(read_landing(spark, landing, files_per_batch)).withColumn(ARRIVAL, F.current_timestamp())
    kept = cleaned.groupBy(*VISIT_KEY).agg(
        F.min(F.struct(ARRIVAL, *SOURCE_ORDER, LANDED, ROW)).alias("first"),
        F.max(ARRIVAL).alias("latest"),
    )

    def append_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.where(F.col(f"first.{ARRIVAL}") == F.col("latest")).select(f"first.{LANDED}", f"first.{ROW}").persist()
        # At most the files of one micro-batch.
        files = [r[0] for r in new.select(LANDED).distinct().collect()]
        if files:
            rows = landed_rows(session, files).join(new, [LANDED, ROW], "left_semi")
            write_batch_once(rows.drop(LANDED, ROW), f"{silver_path}/{BATCH_COLUMN}={batch_id}")
        new.unpersist()

    writer = kept.writeStream.outputMode("update").foreachBatch(append_new).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_silver_stream_output(spark: SparkSession, silver_path: str) -> DataFrame:
    full = T.StructType(SILVER_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(silver_path).drop(BATCH_COLUMN)


def start_workload_stream(
    spark: SparkSession,
    silver_path: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep (doctor_name, appointment_date, appointments) current over the silver stream."""
    full = T.StructType(SILVER_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    silver = spark.readStream.schema(full).parquet(silver_path)
    dated = silver.where(F.col("doctor_name").isNotNull() & F.col("appointment_datetime").isNotNull())
    counts = dated.groupBy("doctor_name", F.to_date("appointment_datetime").alias("appointment_date")).agg(
        F.count(F.lit(1)).alias("appointments")
    )

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{result_path}/{VERSION_PREFIX}{batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_result)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_workload(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest result of the workload stream."""
    return read_layer(spark, result_path)
