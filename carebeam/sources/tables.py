"""Reading the landed tables from a folder of Parquet files.

Each landed table is ``<folder>/<name>.parquet``. Reads declare their schema
where the layout is ours, so no inference pass runs over the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carebeam.schemas import FEED_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def input_fingerprint(df: DataFrame) -> str:
    """A digest of the paths, sizes and modification times of the files behind a scan.

    Any change to the input files gives a new digest, so tables stored under
    it are never read for changed input.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{name}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.md5("\n".join(parts).encode("utf-8")).hexdigest()


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered appointment records, one row per CSV record (copies included)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "appointment_feed"))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of delivered CSV text files."""
    return read_table(spark, folder, "feed_lines")


def read_patient_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_master")


def read_doctor_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doctor_master")
