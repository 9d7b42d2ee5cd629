"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local folders on a cluster: intermediate tables go
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``, and
layers under ``carebeam.lake.dir`` when it is set, else inside that same
checkpoint folder. Only a local-mode session with neither set gets a fresh
temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "carebeam.lake.dir"

# Settings the jobs rely on; a cluster's own settings for these win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "carebeam",
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with adaptive execution and UTC time, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A local-mode session without one gets a fresh temporary folder; any other
    session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        named = tempfile.mkdtemp(prefix="carebeam-checkpoint-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the stored layers."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for an intermediate table, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/scratch/{name}-{uuid.uuid4().hex}"


def run_timestamp() -> dt.datetime:
    """One timestamp for the whole run, in UTC without a zone, to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
