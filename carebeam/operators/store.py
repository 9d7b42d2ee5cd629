"""Writing intermediate and layer tables to shared storage.

Nothing is ever deleted. A stored layer is a folder of versions: each write
adds ``v=<time>-<id>`` beside the earlier ones, and readers take the latest
version that finished (the one with a ``_SUCCESS`` marker). A rerun thus
replaces what every reader sees, while the files of earlier runs stay where
they are until the owner of the storage expires them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carebeam.session import scratch_path

VERSION_PREFIX = "v="
# Takes less room than the default and is read as fast.
COMPRESSION = "zstd"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: later jobs read fixed files, so a lost executor
    cannot recompute a different layout, and the work above is done once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder under ``path``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def input_bytes(df: DataFrame) -> int:
    """Size of all files that ``df`` is read from; 0 if it comes from elsewhere."""
    total = 0
    for name in df.inputFiles():
        path, fs = _fs(df.sparkSession, name)
        total += fs.getFileStatus(path).getLen()
    return total


def move_folder(spark: SparkSession, made: str, final: str) -> None:
    """Give a finished folder its final name, in one step of the file system."""
    source, fs = _fs(spark, made)
    target, _ = _fs(spark, final)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot move {made} to {final}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a finished write (``_SUCCESS`` marker) exists at ``path``."""
    marker, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def finished_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write finished, in order; none without ``path``."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    return [name for name in names if is_complete(spark, f"{path.rstrip('/')}/{name}")]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest finished version folder of a layer, or None."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX) and is_complete(spark, f"{path.rstrip('/')}/{name}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def write_layer(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Store a new version of the layer at ``path`` and return it read back.

    With ``schema``, the frame is first checked against the declared schema
    and cast to it, so the files carry exactly the declared types.
    """
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"layer is missing columns {missing}")
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    version = new_version(path)
    df.write.mode("errorifexists").parquet(version, compression=COMPRESSION)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the latest version of a stored layer; a missing layer is an error."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored layer at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def has_layer(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None
