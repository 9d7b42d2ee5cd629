"""Publishing patients, doctors and appointments as one release.

Readers see the three tables of one release, never a mixture. Each release
writes its tables to folders of its own; then the keys of the stored rows are
checked, and last a ledger entry names the release. Readers follow the newest
finished ledger entry, so that one small write switches all three tables:

* A stop before that write leaves readers on the earlier release. Tables of a
  stopped run are never read; the next run writes new ones.
* A release that fails a check gets no ledger entry.
* Folders of earlier releases stay, so reading that has begun ends on the
  release it began with.

One run publishes at a time. Should two overlap, readers still find the tables
of one of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.checks import union_all
from carebeam.operators.store import COMPRESSION, finished_parts
from carebeam.plans.warehouse import Published, require_sound_keys
from carebeam.schemas import WAREHOUSE_TABLES


@dataclass
class Release:
    """The published tables of one release, by name."""

    number: int
    tables: dict[str, DataFrame]

    def create_views(self) -> None:
        """Make the tables readable in SQL, as temporary views of this session."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """(table_name, release, row_count) for each table."""
        return union_all(
            [
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(self.number).alias("release"), "row_count"
                )
                for name, df in self.tables.items()
            ]
        )


def _read(spark: SparkSession, root: str, part: str) -> Release:
    number = int(part.removeprefix("release=").split("-")[0])
    return Release(number, {name: spark.read.parquet(f"{root}/{name}/{part}") for name in WAREHOUSE_TABLES})


def current_release(spark: SparkSession, root: str) -> Release | None:
    """The release that readers see now, or None before the first one."""
    parts = finished_parts(spark, f"{root}/ledger")
    return _read(spark, root, parts[-1]) if parts else None


def publish_release(published: Published, root: str) -> Release:
    """Write the three tables under ``root`` and switch readers to them together.

    Raises PublishCheckFailed, and leaves readers where they are, if a key is
    null or repeated or a fact points at a missing parent.
    """
    spark = published.patients.sparkSession
    earlier = current_release(spark, root)
    part = f"release={earlier.number + 1 if earlier else 1:010d}-{uuid.uuid4().hex}"
    for name, columns in WAREHOUSE_TABLES.items():
        rows = getattr(published, name).select(*[c for c, _, _ in columns])
        rows.write.mode("errorifexists").parquet(f"{root}/{name}/{part}", compression=COMPRESSION)
    release = _read(spark, root, part)
    require_sound_keys(release.tables)
    release.row_counts().coalesce(1).write.mode("errorifexists").parquet(f"{root}/ledger/{part}")
    return release
