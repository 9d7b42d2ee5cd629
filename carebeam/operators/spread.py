"""How many tasks rows are moved to when they are sorted there.

The session's number of shuffle partitions is one number for tables of every
size. A large table dealt over few tasks gives each more than its memory holds,
and what does not fit is written to disk and read again, often several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carebeam.operators.store import input_bytes

# Files are compressed; rows take ten to twenty times this room while they are sorted.
FILE_BYTES_PER_TASK = 8 * 2**20
# With more tasks, keeping track of what each sends to each costs more than sorting on disk.
MOST_TASKS = 10_000


def session_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorting_tasks(df: DataFrame) -> int:
    """Tasks for sorting all rows of ``df``: the session's number, or more if its files are large."""
    return max(session_tasks(df), min(MOST_TASKS, -(-input_bytes(df) // FILE_BYTES_PER_TASK)))


def moved_together(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in the same task, dealt over enough tasks to be sorted there."""
    tasks = sorting_tasks(df)
    # Without a number, Spark may still merge small tasks.
    return df.repartition(tasks, *keys) if tasks > session_tasks(df) else df.repartition(*keys)
