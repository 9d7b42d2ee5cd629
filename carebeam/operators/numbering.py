"""Dense row numbers 1..n in a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Instead
the rows are range-partitioned on the ordering columns (Spark samples the keys
to balance the ranges, so a hot value of a leading column is spread as long
as the full ordering key is unique), sorted within each range, and given a
position inside their partition. The positions are written once to the
shared checkpoint folder so that the count per partition and the numbering
read the same layout; then each partition's offset — a table with one row per
partition, a size bounded by the partition count — is added to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebeam.operators.spread import sorting_tasks
from carebeam.operators.store import materialize

_PART = "__carebeam_part"
_POS = "__carebeam_pos"


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def dense_number(df: DataFrame, order: Sequence[str | Column], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering all rows 1..n by ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; give a
    unique ordering key for ids that do not depend on partitioning.
    """
    cols = _order(order)
    placed = (
        df.repartitionByRange(sorting_tasks(df), *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    placed = materialize(placed, "numbering")
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("base"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, "base", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = placed.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col("offset") + (F.col(_POS) - F.col("base")) + 1).cast("long")
    )
    return numbered.drop(_PART, _POS, "base", "offset")


def first_seen_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    """One row per distinct ``keys`` (null equal to null), numbered 1, 2, ... by its earliest ``order``.

    For dimensions with a bounded number of distinct keys (doctors, sites):
    partial aggregation reduces the input to one row per key group per task
    before anything moves, and only those groups — never the input rows —
    meet in the single task that numbers them. The numbering is a pure
    function of the data, so recomputing it gives the same ids.
    """
    first = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("__first"))
    w = Window.orderBy(*[F.col(f"__first.{c}").asc_nulls_first() for c in order], *[F.col(k).asc_nulls_first() for k in keys])
    return first.select(F.row_number().over(w).cast("long").alias(id_col), *keys)
