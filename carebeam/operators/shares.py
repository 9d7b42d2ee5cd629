"""Group counts with shares, and top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_share(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """(key, count, share) with null as its own group; shares sum to 1.

    The total is a one-row aggregate joined to the grouped counts, not a
    window over all groups, so no step gathers the groups into one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(total).select(
        key, count_name, (F.col(count_name) / F.col("__total")).alias("share")
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Planned as a window group limit: each task keeps its own top ``k`` per
    group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
