"""Ordered deduplication: keep the first row of each key group.

``keep_first`` uses ``row_number() == 1`` over a window partitioned by the
key. Spark plans that filter as a window group limit, which keeps one row per
key inside each map task *before* the shuffle, so a hot key (for example the
group of rows whose key columns are all null) sends at most one row per task
across the network. Window partitioning treats nulls as equal, which is the
required identity for keys.

That limit sorts all rows a task reads. Wide rows whose keys seldom repeat gain
nothing from it, and a task that reads a large file would sort them on disk;
``keep_first_stored`` moves such rows first and sorts them once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebeam.operators.spread import moved_together
from carebeam.operators.store import materialize

_RANK = "__carebeam_rank"
_SHARE = "__carebeam_share"

# Tasks that rows with the same incomplete key are spread over.
SHARES = 64


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (null equal to null): the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _incomplete(keys: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.col(k).isNull() for k in keys])


def first_in_share(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key, or for keys with a null the first rows of up to ``SHARES`` shares."""
    share = F.when(_incomplete(keys), F.pmod(F.xxhash64(*order), F.lit(SHARES))).otherwise(0)
    moved = moved_together(df.withColumn(_SHARE, share), *keys, _SHARE)
    return keep_first(moved, [*keys, _SHARE], order)


def keep_first_stored(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of ``keep_first``, for wide rows whose complete keys seldom repeat.

    A key with a null in it may stand on a large part of all rows. Those rows
    are dealt into shares, and the first of each share are compared once the
    shares are stored.
    """
    firsts = materialize(first_in_share(df, keys, order), "first-rows")
    rest = keep_first(firsts.where(_incomplete(keys)), keys, order)
    return firsts.where(~_incomplete(keys)).unionByName(rest).drop(_SHARE)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on every key column with null equal to null."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def dropped_rows(
    df: DataFrame,
    kept: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Rows of ``df`` whose key group kept another row, with the kept row's id.

    ``kept`` holds one row per key. The null-safe equi-join is planned as a
    hash or sort-merge join on the keys; adaptive execution splits a hot key.
    Output columns: ``row_id`` and ``kept_<row_id>`` for each id column.
    """
    left = df.select(*keys, *row_id).alias("l")
    right = kept.select(*keys, *[F.col(c).alias(f"kept_{c}") for c in row_id]).alias("r")
    cond = None
    for k in keys:
        term = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = term if cond is None else cond & term
    same = None
    for c in row_id:
        term = F.col(f"l.{c}").eqNullSafe(F.col(f"r.kept_{c}"))
        same = term if same is None else same & term
    joined = left.join(right, cond, "inner").where(~same)
    return joined.select(*[F.col(f"l.{c}") for c in row_id], *[F.col(f"r.kept_{c}") for c in row_id]).distinct()
