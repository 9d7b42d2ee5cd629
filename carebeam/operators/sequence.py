"""Neighbours in a per-group order without per-group windows.

``Window.partitionBy(group).orderBy(t)`` sends every row of a group to one
task, so a group holding a large share of all rows becomes one long task.
Here rows are numbered 1..n by (group, t) with the range-partitioned
``dense_number`` — a hot group is spread over many ranges because t varies
inside it — and a row's neighbour is the row numbered one apart, found with
an equi-join on that unique number, which has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeam.operators.numbering import dense_number

_SEQ = "__seq"


def with_previous(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Each row with ``out``: the ``order`` value of the preceding row of its group (null for the first).

    Rows with equal ``order`` in a group are placed one after another, so
    their difference is zero.
    """
    numbered = dense_number(df, [group, order], _SEQ)
    before = numbered.select((F.col(_SEQ) + 1).alias(_SEQ), F.col(group).alias("__g"), F.col(order).alias("__v"))
    joined = numbered.join(before, _SEQ, "left")
    same = F.col("__g").eqNullSafe(F.col(group))
    return joined.withColumn(out, F.when(same, F.col("__v"))).drop(_SEQ, "__g", "__v")


def next_distinct(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """One row per distinct (group, order) with ``out``: the next larger ``order`` value in the group."""
    pairs = df.where(F.col(order).isNotNull()).groupBy(group, order).agg(F.count(F.lit(1)).alias("__n")).drop("__n")
    numbered = dense_number(pairs, [group, order], _SEQ)
    after = numbered.select((F.col(_SEQ) - 1).alias(_SEQ), F.col(group).alias("__g"), F.col(order).alias("__v"))
    joined = numbered.join(after, _SEQ, "left")
    same = F.col("__g").eqNullSafe(F.col(group))
    return joined.select(group, order, F.when(same, F.col("__v")).alias(out))
