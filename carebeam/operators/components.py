"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeam.operators.store import materialize


def _edges(frame: DataFrame, low, high) -> DataFrame:
    return frame.select(F.least(low, high).alias("a"), F.greatest(low, high).alias("b")).where("a < b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component`` for nodes that reach a smaller one.
    Every round hangs each node's larger neighbours, then its smaller ones,
    below its smallest neighbour, until only stars are left; that takes about
    as many rounds as the logarithm of the node count. Rounds are stored, so a
    lost executor never repeats earlier ones. Hubs are joined, not collected.
    """
    a, b = F.col("a"), F.col("b")
    stars = materialize(_edges(edges, a, b).distinct(), "component-edges")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if state == seen or not state[0]:
            return stars.select(b.alias("node"), a.alias("component"))
        seen = state
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy(a.alias("u")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        larger = both.where("b > a").join(smallest, a == F.col("u"))
        hung = _edges(larger, b, F.col("m")).distinct()
        lowest = hung.groupBy(b.alias("u")).agg(F.min("a").alias("m"))
        smaller = hung.join(lowest, b == F.col("u"))
        stars = materialize(
            _edges(smaller, a, F.col("m")).union(_edges(lowest, F.col("u"), F.col("m"))).distinct(), "component-edges"
        )
