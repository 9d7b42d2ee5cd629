"""Exact nearest neighbours by inner product, with a table of pivot distances.

Distances from every vector to a few pivots are computed once. By the triangle
inequality the distance of a query and a candidate is at least the largest
difference of their distances to any pivot, which bounds their inner product
from above. A query reads the candidates in order of that bound and stops when
none left can reach its k-th best score, so the result is exact.

Queries and candidates meet in blocks of fixed size, each pair of blocks in
one task; only each block's k best per query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.llm.texts import record_batch
from carebeam.sources.tables import read_table

PIVOTS = 32
PIVOT_SAMPLE = 2000
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024
FIRST_READ = 64

BLOCK = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("to_pivots", pa.binary()), ("width", pa.int32())])
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def usable_vectors(table: DataFrame) -> DataFrame:
    """Id and components as whole 256ths, without vectors holding null, NaN or infinity."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col("vec_id").cast("long"), "embedding")
        .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0))
        .where(finite)
        .select("vec_id", F.transform(parts, lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    )


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> dict[int, np.ndarray]:
    """Pivots far from each other for each vector width, from a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    chosen = {}
    for width in {len(r.vector) for r in rows}:
        some = np.array([r.vector for r in rows if len(r.vector) == width], np.float64)
        picks, gap = [0], np.full(len(some), np.inf)
        while len(picks) < min(pivots, len(some)):
            gap = np.minimum(gap, np.linalg.norm(some - some[picks[-1]], axis=1))
            picks.append(int(gap.argmax()))
        chosen[width] = some[picks]
    return chosen


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _blocks(vectors: DataFrame, rows: int, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` packed into blocks of about ``rows``, with their pivot distances."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, parts = zip(*waiting.pop(width))
            table = np.array(parts, np.int64)
            far = _distances(table.astype(np.float64), pivots.get(width, np.zeros((1, width))))
            return record_batch(BLOCK, [np.array(ids, np.int64).tobytes()], [table.tobytes()], [far.tobytes()], [width])

        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(len(row[1]), []).append(row)
                if len(waiting[len(row[1])]) == rows:
                    yield block(len(row[1]))
        for width in sorted(waiting):
            yield block(width)

    count = vectors.count()
    return vectors.repartition(max(1, -(-count // rows))).mapInArrow(
        pack, "ids binary, vectors binary, to_pivots binary, width int"
    )


def best_of_block(
    query: np.ndarray, query_far: np.ndarray, vectors: np.ndarray, far: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest inner products among a block and their ids, ties to smaller ids."""
    closest = np.abs(far - query_far).max(axis=1)
    bound = ((query.astype(np.float64) ** 2).sum() + (vectors.astype(np.float64) ** 2).sum(axis=1) - closest**2) / 2
    bound += 1e-9 * np.abs(bound) + 1e-3
    order = np.argsort(-bound, kind="stable")
    best_ids, best = ids[:0], np.zeros(0, np.int64)
    at, size = 0, FIRST_READ
    while at < len(order) and (len(best) < k or bound[order[at]] >= best[k - 1]):
        read = order[at : at + size]
        best = np.concatenate([best, vectors[read] @ query])
        best_ids = np.concatenate([best_ids, ids[read]])
        first = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[first], best_ids[first]
        at, size = at + size, 2 * size
    return best_ids, best


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` candidates of highest inner product, ranked from 1.

    Both tables need ``vec_id`` and ``embedding``; components count as
    floor(256 * x). A query skips candidates of its own id and compares only
    with vectors of its width. Vectors that are null, empty or hold a null or
    non-finite component take no part. Ties go to the smaller id; with fewer
    than ``k`` candidates all are returned.
    """
    found, wanted = usable_vectors(candidates), usable_vectors(queries)
    pivots = choose_pivots(found)
    pairs = (
        _blocks(wanted, QUERY_BLOCK, pivots)
        .toDF("q_ids", "q_vectors", "q_far", "q_width")
        .crossJoin(_blocks(found, CANDIDATE_BLOCK, pivots))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if row["q_width"] != width:
                    continue
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                wanted = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, width)
                far = np.frombuffer(row["to_pivots"]).reshape(len(ids), -1)
                for query_id, query, query_far in zip(q_ids, wanted, np.frombuffer(row["q_far"]).reshape(len(q_ids), -1)):
                    own = np.flatnonzero(ids == query_id)
                    near, scores = best_of_block(query, query_far, vectors, far, ids, k + len(own))
                    other = near != query_id
                    near, scores = near[other][:k], scores[other][:k]
                    yield record_batch(FOUND, np.full(len(near), query_id), near, scores)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, to judge an index by."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)
