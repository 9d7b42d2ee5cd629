"""Linking documents whose word shingles overlap, with an exact prefix-tree join.

Each document is its set of five-word shingles. Two documents link when the
sets' Jaccard similarity reaches the threshold; links are followed to groups.

1. A linked document shares most of its shingles with another one, so also
   most of those with the lowest hashes. Only documents for which that holds
   are looked at further. This is a bound, not a guess: no link is lost.
2. Equal sets become one class. Linked classes share a shingle among the first
   few of each in any common order. Frequent shingles come last in it, so few
   classes share such a key. The smallest class with a key names the block in
   which all classes with that key meet; a class can be in several blocks.
3. The sets of a block form a prefix tree. A set is compared with all others in
   one walk that adds up overlaps along shared paths and leaves every branch
   whose remaining length cannot reach the threshold. Large blocks are cut
   into tiles, and each pair of tiles is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.components import connected_components
from carebeam.llm.shared_keys import HELD, among, gram_hashes, held_keys, key_hashes
from carebeam.llm.texts import as_bytes, record_batch, words
from carebeam.operators.store import materialize
from carebeam.sources.tables import read_table

SHINGLE = 5
# Similarity as a percentage, so that thresholds are exact in whole numbers.
SIMILAR = 80

# Of a set's lowest hashes, the share that linked sets may differ in and MARGIN percent
# more are looked up in other sets; sets below SMALL_SET give all.
MARGIN, SMALL_SET = 10, 40
# Shingles taken last when choosing keys. Any list gives the same result.
FREQUENT_SHINGLES = 1 << 16
# Shingles per tile of a large block: what one task holds.
TILE_SHINGLES = 200_000


def shingle_set(text: bytes | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's shingles; a shorter text is one shingle."""
    found = key_hashes(words(text and text.lower()))
    return np.unique(gram_hashes(found, min(shingle, len(found)) or 1))


def _looked_up(size: int, similar: int) -> int:
    return size if size < SMALL_SET else -(-(100 - similar + min(MARGIN, similar)) * size // 100)


def _least_held(size: int, similar: int) -> int:
    """How many looked-up shingles a set with a link holds in common at least.

    With ``s`` shared shingles, ``a`` and ``b`` others on either side and a
    share ``f`` looked up, at least f * s - (1 - f) * max(a, b) of the shared
    ones are among the lowest of both. That is smallest when the set itself
    has all the others; what is left then is the margin.
    """
    return 1 if size < SMALL_SET else max(1, min(MARGIN, similar) * size // 100)


class PrefixTree:
    """Sets of ranked elements, sharing the nodes of their common beginnings.

    Nodes are kept level by level. A node stands for a stretch of elements and
    knows the smallest size and the longest path of the sets below it.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, elements: int, similar: int = SIMILAR) -> None:
        """``paths`` are the sets' ranked elements below ``elements``; ``sizes`` count all."""
        self.similar, self.sizes = similar, sizes
        order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        rows = [paths[i] for i in order]
        totals = sizes[order]
        lengths = np.array([len(r) for r in rows])
        common = np.zeros(len(rows) + 1, np.int64)
        for i in range(1, len(rows)):
            n = min(lengths[i - 1], lengths[i])
            differ = rows[i - 1][:n] != rows[i][:n]
            common[i] = differ.argmax() if differ.any() else n
        # Marks of the elements looked for; the last one stands for none.
        self.inside = np.zeros(elements + 1, np.int32)
        self.found = np.zeros(len(rows), bool)
        self.place, self.depth = np.zeros((2, len(rows)), np.int64)
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.open: list[np.ndarray] = []
        waiting = [(0, len(rows), 0, 0)]
        while waiting:
            parts, nodes, below = [], [], []
            for at, (low, high, depth, parent) in enumerate(waiting):
                end = int(lengths[low] if high - low == 1 else common[low + 1 : high].min())
                parts.append(rows[low][depth:end] if end > depth else np.array([elements]))
                # Equal paths differ in elements of their own, so each gets a leaf.
                leaf = order[low] if lengths[low] == end else -1
                last = int(rows[low][end - 1]) if end else -1
                nodes.append((parent, end, last, totals[low:high].min(), lengths[low:high].max(), leaf))
                first = low + (leaf >= 0)
                if first < high:
                    cuts = first + 1 + np.flatnonzero(common[first + 1 : high] == end)
                    edges = [first, *cuts.tolist(), high]
                    below += [(x, y, end, at) for x, y in zip(edges, edges[1:])]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            self.levels.append((np.concatenate(parts), starts, *np.array(nodes, np.int64).T))
            self.open.append(np.array([high - low for low, high, _, _ in waiting]))
            leaves = self.levels[-1][-1]
            self.place[leaves[leaves >= 0]] = np.flatnonzero(leaves >= 0)
            self.depth[leaves[leaves >= 0]] = len(self.levels) - 1
            waiting = below

    def leave_out(self, leaf: int) -> None:
        """Stop finding a set; branches without sets left to find are never entered again."""
        self.found[leaf] = True
        at = self.place[leaf]
        for level in range(self.depth[leaf], -1, -1):
            self.open[level][at] -= 1
            at = self.levels[level][2][at]

    def similar_to(self, members: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the sets still to find that are similar to a set of ``size``.

        ``members`` are its elements that other sets have too.
        """
        self.inside[members] = 1
        upto = np.concatenate([[0], np.cumsum(self.inside)])
        near = [np.zeros(0, np.int64)]
        enough = lambda shared, other: (100 + self.similar) * shared >= self.similar * (size + other)
        above, alive = np.zeros(1, np.int64), np.ones(1, bool)
        for (path, starts, parent, end, last, shortest, longest, leaf), left in zip(self.levels, self.open):
            at = np.flatnonzero(alive[parent] & (left > 0))
            if not len(at):
                break
            lengths = np.append(starts[1:], len(path))[at] - starts[at]
            total = int(lengths.sum())
            if 6 * total > len(path):
                own = np.add.reduceat(self.inside[path], starts)[at]
            else:
                begins = np.cumsum(lengths) - lengths
                own = np.add.reduceat(self.inside[path[np.arange(total) + np.repeat(starts[at] - begins, lengths)]], begins)
            overlap = above[parent[at]] + own
            hits = leaf[at][(leaf[at] >= 0) & enough(overlap, self.sizes[leaf[at]])]
            near.append(hits[~self.found[hits]])
            rest = np.minimum(len(members) - upto[last[at] + 1], longest[at] - end[at])
            above, alive = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
            above[at], alive[at] = overlap, enough(overlap + rest, shortest[at])
        self.inside[members] = 0
        return np.concatenate(near)


def linked_groups(
    ids: np.ndarray, sets: list[np.ndarray], similar: int = SIMILAR, side: np.ndarray | None = None
) -> np.ndarray:
    """For each set the smallest id that its links lead to.

    With ``side`` (0 or 1 for each set) only links between the sides count.
    Groups are explored set by set; each search looks only for sets not yet
    reached, so a dense group costs little more than its number of sets.
    """
    sizes = np.array([len(s) for s in sets])
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    # Elements of a single set count in its size only; ranks put them last.
    repeated = int((counts > 1).sum())
    ranked = [np.sort(part) for part in np.split(rank[inverse], np.cumsum(sizes)[:-1])]
    ranked = [part[: np.searchsorted(part, repeated)] for part in ranked]
    parts = [np.arange(len(sets))] if side is None else [np.flatnonzero(side == x) for x in (0, 1)]
    trees = [PrefixTree([ranked[i] for i in part], sizes[part], repeated, similar) for part in parts]
    own = np.zeros(len(sets), np.int64) if side is None else side
    place = np.zeros(len(sets), np.int64)
    for part in parts:
        place[part] = np.arange(len(part))
    group = np.full(len(sets), -1, np.int64)
    for first in np.argsort(ids, kind="stable").tolist():
        if group[first] >= 0:
            continue
        waiting = [first]
        group[first] = ids[first]
        trees[own[first]].leave_out(place[first])
        while waiting:
            i = waiting.pop()
            other = len(trees) - 1 - own[i]
            near = trees[other].similar_to(ranked[i], int(sizes[i]))
            for j in near.tolist():
                trees[other].leave_out(j)
            group[parts[other][near]] = ids[first]
            waiting += parts[other][near].tolist()
    return group


SETS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),
        ("shingles", pa.binary()),
    ]
)


def _candidate_sets(texts: DataFrame, shingle: int, similar: int) -> DataFrame:
    """Sets of the documents that can have a link, with a digest of each set."""

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(t, shingle) for t in as_bytes(batch.column(1)))
            yield record_batch(HELD, batch.column(0), [s[: _looked_up(len(s), similar)].tobytes() for s in sets])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for doc_id, text, held in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                found = shingle_set(text, shingle)
                shared = np.unique(np.frombuffer(held, np.uint64))
                if len(shared) >= _least_held(len(found), similar):
                    raw = found.tobytes()
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(raw), raw))
            yield record_batch(SETS, *(zip(*rows) if rows else [[]] * 4))

    held = held_keys(texts.mapInArrow(lowest, "owner long, keys binary"))
    found = texts.join(held.withColumnRenamed("owner", "doc_id"), "doc_id").mapInArrow(
        choose, "doc_id long, size long, digest binary, shingles binary"
    )
    return materialize(found, "shingle-sets")


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """The most frequent shingles, as far as batches see them repeated; a bounded list."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64), return_counts=True)
            often = counts > 2
            yield record_batch(pa.schema([("key", pa.int64()), ("n", pa.int64())]), keys[often].view(np.int64), counts[often])

    counted = sets.select("shingles").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "key").limit(FREQUENT_SHINGLES).select("key").toPandas()
    return np.sort(rows["key"].to_numpy(np.int64).view(np.uint64))


def _blocks(classes: DataFrame, similar: int) -> DataFrame:
    """Classes (``class``) with each ``block`` they belong to, for classes that share keys."""
    frequent = classes.sparkSession.sparkContext.broadcast(_frequent_shingles(classes))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = []
            for shingles in batch.column(1).to_pylist():
                found = np.frombuffer(shingles, np.uint64)
                late = among(found, frequent.value)
                first = np.concatenate([found[~late], found[late]])[: len(found) - -(-similar * len(found) // 100) + 1]
                firsts.append(first.tobytes())
            yield record_batch(HELD, batch.column(0), firsts)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), ("class", pa.int64())])
        for batch in batches:
            parts = [np.frombuffer(k, np.int64) for k in batch.column(1).to_pylist()]
            if parts:
                owners = np.repeat(batch.column(0).to_numpy(), [len(part) for part in parts])
                yield record_batch(schema, np.concatenate(parts), owners)

    # Most keys are of one class only; they fall away while still packed.
    held = held_keys(classes.select("class", "shingles").mapInArrow(keys, "owner long, keys binary"))
    keyed = materialize(held.mapInArrow(unpack, "key long, class long"), "class-keys")
    shared = keyed.groupBy("key").agg(F.min("class").alias("block"), F.max("class").alias("last")).where("block < last")
    return keyed.join(shared.drop("last"), "key").select("class", "block").distinct()


def _links(classes: DataFrame, similar: int) -> DataFrame:
    """Edges that connect exactly the classes connected by links."""
    members = classes.join(_blocks(classes, similar), "class").select("class", "block", "size", "shingles")
    tiles = members.groupBy("block").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int")
    placed = (
        members.join(tiles, "block")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "block",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "class",
            "shingles",
        )
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("class").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        side = None if table.column("i")[0] == table.column("j")[0] else table.column("side").to_numpy()
        groups = ids if side is not None and len(set(side.tolist())) == 1 else linked_groups(ids, sets, similar, side)
        return pa.table([groups, ids], schema=schema)

    return placed.groupBy("block", "i", "j").applyInArrow(join, "a long, b long").where("a != b")


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Documents that reach a smaller ``doc_id`` over links, with the smallest one.

    Columns ``doc_id`` and ``component_id``; documents not listed are the
    smallest of their group or have no link. A-Z count as a-z; words are runs
    of characters other than white space. Null texts, texts without words and
    rows without an id link with nothing. Equal texts always link.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    sets = _candidate_sets(texts, shingle, similar)
    same = materialize(sets.groupBy("digest").agg(F.min("doc_id").alias("class")), "set-classes")
    classes = sets.join(same.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "class")
    groups = connected_components(_links(classes, similar))
    return (
        sets.select("doc_id", "digest")
        .join(same, "digest")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("doc_id", F.coalesce("component", "class").alias("component_id"))
        .where("doc_id != component_id")
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that of the smallest id."""
    return docs.join(similar_groups(docs, shingle, similar).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the group of near copies it is in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64())])
        for batch in batches:
            yield record_batch(schema, batch.column(0), [len(shingle_set(t)) for t in as_bytes(batch.column(1))])

    groups = materialize(similar_groups(docs), "similar-groups")
    return (
        docs.mapInArrow(sizes, "doc_id long, n_shingles long")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
