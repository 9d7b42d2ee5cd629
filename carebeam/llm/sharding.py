"""Dealing rows out to shards of near-equal size that stay put when shards are added.

Texts lie on a ring by their hash, so equal texts lie together. Each shard has
many places on the ring and takes what lies before them, going clockwise. No
shard takes more than its share of all bytes and a small slack: what a full
shard cannot take continues clockwise to the next one with room. When a shard is
added, only texts before its places and what overflows because of them move.

The ring is cut into equal slices. The bytes of each slice, a table of fixed
size, decide which stretches of a slice go to which shard; rows then find their
shard by the bytes that lie before them in their slice. These running sums come
from a range-partitioned sort along the ring, so a slice that holds a third of
all rows, such as copies of one text, spreads over tasks and shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.operators.store import materialize
from carebeam.sources.tables import read_table

SHARDS = 16
PLACES = 128
SLACK = 0.002
# Slices of the ring, a power of two.
SLICE_BITS = 14


def ring_owners(shards: int, places: int = PLACES, slices: int = 1 << SLICE_BITS) -> list[int]:
    """For each slice the shard whose place comes next, going clockwise.

    A shard's places depend on its own number only. If two shards want one
    place, the smaller number has it.
    """
    taken: dict[int, int] = {}
    for shard in range(shards):
        for place in range(places):
            digest = hashlib.sha256(f"{shard}:{place}".encode()).digest()
            taken.setdefault(int.from_bytes(digest[:8], "big") % slices, shard)
    if len(set(taken.values())) < shards:
        raise ValueError(f"{slices} slices have no room for {places} places of {shards} shards")
    owners = [0] * slices
    owner = taken[min(taken)]
    for at in reversed(range(slices)):
        owner = taken.get(at, owner)
        owners[at] = owner
    return owners


def ring_stretches(loads: dict[int, int], owners: list[int], shards: int, slack: float = SLACK) -> list[tuple[int, int, int, int]]:
    """Which bytes of each slice go to which shard: (slice, from, to, shard).

    Shards first take their own slices in ring order, up to their limit. What
    is left over continues clockwise, past full shards.
    """
    limit = -(-sum(loads.values()) * (1 + slack) // shards)
    held: dict[int, int] = defaultdict(int)
    stretches, over = [], []
    for at, load in sorted(loads.items()):
        fits = int(min(load, limit - held[owners[at]]))
        held[owners[at]] += fits
        if fits:
            stretches.append((at, 0, fits, owners[at]))
        if fits < load:
            over.append((at, fits, load))
    for at, start, load in over:
        place = at
        while start < load:
            place = (place + 1) % len(owners)
            fits = int(min(load - start, limit - held[owners[place]]))
            if fits > 0:
                held[owners[place]] += fits
                stretches.append((at, start, start + fits, owners[place]))
                start += fits
    return stretches


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, places: int = PLACES, slack: float = SLACK
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes and 1. A shard gets at most its equal
    share of all sizes, ``slack`` of it more, and about half a row at each
    edge of a stretch. ``slot`` numbers a shard's rows from 0 without gaps.
    Reruns agree, whatever the partitions. A null text counts as an empty one.
    Repeated rows and equal texts lie side by side; only where a shard is full
    do copies part. An empty table gives an empty result. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    spot = F.xxhash64(text)
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(spot, 64 - SLICE_BITS).cast("int").alias("slice"),
        spot.alias("spot"),
    )
    along = ["slice", "spot", "doc_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = materialize(
        placed.repartitionByRange(parts, *along)
        .sortWithinPartitions(*along)
        .select("doc_id", "size", "text_crc32", "slice", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "shard-ring",
    )
    # One row per slice and partition: a bounded table, summed up on its own.
    pieces = sorted_rows.groupBy("slice", "part").agg(F.sum("size").alias("piece"))
    earlier = Window.partitionBy("slice").orderBy("part")
    pieces = materialize(pieces.withColumn("before", F.sum("piece").over(earlier) - F.col("piece")), "shard-slices")
    loads = {r["slice"]: r.load for r in pieces.groupBy("slice").agg(F.sum("piece").alias("load")).collect()}
    stretches = spark.createDataFrame(
        ring_stretches(loads, ring_owners(shards, places), shards, slack), "slice int, first long, last long, shard int"
    )
    inside = Window.partitionBy("part", "slice").orderBy("at")
    middle = F.col("before") + F.sum("size").over(inside) - F.ceil(F.col("size") / 2)
    dealt = (
        sorted_rows.join(F.broadcast(pieces.drop("piece")), ["slice", "part"])
        .withColumn("middle", middle)
        .join(F.broadcast(stretches), "slice")
        .where("first <= middle AND middle < last")
        .select("doc_id", "size", "text_crc32", "shard", "part", "at")
    )
    dealt = materialize(dealt, "shard-rows")
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    offsets = counts.select(
        "shard", "part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("offset")
    )
    number = F.row_number().over(Window.partitionBy("part", "shard").orderBy("at"))
    return dealt.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + number - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    dealt = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
