"""Finding 64-bit keys that several owners hold, at any skew.

Owners (documents, or sets of them) come with many keys each: hashes of
passages or shingles. Rows per key would make shuffles of tens of bytes for
each of them, so keys travel packed into arrays, one per key range and Arrow
batch. Inside a batch every key is sent on once only, for its smallest owner,
with a note whether others hold it; what the others need to know is settled on
the spot. A key held by a third of all owners therefore adds one entry per
batch, not one per owner. Found keys travel back packed as well, one array per
key range and group of owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carebeam.llm.texts import record_batch

# Key ranges per shuffle partition: enough to even out their spread over tasks.
RANGES_PER_PARTITION = 4

PACKED = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("others", pa.binary())])
FOUND = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])
HELD = pa.schema([("owner", pa.int64()), ("keys", pa.binary())])


def key_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, from the words' hashes."""
    if len(hashes) < size:
        return hashes[:0]
    n = len(hashes) - size + 1
    grams = hashes[:n].copy()
    for i in range(1, size):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += hashes[i : i + n]
        grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams ^ (grams >> np.uint64(29))


def among(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the sorted array ``listed``."""
    if not len(listed):
        return np.zeros(len(keys), bool)
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def _groups(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, owner) pairs in order, each key's first place and its number of owners."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    pairs = new_key | np.concatenate([[True], owners[1:] != owners[:-1]])
    keys, owners, new_key = keys[pairs], owners[pairs], new_key[pairs]
    firsts = np.flatnonzero(new_key)
    return keys, owners, firsts, np.diff(np.append(firsts, len(keys)))


def _pieces(places: np.ndarray) -> list[np.ndarray]:
    """For each distinct place the positions that hold it."""
    order = np.argsort(places, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(places[order])) + 1) if len(order) else []


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def held_keys(owned: DataFrame, smaller: bool = False) -> DataFrame:
    """The keys of each owner that another owner holds too.

    ``owned`` has columns ``owner`` (long) and ``keys`` (binary, an array of
    unsigned 64-bit numbers); an owner's keys may be spread over rows and
    repeat. With ``smaller`` only keys that a smaller owner holds count. The
    result has the same columns, with one row for each owner that has any.
    """
    spark = owned.sparkSession
    # Groups of owners are one per partition: each key range sends a row to each of them.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PARTITION * groups

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(k, np.uint64) for k in batch.column(1).to_pylist()]
            keys = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            if not len(keys):
                continue
            owners = np.repeat(batch.column(0).to_numpy(), [len(part) for part in parts])
            keys, owners, firsts, counts = _groups(keys, owners)
            others = counts > 1
            settled = np.ones(len(keys), bool)
            settled[firsts] = False
            # Key ranges of equal width, and ranges of owners for what is settled.
            step = np.uint64(-(-(1 << 64) // ranges))
            for k, o, more, place in (
                (keys[firsts], owners[firsts], others, (keys[firsts] // step).astype(np.int32)),
                (keys[settled], owners[settled], None, (ranges + owners[settled] % groups).astype(np.int32)),
            ):
                for at in _pieces(place):
                    yield record_batch(
                        PACKED, [place[at[0]]], [k[at].tobytes()], [o[at].tobytes()], [b"" if more is None else more[at].tobytes()]
                    )

    def match(table: pa.Table) -> pa.Table:
        keys, owners = _joined(table, "keys", np.uint64), _joined(table, "owners", np.int64)
        if table.column("range")[0].as_py() < ranges:
            others = _joined(table, "others", bool)
            order = np.lexsort((owners, keys))
            keys, owners, others = keys[order], owners[order], others[order]
            firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(firsts, len(keys)))
            found = owners > np.repeat(owners[firsts], counts)
            if not smaller:
                several = np.logical_or.reduceat(found | others, firsts)
                found = np.repeat(several, counts)
            keys, owners = keys[found], owners[found]
        buckets = owners % groups
        rows = [(buckets[at[0]], keys[at].tobytes(), owners[at].tobytes()) for at in _pieces(buckets)]
        return pa.Table.from_batches([record_batch(FOUND, *(zip(*rows) if rows else [[]] * 3))])

    def collect(table: pa.Table) -> pa.Table:
        keys, owners = _joined(table, "keys", np.uint64), _joined(table, "owners", np.int64)
        rows = [(owners[at[0]], keys[at].tobytes()) for at in _pieces(owners)]
        return pa.Table.from_batches([record_batch(HELD, *zip(*rows))])

    packed = owned.mapInArrow(pack, "range int, keys binary, owners binary, others binary")
    matched = packed.groupBy("range").applyInArrow(match, "bucket int, keys binary, owners binary")
    return matched.groupBy("bucket").applyInArrow(collect, "owner long, keys binary")
