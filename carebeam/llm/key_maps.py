"""Maps of fixed size that tell tasks which keys may exist.

A map has one bit for each value of a key's leading bits. A key whose bit is not
set does not exist, so tasks can leave it out before anything is shuffled. A set
bit proves nothing: keys share bits, the more the larger the corpus. What is
left must still be joined or counted, so results never depend on the map.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^26 bits are 8 MB, whatever the number of keys.
MAP_BITS = 26


def key_map(keys: DataFrame) -> Broadcast:
    """The map of the 64-bit numbers in column ``key``, shared with all tasks."""
    # Spark counts the bits of a bitmap from 1.
    bit = F.shiftrightunsigned("key", 64 - MAP_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    found = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in parts.collect():
        start = (row.part - 1) * len(row.bits)
        found[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(found)


def may_exist(known: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` have their bit set."""
    bits = keys >> np.uint64(64 - MAP_BITS)
    return (known.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
