import random
import zlib
from collections import Counter, defaultdict

from carebeam.llm.sharding import assign_shards


def shards_of(docs, **options):
    return {r.doc_id: r for r in assign_shards(docs, **options).collect()}


def test_sizes_are_near_equal_and_slots_have_no_gaps(spark):
    rng = random.Random(4)
    # A third of all rows are copies of one text.
    texts = {i: "copied text " * 9 if i % 3 == 0 else "é" * rng.randint(0, 200) + str(i) for i in range(9000)}
    texts |= {9000: None, 9001: "", 9002: "y" * 5000}
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in texts.items()], "doc_id long, text string, size int, shard string")
    found = shards_of(docs.repartition(7))
    assert found.keys() == texts.keys()
    slots, sizes = defaultdict(list), Counter()
    for i, row in found.items():
        data = (texts[i] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 16
    assert 0.95 * mean < min(sizes.values()) and max(sizes.values()) < 1.01 * mean
    # The same rows in other partitions go to the same shards and slots.
    assert shards_of(docs.repartition(2)) == found


def test_one_more_shard_moves_few_rows_and_copies_stay_together(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20_000)], "doc_id long, text string")
    before, after = shards_of(docs, slack=0.05), shards_of(docs, shards=17, slack=0.05)
    moved = [i for i in before if before[i].shard != after[i].shard]
    assert len(moved) < 0.2 * len(before)
    parted = sum(before[i].shard != before[i + 1].shard for i in range(0, 20_000, 2))
    assert parted < 50


def test_takes_an_empty_table_and_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert assign_shards(docs).count() == 3
    assert assign_shards(docs.limit(0)).count() == 0
