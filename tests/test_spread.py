from pyspark.sql import functions as F

from carebeam.operators import spread
from carebeam.operators.dedup import first_in_share
from carebeam.operators.numbering import dense_number
from carebeam.operators.store import materialize


def test_large_tables_are_sorted_in_more_tasks(spark, monkeypatch):
    rows = materialize(spark.range(5000).select("id", (F.col("id") % 1000).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text")), "rows")
    assert spread.sorting_tasks(rows) == spread.session_tasks(rows)
    monkeypatch.setattr(spread, "FILE_BYTES_PER_TASK", 10_000)
    tasks = spread.sorting_tasks(rows)
    assert tasks > 2 * spread.session_tasks(rows)
    firsts = first_in_share(rows, ["key"], ["id"])
    assert firsts.rdd.getNumPartitions() == tasks
    assert sorted(r.id for r in firsts.collect()) == list(range(1000))
    numbered = dense_number(rows, ["id"], "n")
    assert numbered.where("n <> id + 1").isEmpty() and numbered.count() == 5000
    # Each task writes a file of its own.
    assert len(numbered.inputFiles()) > 2 * spread.session_tasks(rows)
