import datetime as dt
import re

from carebeam.plans.silver import to_silver
from carebeam.plans.bronze import to_bronze
from carebeam.streaming.feed_stream import read_silver_stream_output, start_silver_stream
from tests.conftest import feed_rows


def visit(file, line, day, note, name="Ana Bel"):
    """A delivered record made up for the test."""
    return {
        "batch_file": file,
        "line_no": line,
        "received_at": dt.datetime(2021, 3, day),
        "patient_name": name,
        "patient_dob": "1980-05-01",
        "appointment_datetime": f"2021-02-{line:02d} 10:00",
        "note": note,
    }


def test_kept_rows_are_those_of_the_first_delivery(spark, tmp_path):
    landing, silver, checkpoint = (str(tmp_path / name) for name in ("land [a] {1}", "silver", "checkpoint"))
    pattern = re.sub(r"([\[\]{}])", r"\\\1", landing)
    waves = [
        # Two deliveries in one micro-batch, the later one listed first, and a line delivered twice.
        [visit("b", 2, 2, "later"), visit("a", 2, 1, "first"), visit("a", 3, 1, "twice"), visit("a", 3, 1, "twice")],
        [visit("c", 2, 3, "again"), visit("c", 4, 3, "x" * 10_000), visit("c", 5, 3, None, name=None)],
        [visit("c", 5, 3, None, name=None), visit("a", 2, 1, "first")],
    ]
    every = []
    for rows in waves:
        every += rows
        feed_rows(spark, rows).repartition(2).write.mode("append").parquet(landing)
        start_silver_stream(spark, pattern, silver, checkpoint).awaitTermination()
    found = read_silver_stream_output(spark, silver).drop("ingestion_date")
    expected = to_silver(to_bronze(feed_rows(spark, every))).drop("ingestion_date")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == 4


def test_state_holds_places_and_no_notes(spark, tmp_path):
    landing, silver, checkpoint = (str(tmp_path / name) for name in ("landing", "silver", "checkpoint"))
    feed_rows(spark, [visit("a", 2, 1, "first")]).write.parquet(landing)
    query = start_silver_stream(spark, landing, silver, checkpoint)
    query.awaitTermination()
    saved = [line for line in query._jsq.explainInternal(False).splitlines() if "StateStoreSave" in line]
    assert saved and not any("notes" in line or "doctor_name" in line for line in saved)
