import datetime as dt

from carebeam.plans import incremental
from carebeam.plans.bronze import to_bronze
from carebeam.plans.silver import to_silver
from tests.conftest import feed_rows


def test_steps_and_stops_give_the_same_silver(spark, tmp_path, monkeypatch):
    # Records made up for the test: each visit is delivered in several files, some lines twice.
    rows = [
        {
            "batch_file": f"file{9 - f}",
            "line_no": line,
            "received_at": dt.datetime(2021, 3, 1 + f // 2),
            "patient_name": None if line == 4 else f"Ana {(f + line) % 5}",
            "appointment_datetime": "2021-02-03 10:00",
            "doctor_name": f"Dr. {f * line % 4}",
        }
        for f in range(6)
        for line in (2, 3, 3, 4)
    ]
    feed = feed_rows(spark, rows)
    expected = sorted(map(str, to_silver(to_bronze(feed)).drop("ingestion_date").collect()))
    load_step, root = incremental.load_step, str(tmp_path)
    done = []

    def stops_after_two(*args):
        if len(done) == 2:
            raise InterruptedError
        load_step(*args)
        done.append(args)

    monkeypatch.setattr(incremental, "load_step", stops_after_two)
    try:
        incremental.load_new_files(feed, root, 1)
    except InterruptedError:
        pass
    assert incremental.read_ledger(spark, root).count() == 2
    monkeypatch.setattr(incremental, "load_step", load_step)
    for _ in range(2):
        loaded = incremental.load_new_files(feed, root, 3)
        assert sorted(map(str, loaded.drop("ingestion_date").collect())) == expected
    ledger = incremental.read_ledger(spark, root)
    assert ledger.count() == ledger.select("batch_file").distinct().count() == 6
    assert ledger.select("chunk").distinct().count() == 4
