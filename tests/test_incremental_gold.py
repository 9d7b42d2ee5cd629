import datetime as dt

import pytest

from carebeam.plans import incremental_gold
from carebeam.plans.gold import build_gold
from carebeam.plans.incremental_gold import load_new_gold, read_stored, stored_appointments
from carebeam.plans.silver import to_silver
from carebeam.plans.bronze import to_bronze
from carebeam.sources.tables import read_feed
from tests.conftest import feed_rows

# Three files with visits made up for the test. The second repeats a visit of the
# first, and all hold rows without any value.
NAMES = [("Ann", "F", "Dr. A"), ("Ann", "M", "Dr. B"), ("Bo", None, "Dr. A"), (None, None, None)]
FILES = [
    dict(batch_file=f"file{k}.csv", line_no=i + 2, received_at=dt.datetime(2021, 1 + k, 1), patient_name=name, patient_gender=gender,
         doctor_name=doctor, appointment_datetime=name and f"2021-01-0{k // 2 + 1 + i} 10:00:00")
    for k in range(3)
    for i, (name, gender, doctor) in enumerate(NAMES)
]


def rebuilt(feed):
    gold = build_gold(to_silver(to_bronze(feed)), numbered=False)
    return gold.keyed.drop("received_at", "ingestion_date", "gender")


def same_rows(left, right):
    right = right.select(left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("cutoff", [0, 1, 2])
def test_any_cutoff_equals_a_full_rebuild(spark, tmp_path, cutoff):
    root, feed = str(tmp_path), feed_rows(spark, FILES)
    load_new_gold(feed.where(f"month(received_at) <= {cutoff}"), root)
    before = {(r.batch_file, r.line_no): r.appointment_id for r in stored_appointments(spark, root).collect()}
    # The first file comes again, with all its rows.
    load_new_gold(feed.unionByName(feed.where("batch_file = 'file0.csv'")), root)
    after = stored_appointments(spark, root)
    assert same_rows(rebuilt(feed), after)
    ids = {(r.batch_file, r.line_no): r.appointment_id for r in after.collect()}
    assert len(set(ids.values())) == len(ids) and before.items() <= ids.items()
    assert min([i for k, i in ids.items() if k not in before], default=99) > max(before.values(), default=0)
    # The gender is that of the patient's first row, whatever comes later.
    assert {r.patient_name: r.gender for r in after.collect()} == {"Ann": "Female", "Bo": None, None: None}


def test_a_stop_after_any_write_changes_nothing(spark, tmp_path, monkeypatch):
    root, feed = str(tmp_path), feed_rows(spark, FILES)
    load_new_gold(feed.where("batch_file = 'file0.csv'"), root)
    before = sorted(map(repr, stored_appointments(spark, root).collect()))
    write = incremental_gold._write
    for writes in range(5):
        done = []

        def stop(*args):
            if len(done) == writes:
                raise InterruptedError
            done.append(write(*args))
            return done[-1]

        monkeypatch.setattr(incremental_gold, "_write", stop)
        with pytest.raises(InterruptedError):
            load_new_gold(feed, root)
        assert sorted(map(repr, stored_appointments(spark, root).collect())) == before
    monkeypatch.setattr(incremental_gold, "_write", write)
    load_new_gold(feed, root)
    load_new_gold(feed, root)
    assert same_rows(rebuilt(feed), stored_appointments(spark, root))
    assert read_stored(spark, root, "ledger").count() == 3


def test_empty_feed_stores_nothing(spark, tmp_path):
    load_new_gold(feed_rows(spark, FILES).limit(0), str(tmp_path))
    assert stored_appointments(spark, str(tmp_path)).isEmpty()


def test_landed_feed_in_two_loads(spark, data_dir, tmp_path):
    feed = read_feed(spark, f"{data_dir}/sf0.001")
    cutoff = feed.selectExpr("percentile_approx(received_at, 0.4)").first()[0]
    load_new_gold(feed.where(feed.received_at <= cutoff), str(tmp_path))
    load_new_gold(feed, str(tmp_path))
    assert same_rows(rebuilt(feed), stored_appointments(spark, str(tmp_path)))
