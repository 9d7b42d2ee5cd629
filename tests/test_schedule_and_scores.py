import datetime as dt
import random

import pytest

from carebeam.plans.ledger import quality_scores
from carebeam.plans.silver import to_silver
from carebeam.plans.bronze import to_bronze
from carebeam.plans.text_feed import run_text_feed
from carebeam.plans.visits import schedule_gaps
from carebeam.schemas import CSV_HEADER
from carebeam.sources.headers import header_names, with_normalized_names
from tests.conftest import feed_rows

DAY = dt.datetime(2021, 5, 3)
LINES = "source_file string, line_no long, line string"


def test_idle_and_covered_time_fill_the_day(spark):
    rng = random.Random(1)
    rows, covered = [], {}
    for doctor in "ABCDEFGH":
        for _ in range(rng.randint(1, 12)):
            start = rng.randrange(0, 900, 15)
            length = rng.choice([15, 30, 45, 400])
            rows.append((doctor, DAY + dt.timedelta(minutes=start), DAY + dt.timedelta(minutes=start + length)))
            covered.setdefault(doctor, set()).update(range(start, start + length))
    rows += [("A", None, None), (None, DAY, DAY)]
    visits = spark.createDataFrame(rows, "doctor_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    found = {r.doctor_name: r for r in schedule_gaps(visits).collect()}
    assert found.keys() == covered.keys()
    for doctor, minutes in covered.items():
        row = found[doctor]
        free = sorted(set(range(min(minutes), max(minutes) + 1)) - minutes)
        runs = [1]
        for a, b in zip(free, free[1:]):
            runs = [*runs[:-1], runs[-1] + 1] if b == a + 1 else [*runs, 1]
        assert (row.idle_minutes, row.gaps, row.longest_gap_minutes) == (
            (len(free), len(runs), max(runs)) if free else (0, 0, 0)
        )
        assert row.last_end - row.first_start == dt.timedelta(minutes=len(minutes) + row.idle_minutes)


def test_file_scores_by_hand(spark):
    # Records made up for the test. The last one repeats the first file's visit.
    full = dict(patient_name="Ann", patient_dob="1980-01-02", patient_gender="F", appointment_datetime="2021-01-01 09:00:00",
                doctor_name="Dr. A", doctor_specialty="ENT", appointment_location="x", reason_for_visit="y", note="z", follow_up="Yes")
    rows = [
        full | dict(batch_file="a", line_no=2),
        full | dict(batch_file="a", line_no=2),
        dict(batch_file="a", line_no=3, patient_dob="never", patient_gender="U", note="N/A"),
        dict(batch_file="b", line_no=2, patient_name="Bo", received_at=dt.datetime(2022, 1, 1)),
        full | dict(batch_file="c", line_no=2, received_at=dt.datetime(2022, 1, 1)),
    ]
    feed = feed_rows(spark, rows)
    found = {r.batch_file: tuple(r)[1:] for r in quality_scores(feed, to_silver(to_bronze(feed))).collect()}
    assert found["a"] == pytest.approx((2, 12 / 20, 4 / 6, 1.0, 100 * (12 / 20 + 4 / 6 + 1) / 3))
    assert found["b"][2] is None and found["b"][:2] + found["b"][3:] == pytest.approx((1, 0.1, 1.0, 55.0))
    assert found["c"] == pytest.approx((1, 1.0, 1.0, 0.0, 200 / 3))


def test_headers_and_colliding_tables(spark):
    rows = [("f", 1, ' Appointment  date,"A ""b"", c",ÄB ,äb\r'), ("f", 9, "Other,header"), ("g", 2, "No,header")]
    found = sorted(tuple(r)[1:] for r in header_names(spark.createDataFrame(rows, LINES)).collect())
    assert found == [
        (1, " Appointment  date", "appointment__date", False),
        (2, 'A "b", c', 'a_"b",_c', False),
        (3, "ÄB ", "äb", True),
        (4, "äb", "äb", True),
    ]
    assert with_normalized_names(spark.createDataFrame([(1, 2)], "` Two Words` int, b int")).columns == ["two_words", "b"]
    with pytest.raises(ValueError, match="a_b"):
        with_normalized_names(spark.createDataFrame([(1, 2)], "`A b` int, a_b int"))


def test_text_lines_reach_the_warehouse(spark, tmp_path):
    lines = [CSV_HEADER, "Ann,1980-01-02,F,2021-01-01 09:00:00,Dr. A,ENT,x,y,z,Yes", ",".join("abcdefghijklm"), ""]
    again = [CSV_HEADER, "Ann,02/01/1980,F,01-01-2021 09:00,Dr. B,ENT,x,y,z,No", "Bo,,,2021-01-01 09:00:00"]
    rows = [("a.csv", i, line) for i, line in enumerate(lines, 1)] + [("b.csv", i, line) for i, line in enumerate(again, 1)]
    root, database = str(tmp_path), "text_feed_test"
    frame = spark.createDataFrame(rows, LINES)
    for part in (frame, frame.repartition(3)):
        published = run_text_feed(part, root, database)
        found = [(r.appointment_id, r.doctor_id, r.notes, r.follow_up) for r in published.orderBy("appointment_id").collect()]
        assert found == [(1, 1, "z", True), (2, 2, None, None)]
    empty = run_text_feed(frame.where("line_no = 1"), str(tmp_path / "other"), "text_feed_empty")
    assert empty.count() == 0 and empty.dtypes == published.dtypes
    assert not spark.catalog.databaseExists("text_feed_empty")
