import datetime as dt

from carebeam.plans.date_repair import ambiguous_dates, appointment_date_repair, repaired_silver, APPOINTMENT_DATE_REPAIR_SQL
from tests.conftest import feed_rows
from tests.sql_agreement import assert_same

RECEIVED = dt.datetime(2021, 4, 10, 8)


def test_later_reading_before_the_delivery_is_taken(spark):
    typed = {
        2: ("03/04/2021 10:30", dt.datetime(2021, 4, 3, 10, 30), False),
        3: ("04-03-2021 2 PM", dt.datetime(2021, 4, 3, 14), True),
        # The later reading lies after the delivery.
        4: ("05.04.2021", dt.datetime(2021, 4, 5), False),
        5: ("04/05/2021", dt.datetime(2021, 4, 5), True),
        # Both readings lie after the delivery.
        6: ("06/07/2021", dt.datetime(2021, 6, 7), True),
    }
    clear = ["2021/03/04", "13/04/2021", "04/13/2021", "04/04/2021", "4 Mar 2021", "March 4, 2021", "03/04/21", "31/04/2000", "N/A", None]
    rows = [{"line_no": n, "received_at": RECEIVED, "appointment_datetime": text} for n, (text, _, _) in typed.items()]
    rows += [{"line_no": 50 + n, "received_at": RECEIVED, "appointment_datetime": text} for n, text in enumerate(clear)]
    feed = feed_rows(spark, rows + rows[:2])
    found = ambiguous_dates(feed).collect()
    assert len(found) == len(typed)
    assert {r.line_no: (r.raw_value, r.repaired, r.swapped) for r in found} == typed


def test_repaired_visits_meet_their_repeats(spark):
    person = {"patient_name": "Ana Bel", "patient_dob": "1980-05-01", "received_at": RECEIVED}
    times = ["04/03/2021 10:00", "2021-04-03 10:00", "3 April 2021 10:00", "2021-03-04 10:00", None]
    silver = repaired_silver(feed_rows(spark, [person | {"appointment_datetime": text} for text in times]))
    found = {r.line_no: r.appointment_datetime for r in silver.collect()}
    assert found == {2: dt.datetime(2021, 4, 3, 10), 5: dt.datetime(2021, 3, 4, 10), 6: None}


def test_agrees_with_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same(appointment_date_repair(spark, folder), folder, APPOINTMENT_DATE_REPAIR_SQL)
