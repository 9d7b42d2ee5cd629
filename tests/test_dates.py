import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebeam.functions.dates import with_parsed_dates
from carebeam.plans.silver import parsed_date_values
from tests.plain_dates import parse

D = dt.datetime

CASES = [
    ("1985/05/20", D(1985, 5, 20)),
    ("1990.05.27", D(1990, 5, 27)),
    ("31-12-1990", D(1990, 12, 31)),
    ("03/05/1992", D(1992, 5, 3)),
    ("07/18/1995", D(1995, 7, 18)),
    ("22-Jul-1985", D(1985, 7, 22)),
    ("07/15/2021 10:00 AM", D(2021, 7, 15, 10)),
    ("11-15-2021 08:00", D(2021, 11, 15, 8)),
    ("09-10-2021 11:00 AM", D(2021, 10, 9, 11)),
    ("2021.07.22 11:00 AM", D(2021, 7, 22, 11)),
    ("05 Oct 2021 3 PM", D(2021, 10, 5, 15)),
    ("1st December 2021 1:00 PM", D(2021, 12, 1, 13)),
    ("31.12.2021 14:00", D(2021, 12, 31, 14)),
    ("July 22, 2021 10:00 AM", D(2021, 7, 22, 10)),
    ("July 22  2021 10:00 AM", D(2021, 7, 22, 10)),
    ("30 Feb 1980", D(1980, 2, 28)),
    ("29 Feb 1993", D(1993, 2, 28)),
    ("31/04/2000", D(2000, 4, 30)),
    ("31-04-2021 10:00 AM", D(2021, 4, 30, 10)),
    ("2001-07-09", D(2001, 7, 9)),
    ("2023-09-27 14:45:00", D(2023, 9, 27, 14, 45)),
    ("27th September 2023 14:45", D(2023, 9, 27, 14, 45)),
    ("09/27/2023 02:45 PM", D(2023, 9, 27, 14, 45)),
    ("March 14, 1977", D(1977, 3, 14)),
    ("\t14 Mar 1977 ", D(1977, 3, 14)),
    ("12/01/2020 12:00 AM", D(2020, 1, 12, 0)),
    ("12/01/2020 12:30 PM", D(2020, 1, 12, 12, 30)),
    ("01/02/2020 2pm", D(2020, 2, 1, 14)),
    ("Unknown", None),
    ("UNKNOWN", None),
    ("31/06/1977", None),
    ("30 Feb 1961", None),
    ("14/03/77", None),
    ("13/13/2020", None),
    ("01/02/2020 13:00 PM", None),
    ("01/02/2020 0:00 AM", None),
    ("01/02/2020 24:00", None),
    ("01/02/2020 10:60", None),
    ("01/02/2020 10:00:60", None),
    ("Sept 3 2020", None),
    ("2020-02-30", None),
    ("garbage", None),
    ("1/2/2020 10:00 extra", None),
]


def parse_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = with_parsed_dates(df, {"parsed": "raw"})
    return {r.raw: r.parsed for r in out.collect()}


def test_grammar_cases(spark):
    got = parse_all(spark, [c for c, _ in CASES])
    for text, expected in CASES:
        assert got[text] == expected, text


def test_plain_reading_agrees_on_cases():
    for text, expected in CASES:
        assert parse(text) == expected, text


def test_year_day_month_option(spark):
    df = spark.createDataFrame([("2001-07-09",), ("1997-05-31",)], "raw string")
    out = {r.raw: r.p for r in with_parsed_dates(df, {"p": "raw"}, year_first="ydm").collect()}
    assert out["2001-07-09"] == D(2001, 9, 7)
    assert out["1997-05-31"] == D(1997, 5, 31)


def test_null_and_same_column(spark):
    df = spark.createDataFrame([(None,), ("2020-01-02",)], "d string")
    rows = with_parsed_dates(df, {"d": "d"}).collect()
    assert sorted([r.d for r in rows], key=lambda x: (x is not None, x)) == [None, D(2020, 1, 2)]


def test_filter_after_parse_keeps_rows(spark):
    df = spark.createDataFrame([("2020-01-02",), ("junk",), (None,)], "d string")
    out = with_parsed_dates(df, {"p": "d"}).where(F.col("p").isNotNull())
    assert out.count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_delivered_date_matches_plain_reading(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = parsed_date_values(spark, folder).collect()
    assert rows
    mismatches = [(r.column_name, r.raw_value, r.parsed, parse(r.raw_value)) for r in rows if r.parsed != parse(r.raw_value)]
    assert mismatches == []


def _render(ts: dt.datetime, shape: int) -> str:
    months = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
    m = months[ts.month - 1]
    h12 = ts.hour % 12 or 12
    ap = "AM" if ts.hour < 12 else "PM"
    suffix = "th" if 11 <= ts.day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(ts.day % 10, "th")
    shapes = [
        f"{ts:%Y/%m/%d}",
        f"{ts:%Y-%m-%d %H:%M:%S}",
        f"{ts:%Y.%m.%d} {h12:02d}:{ts:%M} {ap}",
        f"{ts:%d-%m-%Y %H:%M}",
        f"{ts:%d.%m.%Y %H:%M}",
        f"{ts.day} {m[:3]} {ts.year} {h12}:{ts:%M} {ap}",
        f"{ts.day}{suffix} {m} {ts.year} {ts:%H:%M}",
        f"{m} {ts.day}, {ts.year} {h12}:{ts:%M} {ap}",
        f"{ts:%d}-{m[:3]}-{ts.year}",
        f"{ts:%m/%d/%Y %I:%M %p}",
    ]
    return shapes[shape]


def test_random_timestamps_round_trip_through_every_shape(spark):
    import random

    rng = random.Random(20240101)
    cases = []
    for _ in range(400):
        ts = dt.datetime(rng.randint(1930, 2030), rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23), rng.choice([0, 15, 30, 45]))
        shape = rng.randrange(10)
        if shape in (0, 8):
            ts = ts.replace(hour=0, minute=0)
        if shape == 9 and ts.day <= 12:
            # Month-first text with a day of 12 or less reads day-first by rule.
            ts = ts.replace(day=ts.day + 12)
        cases.append((_render(ts, shape), ts))
    got = parse_all(spark, [c for c, _ in cases])
    wrong = [(text, want, got[text]) for text, want in cases if got[text] != want]
    assert wrong == []
