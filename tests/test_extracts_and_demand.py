import datetime as dt
import hashlib
import hmac

import numpy as np
import pytest

from carebeam.plans.demand import HORIZON, WEEKS_PER_YEAR, demand_forecast, forecast_weeks
from carebeam.plans.visits import overdue_patients

MONDAY = dt.datetime(2024, 1, 1)
VISITS = "specialty string, appointment_datetime timestamp_ntz"


def test_overdue_patients_by_hand(spark):
    # Patients made up for the test: (id, name, days before the call, flag).
    rows = [
        ("late", "Ann", 31, True),
        ("late", "Ann", 90, False),
        ("on the day", "Bo", 30, True),
        ("came back", "Cy", 50, True),
        ("came back", "Cy", -5, None),
        ("not asked", "Di", 60, False),
        ("no flag", "Ed", 60, None),
        ("nameless", None, 60, True),
        ("no time", "Flo", None, True),
    ]
    visits = [
        (i, name, None if days is None else MONDAY - dt.timedelta(days=days, hours=days == 31), flag, *[None] * 5)
        for i, name, days, flag in rows
    ]
    schema = (
        "patient_id string, patient_name string, appointment_datetime timestamp_ntz, follow_up boolean, "
        "date_of_birth timestamp_ntz, doctor_name string, specialty string, location string, reason string"
    )
    found = overdue_patients(spark.createDataFrame(visits, schema), MONDAY).collect()
    assert [(r.patient_id, r.days_waiting) for r in found] == [("late", 31)]


def test_forecast_finds_a_season_and_keeps_the_mean_without_one():
    weeks = np.arange(260)
    season = 50 + 40 * np.sin(2 * np.pi * weeks / WEEKS_PER_YEAR)
    rng = np.random.default_rng(1)
    history = rng.poisson(season[:-HORIZON])
    assert np.abs(forecast_weeks(history) - season[-HORIZON:]).max() < 5
    flat = rng.poisson(20, 252)
    assert forecast_weeks(flat) == pytest.approx(np.full(HORIZON, flat.mean()))
    assert forecast_weeks(np.array([])).tolist() == [0] * HORIZON


def test_forecast_calendar_by_hand(spark):
    # Ten full weeks; the visit in the current week is not counted.
    visits = [("ENT", 0), ("ENT", 6), ("ENT", 13), (None, 69), (None, 63), ("ENT", 70), ("New", 75)]
    rows = [(s, MONDAY + dt.timedelta(days=d, hours=23)) for s, d in visits] + [("ENT", None)]
    found = demand_forecast(spark.createDataFrame(rows, VISITS), MONDAY + dt.timedelta(days=72)).collect()
    assert len(found) == 2 * 2 * HORIZON
    table = {(r.specialty, (r.week_start - MONDAY.date()).days // 7): (r.held_out, r.actual, r.forecast) for r in found}
    assert {week for _, week in table} == set(range(2, 18))
    assert table["ENT", 2] == (True, 0, 1.5) and table["ENT", 10] == (False, None, pytest.approx(0.3))
    assert table[None, 9] == (True, 2, 0.0) and table[None, 17] == (False, None, pytest.approx(0.2))
