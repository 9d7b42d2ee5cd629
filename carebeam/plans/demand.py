"""Weekly appointments per specialty: counts, and a forecast for staffing.

Visits are counted per specialty and week on Spark. What is left per specialty
is one number a week, and each specialty's series is forecast in a task of its
own. The model is the mean level or a yearly season of one or two waves around
it, with or without a trend. Each specialty takes the one that would have
forecast its earlier weeks best; the mean stays unless another is clearly better.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.store import materialize
from carebeam.plans.reports import facts_for_reports
from carebeam.sources.tables import read_feed

HORIZON = 8
WEEKS_PER_YEAR = 365.25 / 7
# A season is fitted to two years or more.
SHORTEST_SEASON_HISTORY = 105
# Earlier stretches of HORIZON weeks on which models are compared.
TRIALS = 13
# Share of the mean's squared error that another model may have at most.
CLEARLY_BETTER = 0.85

# (number of yearly waves, with a trend)
SEASONS = ((1, False), (2, False), (1, True), (2, True))

FORECAST_SCHEMA = "specialty string, week_start date, held_out boolean, actual bigint, forecast double"


def _terms(weeks: np.ndarray, waves: int, trend: bool) -> np.ndarray:
    angle = 2 * np.pi * weeks / WEEKS_PER_YEAR
    columns = [np.ones(len(weeks))]
    for k in range(1, waves + 1):
        columns += [np.sin(k * angle), np.cos(k * angle)]
    if trend:
        columns.append(weeks / WEEKS_PER_YEAR)
    return np.column_stack(columns)


def _season(history: np.ndarray, waves: int, trend: bool) -> np.ndarray:
    """The next HORIZON weeks by least squares."""
    weeks = np.arange(len(history) + HORIZON, dtype=float)
    terms = _terms(weeks, waves, trend)
    weights = np.linalg.lstsq(terms[: len(history)], history, rcond=None)[0]
    return np.maximum(terms[len(history) :] @ weights, 0.0)


def forecast_weeks(history: np.ndarray) -> np.ndarray:
    """Forecast the HORIZON weeks after a series of weekly counts; 0 without any."""
    level = lambda past: np.full(HORIZON, past.mean() if len(past) else 0.0)
    ends = [len(history) - HORIZON * i for i in range(1, TRIALS + 1)]
    ends = [end for end in ends if end >= SHORTEST_SEASON_HISTORY]
    if not ends:
        return level(history)

    def error(model) -> float:
        return sum(float(((model(history[:end]) - history[end : end + HORIZON]) ** 2).sum()) for end in ends)

    seasons = [lambda past, s=s: _season(past, *s) for s in SEASONS]
    best = min(seasons, key=error)
    return best(history) if error(best) < CLEARLY_BETTER * error(level) else level(history)


def weekly_counts(visits: DataFrame, end: dt.date) -> DataFrame:
    """(specialty, week_start, actual) of visits before ``end``; weeks start on Monday."""
    day = F.to_date("appointment_datetime")
    known = visits.where(day < F.lit(end)).select("specialty", F.date_sub(day, F.weekday(day)).alias("week_start"))
    return known.groupBy("specialty", "week_start").agg(F.count(F.lit(1)).alias("actual"))


def demand_forecast(visits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Forecasts of the last HORIZON full weeks before ``as_of``, and of the HORIZON weeks after them.

    The first ones are held out: they use earlier weeks only, and stand beside
    the actual counts. All specialties share one calendar, from the week of the
    earliest visit on; weeks without visits count 0.
    """
    today = as_of.date()
    end = today - dt.timedelta(days=today.weekday())
    counts = materialize(weekly_counts(visits, end), "weekly-counts")
    first = counts.agg(F.min("week_start")).first()[0]

    def one_specialty(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(max((end - first).days // 7, HORIZON))
        ago = [(end - week).days // 7 for week in rows["week_start"]]
        series[[-n for n in ago]] = rows["actual"]
        known, held_out = series[:-HORIZON], series[-HORIZON:]
        return pd.DataFrame(
            {
                "specialty": rows["specialty"].iloc[0],
                "week_start": [end + dt.timedelta(weeks=i) for i in range(-HORIZON, HORIZON)],
                "held_out": [True] * HORIZON + [False] * HORIZON,
                "actual": pd.array([*held_out.astype(int), *[None] * HORIZON], dtype="Int64"),
                "forecast": np.concatenate([forecast_weeks(known), forecast_weeks(series)]),
            }
        )

    return counts.groupBy("specialty").applyInPandas(one_specialty, FORECAST_SCHEMA)


def specialty_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast when the latest file arrived."""
    as_of = read_feed(spark, folder).agg(F.max("received_at")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    return demand_forecast(facts_for_reports(spark, folder), as_of)
