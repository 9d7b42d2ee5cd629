"""Calendar arithmetic and labels used by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> Column:
    """A date literal; today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_by_calendar_year(birth: Column, as_of: dt.date | str | None = None) -> Column:
    """Year of ``as_of`` minus year of birth, birthdays ignored."""
    return (F.year(as_date(as_of)) - F.year(birth)).cast("int")


def age_in_full_years(birth: Column, on: Column) -> Column:
    """Full years from ``birth`` to the date ``on``.

    A birthday counts on its day; 29 February birthdays count on 1 March in
    years that have no 29 February.
    """
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English day name, 'Monday' to 'Sunday'."""
    return F.date_format(ts, "EEEE")


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number without its year."""
    return F.weekofyear(ts)


def visit_duration_minutes(key: Column, seed: int = 42) -> Column:
    """A whole number of minutes from 30 to 89 that depends only on ``key`` and ``seed``.

    It comes from a hash of the key, so reruns and other partitionings give
    the same value, unlike a random-number stream consumed in row order.
    """
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(60)) + 30).cast("int")


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


_EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
