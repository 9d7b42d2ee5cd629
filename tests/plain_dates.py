"""A plain-Python reading of the date grammar, used to check the Spark version.

It follows the same written rules with ordinary string handling and the
standard library calendar, so the two implementations share no code.
"""

import datetime as dt
import re

CORRECTIONS = {
    "30 Feb 1980": "28 Feb 1980",
    "29 Feb 1993": "28 Feb 1993",
    "31/04/2000": "30/04/2000",
    "31-04-2021 10:00 AM": "30-04-2021 10:00 AM",
}
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def month_number(token):
    for i, name in enumerate(MONTHS, start=1):
        if token == name or token == name[:3]:
            return i
    return None


def make(y, m, d, hh, mi, ss):
    try:
        return dt.datetime(y, m, d, hh, mi, ss)
    except (ValueError, TypeError):
        return None


def parse(text):
    if text is None:
        return None
    text = CORRECTIONS.get(text, text)
    if text.lower() == "unknown":
        return None
    s = text.lower()
    s = re.sub(r"(?<=\d)(st|nd|rd|th)", "", s)
    s = re.sub(r"[\s,]+", " ", s).strip(" ")
    m = re.fullmatch(
        r"([a-z]+|\d+)[-/. ]([a-z]+|\d+)[-/. ]([a-z]+|\d+)(?: (\d{1,2})(?::(\d{2})(?::(\d{2}))?)?(?: ?([ap]m))?)?",
        s,
    )
    if not m:
        return None
    t1, t2, t3, hh, mi, ss, ap = m.groups()
    minute = int(mi) if mi else 0
    second = int(ss) if ss else 0
    if hh is None:
        hour = 0
    else:
        h = int(hh)
        if ap:
            if not 1 <= h <= 12:
                return None
            hour = h % 12 + (12 if ap == "pm" else 0)
        else:
            if not 0 <= h <= 23:
                return None
            hour = h
    if minute > 59 or second > 59:
        return None

    def small(t):
        return int(t) if re.fullmatch(r"\d{1,2}", t) else None

    if re.fullmatch(r"\d{4}", t1):
        month = small(t2) if small(t2) is not None else month_number(t2)
        return make(int(t1), month, small(t3), hour, minute, second)
    if not re.fullmatch(r"\d{4}", t3):
        return None
    year = int(t3)
    if month_number(t1):
        return make(year, month_number(t1), small(t2), hour, minute, second)
    if month_number(t2):
        return make(year, month_number(t2), small(t1), hour, minute, second)
    return make(year, small(t2), small(t1), hour, minute, second) or make(
        year, small(t1), small(t2), hour, minute, second
    )
