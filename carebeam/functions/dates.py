"""Reading dates typed in many shapes with Spark expressions.

The grammar, applied to each value on its own:

1. Exact corrections of known impossible dates (a lookup on the whole value).
2. ``unknown`` in any letter case is missing.
3. Lower-case; drop ``st``/``nd``/``rd``/``th`` after digits; turn commas and
   white-space runs into one space; trim.
4. Three date tokens split by ``-``, ``/``, ``.`` or a space, then optionally
   ``H[:MM[:SS]]`` and ``am``/``pm``, nothing more.
5. A four-digit first token is the year: year-month-day. Otherwise the third
   token must be a four-digit year; an English month name (full or three
   letters) fixes the order; else day-month-year when that is a valid date,
   else month-day-year.
6. With am/pm the hour is 1-12 (12 am is 0 h), else 0-23; minutes and seconds
   0-59. Invalid calendar dates and anything else give null; a date alone is
   midnight.

Everything is built from ``regexp_*``, ``split``, ``create_map`` and
``try_make_timestamp_ntz``, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebeam.functions.nulls import WHITE_SPACE

# Known impossible dates in delivered data and the dates they stand for.
DATE_CORRECTIONS = {
    "30 Feb 1980": "28 Feb 1980",
    "29 Feb 1993": "28 Feb 1993",
    "31/04/2000": "30/04/2000",
    "31-04-2021 10:00 AM": "30-04-2021 10:00 AM",
}

# English month names; their first three letters are accepted as well.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_SHAPE = (
    r"^([a-z]+|\d+)[-/. ]([a-z]+|\d+)[-/. ]([a-z]+|\d+)"
    r"(?: (\d{1,2})(?::(\d{2})(?::(\d{2}))?)?(?: ?([ap]m))?)?$"
)


def _month_lookup() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(number)]
        if name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(number)]
    return F.create_map(*pairs)


def _literal_map(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def apply_corrections(c: Column, corrections: Mapping[str, str] | None = None) -> Column:
    """Replace values found in the correction table; pass all others through."""
    table = DATE_CORRECTIONS if corrections is None else corrections
    if not table:
        return c
    lookup = _literal_map(table)
    return F.coalesce(F.try_element_at(lookup, c), c)


def normalize_date_text(c: Column) -> Column:
    """Step 3 of the grammar: lower-case, drop ordinals, single spaces, trimmed."""
    s = F.lower(c)
    s = F.regexp_replace(s, r"(\d)(?:st|nd|rd|th)", "$1")
    s = F.regexp_replace(s, rf"[{WHITE_SPACE},]+", " ")
    return F.trim(s)


def _digits(t: Column, shortest: int, longest: int) -> Column:
    """The token as a number when it is all digits of an allowed length, else null."""
    return F.when(F.length(t).between(shortest, longest), t.try_cast("int"))


def _tokens_template() -> str:
    return "|".join(f"${i}" for i in range(1, 8))


def with_parsed_dates(
    df: DataFrame,
    columns: Mapping[str, str],
    corrections: Mapping[str, str] | None = None,
    year_first: str = "ymd",
) -> DataFrame:
    """Add one parsed ``timestamp_ntz`` column per ``{output: source}`` pair.

    The work is split over a few projections over plain columns: one regex
    pass rewrites a matching text to its seven grammar groups
    ``t1|t2|t3|hour|minute|second|ampm``, and later steps read those tokens.
    Each step stays small enough for whole-stage code generation, and Spark
    keeps the steps apart because their results are read several times.

    ``year_first`` chooses how a four-digit first token is read: ``'ymd'``
    (year-month-day), or ``'ydm'``, which tries year-day-month first, the way
    some day-first parsers read such text.
    """
    if year_first not in ("ymd", "ydm"):
        raise ValueError("year_first must be 'ymd' or 'ydm'")
    months = _month_lookup()
    out = df
    for target, source in columns.items():
        p = f"__{target}_"
        text = apply_corrections(F.col(source), corrections)
        text = F.when(F.lower(text) != F.lit("unknown"), text)
        norm = normalize_date_text(text)
        out = out.withColumn(f"{p}s", norm)
        # Text of the right shape has no bars, so it always differs once rewritten.
        out = out.withColumn(f"{p}r", F.regexp_replace(F.col(f"{p}s"), _SHAPE, _tokens_template()))
        rewritten = F.col(f"{p}r")
        out = out.withColumn(f"{p}g", F.when(rewritten != F.col(f"{p}s"), F.split(rewritten, r"\|", -1)))
        g = F.col(f"{p}g")
        t = [g.getItem(i) for i in range(7)]
        # The grammar already fixed each token's shape (letters or digits;
        # hour 1-2 digits; minutes and seconds 2 digits), so a length check
        # and a cast tell numbers, years and month names apart.
        out = out.withColumns(
            {
                f"{p}name1": F.try_element_at(months, t[0]),
                f"{p}name2": F.try_element_at(months, t[1]),
                f"{p}n1": _digits(t[0], 1, 2),
                f"{p}n2": _digits(t[1], 1, 2),
                f"{p}n3": _digits(t[2], 1, 2),
                f"{p}yh": _digits(t[0], 4, 4),
                f"{p}yt": _digits(t[2], 4, 4),
                f"{p}hh": F.when(t[3] == "", F.lit(-1)).otherwise(t[3].try_cast("int")),
                f"{p}mm": F.when(t[4] == "", F.lit(0)).otherwise(t[4].try_cast("int")),
                f"{p}ss": F.when(t[5] == "", F.lit(0)).otherwise(t[5].try_cast("int")),
                f"{p}ap": t[6],
            }
        )
        def c(name: str, prefix: str = p) -> Column:
            return F.col(f"{prefix}{name}")

        hour = (
            F.when(c("hh") == -1, F.lit(0))
            .when(c("ap") == "", F.when(c("hh").between(0, 23), c("hh")))
            .when(c("hh").between(1, 12), F.pmod(c("hh"), F.lit(12)) + F.when(c("ap") == "pm", 12).otherwise(0))
        )
        out = out.withColumn(
            f"{p}hour", F.when(c("mm").between(0, 59) & c("ss").between(0, 59), hour)
        )

        def stamp(y: Column, m: Column, d: Column) -> Column:
            # Most texts that are no date in this order are told by their month; that is far
            # cheaper than letting the conversion fail.
            return F.when(m.between(1, 12), F.try_make_timestamp_ntz(y, m, d, c("hour"), c("mm"), c("ss")))

        ymd = stamp(c("yh"), F.coalesce(c("n2"), c("name2")), c("n3"))
        year_led = F.coalesce(stamp(c("yh"), c("n3"), c("n2")), ymd) if year_first == "ydm" else ymd
        year_last = (
            F.when(c("name1").isNotNull(), stamp(c("yt"), c("name1"), c("n2")))
            .when(c("name2").isNotNull(), stamp(c("yt"), c("name2"), c("n1")))
            .otherwise(F.coalesce(stamp(c("yt"), c("n2"), c("n1")), stamp(c("yt"), c("n1"), c("n2"))))
        )
        parsed = F.when(c("hour").isNotNull(), F.when(c("yh").isNotNull(), year_led).when(c("yt").isNotNull(), year_last))
        kept = [n for n in out.columns if not n.startswith(p) and n != target]
        # The result leaves through a one-row generator. A later filter on it
        # (for example "dated rows only") then stays above this step instead
        # of being rewritten in terms of the raw text, which would copy the
        # whole grammar into the filter and past the code-generation limit.
        out = out.select(*kept, F.explode(F.array(parsed)).alias(target))
    return out
