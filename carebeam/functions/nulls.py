"""Missing-value handling shared by every layer.

Delivered text marks missing values with words as often as with empty fields.
A value is treated as missing when, after removing outer white space, it is
exactly one of NULL_TOKENS (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as a missing value: the default missing-value markers of the
# pandas CSV reader, which is how the feed's producers wrote them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters removed from both ends of a value: every Unicode White_Space
# code point (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) and the four ASCII information
# separators U+001C-U+001F, which Python's str.strip removes as well.
WHITE_SPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\u001c\u001d\u001e\u001f"
)

# The same set as a Java regex character class body, for patterns.
WHITE_SPACE = r"\s\p{IsWhite_Space}\x{1C}-\x{1F}"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included.

    ``trim`` with an explicit character set runs without a regex; plain
    ``trim`` would remove the space character only.
    """
    return F.trim(c, F.lit(WHITE_SPACE_CHARS))


def is_null_token(c: Column) -> Column:
    """True when the text, without outer white space, is a missing-value token."""
    return strip_white_space(c).isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """The value unchanged, or null when it is null or a missing-value token."""
    return F.when(~is_null_token(c), c)


def clean_text(c: Column) -> Column:
    """Outer white space removed; null when the result is a missing-value token."""
    stripped = strip_white_space(c)
    return F.when(~stripped.isin(*NULL_TOKENS), stripped)
