"""Standard codes for typed categorical fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive spellings accepted for each gender; anything else is null.
GENDER_CODES = {
    "M": "Male",
    "m": "Male",
    "Male": "Male",
    "F": "Female",
    "f": "Female",
    "Female": "Female",
}

# Follow-up answers after lower-casing (no trimming).
FOLLOW_UP_TRUE = ("yes", "true")
FOLLOW_UP_FALSE = ("no", "false")


def standardize_gender(c: Column) -> Column:
    """'Male', 'Female' or null, from the exact untrimmed value."""
    pairs = []
    for raw, std in GENDER_CODES.items():
        pairs += [F.lit(raw), F.lit(std)]
    return F.try_element_at(F.create_map(*pairs), c)


def standardize_follow_up(c: Column) -> Column:
    """True for yes/true, false for no/false in any case, null for all else."""
    low = F.lower(c)
    return F.when(low.isin(*FOLLOW_UP_TRUE), F.lit(True)).when(low.isin(*FOLLOW_UP_FALSE), F.lit(False))
