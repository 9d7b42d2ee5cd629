"""Deterministic keys computed from record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a missing name and a missing birth timestamp are spelt inside the key
# text, so keys equal those of patients published by earlier loads.
MISSING_NAME = "nan"
MISSING_TIMESTAMP = "NaT"


def patient_text(name: Column, birth: Column) -> Column:
    """``name + '_' + birth as 'yyyy-MM-dd HH:mm:ss'``: the text that patient keys are made from."""
    return F.concat(
        F.coalesce(name, F.lit(MISSING_NAME)),
        F.lit("_"),
        F.coalesce(F.substring(birth.cast("timestamp_ntz").cast("string"), 1, 19), F.lit(MISSING_TIMESTAMP)),
    )


def patient_key(name: Column, birth: Column) -> Column:
    """Lower-case hex MD5 of the patient's ``patient_text``.

    A zone-free timestamp is written as it is, whatever the session's time
    zone. It identifies a patient; it is not anonymisation, since it is unsalted
    and is stored beside the name.
    """
    return F.md5(patient_text(name, birth))
