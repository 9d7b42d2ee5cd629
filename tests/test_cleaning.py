from pyspark.sql import functions as F

from carebeam.functions.codes import standardize_follow_up, standardize_gender
from carebeam.functions.nulls import NULL_TOKENS, clean_text, null_if_token, strip_white_space
from carebeam.plans.bronze import normalize_null_tokens, to_bronze
from carebeam.plans.silver import clean_records
from tests.conftest import feed_rows


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_null_tokens_exact_and_padded(spark):
    values = list(NULL_TOKENS) + [" N/A ", "\tNULL", "Unknown", "U", "maybe", "TBD", "n/a.", "none", None, " Ann "]
    df = one_column(spark, values).select("v", null_if_token(F.col("v")).alias("out"))
    got = {r.v: r.out for r in df.collect()}
    for token in NULL_TOKENS:
        assert got[token] is None
    assert got[" N/A "] is None and got["\tNULL"] is None
    for kept in ("Unknown", "U", "maybe", "TBD", "n/a.", "none", " Ann "):
        assert got[kept] == kept
    assert got[None] is None


def test_null_token_normalize_idempotent(spark):
    feed = feed_rows(spark, [{"patient_name": " NULL", "note": "N/A", "follow_up": " Yes"}])
    once = normalize_null_tokens(feed)
    twice = normalize_null_tokens(once)
    assert once.collect() == twice.collect()
    row = once.collect()[0]
    assert row.patient_name is None and row.note is None and row.follow_up == " Yes"


def test_trim_unicode_white_space(spark):
    values = ["  Ann\t", " Bob ", "Dr.  Two  Spaces ", "\r\n", " \t ", "Zoë"]
    df = one_column(spark, values).select("v", strip_white_space(F.col("v")).alias("s"), clean_text(F.col("v")).alias("c"))
    got = {r.v: (r.s, r.c) for r in df.collect()}
    assert got["  Ann\t"] == ("Ann", "Ann")
    assert got[" Bob "] == ("Bob", "Bob")
    assert got["Dr.  Two  Spaces "][1] == "Dr.  Two  Spaces"
    assert got["\r\n"][1] is None and got[" \t "][1] is None
    assert got["Zoë"][1] == "Zoë"


def test_gender_table_is_exact(spark):
    values = ["M", "m", "Male", "F", "f", "Female", "male", "MALE", " Male", "U", "Other", "", None]
    got = {r.v: r.g for r in one_column(spark, values).select("v", standardize_gender(F.col("v")).alias("g")).collect()}
    assert [got[v] for v in ["M", "m", "Male"]] == ["Male"] * 3
    assert [got[v] for v in ["F", "f", "Female"]] == ["Female"] * 3
    for v in ["male", "MALE", " Male", "U", "Other", "", None]:
        assert got[v] is None


def test_follow_up_answers(spark):
    values = ["Yes", "YES", "yes", "true", "True", "No", "no", "NO", "false", "FALSE", " Yes", "No ", "y", "n", "1", "0", "maybe", "", None]
    got = {r.v: r.f for r in one_column(spark, values).select("v", standardize_follow_up(F.col("v")).alias("f")).collect()}
    for v in ["Yes", "YES", "yes", "true", "True"]:
        assert got[v] is True
    for v in ["No", "no", "NO", "false", "FALSE"]:
        assert got[v] is False
    for v in [" Yes", "No ", "y", "n", "1", "0", "maybe", "", None]:
        assert got[v] is None


def test_clean_records_types_and_values(spark):
    feed = feed_rows(
        spark,
        [
            {
                "patient_name": "  Ann Lee ",
                "patient_dob": "1985/05/20",
                "patient_gender": "F",
                "appointment_datetime": "07/15/2021 10:00 AM",
                "doctor_name": "Dr. Who ",
                "doctor_specialty": "ENT",
                "appointment_location": "1 Main St.",
                "reason_for_visit": " Cough",
                "note": "N/A",
                "follow_up": "YES",
            }
        ],
    )
    row = clean_records(to_bronze(feed)).collect()[0]
    assert row.patient_name == "Ann Lee" and row.doctor_name == "Dr. Who" and row.reason == "Cough"
    assert row.notes is None and row.follow_up is True and row.gender == "Female"
    assert row.date_of_birth.year == 1985 and row.appointment_datetime.hour == 10
