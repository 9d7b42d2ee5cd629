"""DuckDB SQL for the feed's bronze and silver layers, used to check the Spark jobs.

The text states the same rules as the Spark code — missing-value tokens,
trimming, the date grammar, the gender and follow-up codes, first-row
deduplication — as one independent SQL formulation over the landed table
``appointment_feed``. Report SQL in the plan modules builds on ``SILVER_CTE``.
"""

from __future__ import annotations

from carebeam.functions.codes import FOLLOW_UP_FALSE, FOLLOW_UP_TRUE, GENDER_CODES
from carebeam.functions.dates import DATE_CORRECTIONS, MONTH_NAMES
from carebeam.functions.nulls import NULL_TOKENS, WHITE_SPACE_CHARS
from carebeam.schemas import RECORD_FIELDS

# RE2 character class body for the same white space as WHITE_SPACE_CHARS.
_WS_CLASS = "".join(f"\\x{{{ord(c):02x}}}" for c in WHITE_SPACE_CHARS)
_SHAPE = (
    r"([a-z]+|\d+)[-/. ]([a-z]+|\d+)[-/. ]([a-z]+|\d+)"
    r"(?: (\d{1,2})(?::(\d{2})(?::(\d{2}))?)?(?: ?([ap]m))?)?"
)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _ws_literal() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE_CHARS) + ")"


WS = _ws_literal()
TOKENS = "(" + ", ".join(_quote(t) for t in NULL_TOKENS) + ")"


def null_if_token(col: str) -> str:
    return f"CASE WHEN trim({col}, {WS}) IN {TOKENS} THEN NULL ELSE {col} END"


def clean_text(col: str) -> str:
    return f"CASE WHEN trim({col}, {WS}) IN {TOKENS} THEN NULL ELSE trim({col}, {WS}) END"


def gender(col: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in GENDER_CODES.items())
    return f"(CASE {col} {whens} END)"


def follow_up(col: str) -> str:
    t = ", ".join(_quote(v) for v in FOLLOW_UP_TRUE)
    f = ", ".join(_quote(v) for v in FOLLOW_UP_FALSE)
    return f"(CASE WHEN lower({col}) IN ({t}) THEN true WHEN lower({col}) IN ({f}) THEN false END)"


def _month(tok: str) -> str:
    whens = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        whens.append(f"WHEN {_quote(name)} THEN {i}")
        if name[:3] != name:
            whens.append(f"WHEN {_quote(name[:3])} THEN {i}")
    return f"(CASE {tok} {' '.join(whens)} END)"


def _num(tok: str, pattern: str) -> str:
    return f"(CASE WHEN regexp_full_match({tok}, '{pattern}') THEN CAST({tok} AS INTEGER) END)"


def normalized_date(col: str) -> str:
    corr = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in DATE_CORRECTIONS.items())
    fixed = f"coalesce(CASE {col} {corr} END, {col})"
    text = f"(CASE WHEN lower({fixed}) = 'unknown' THEN NULL ELSE {fixed} END)"
    s = f"lower({text})"
    s = f"regexp_replace({s}, '(\\d)(st|nd|rd|th)', '\\1', 'g')"
    s = f"regexp_replace({s}, '[{_WS_CLASS},]+', ' ', 'g')"
    return f"trim({s}, ' ')"


def date_groups(norm: str) -> str:
    names = "['t1', 't2', 't3', 'hh', 'mi', 'ss', 'ap']"
    return f"(CASE WHEN regexp_full_match({norm}, '{_SHAPE}') THEN regexp_extract({norm}, '^{_SHAPE}$', {names}) END)"


def parsed_date(g: str) -> str:
    t1, t2, t3 = f"{g}.t1", f"{g}.t2", f"{g}.t3"
    hh, mi, ss, ap = f"{g}.hh", f"{g}.mi", f"{g}.ss", f"{g}.ap"
    h = f"CAST(NULLIF({hh}, '') AS INTEGER)"
    hour = (
        f"(CASE WHEN {hh} = '' THEN 0 "
        f"WHEN {ap} = '' THEN (CASE WHEN {h} BETWEEN 0 AND 23 THEN {h} END) "
        f"WHEN {h} BETWEEN 1 AND 12 THEN {h} % 12 + (CASE WHEN {ap} = 'pm' THEN 12 ELSE 0 END) END)"
    )
    minute = f"(CASE WHEN {mi} = '' THEN 0 ELSE CAST({mi} AS INTEGER) END)"
    second = f"(CASE WHEN {ss} = '' THEN 0 ELSE CAST({ss} AS INTEGER) END)"

    def mk(y: str, m: str, d: str) -> str:
        return f"try(make_timestamp({y}, {m}, {d}, {hour}, {minute}, {second}))"

    n1, n2, n3 = (_num(t, r"\d{1,2}") for t in (t1, t2, t3))
    yh, yt = _num(t1, r"\d{4}"), _num(t3, r"\d{4}")
    m1, m2 = _month(t1), _month(t2)
    year_last = (
        f"(CASE WHEN {m1} IS NOT NULL THEN {mk(yt, m1, n2)} "
        f"WHEN {m2} IS NOT NULL THEN {mk(yt, m2, n1)} "
        f"ELSE coalesce({mk(yt, n2, n1)}, {mk(yt, n1, n2)}) END)"
    )
    return (
        f"(CASE WHEN {g} IS NULL OR {hour} IS NULL OR {minute} > 59 OR {second} > 59 THEN NULL "
        f"WHEN {yh} IS NOT NULL THEN {mk(yh, f'coalesce({n2}, {m2})', n3)} "
        f"WHEN {yt} IS NOT NULL THEN {year_last} END)"
    )


def _bronze_select() -> str:
    fields = ",\n    ".join(f"{null_if_token(f)} AS {f}" for f in RECORD_FIELDS)
    return f"SELECT batch_file, line_no, received_at,\n    {fields}\n  FROM appointment_feed"


BRONZE_CTE = f"bronze AS (\n  {_bronze_select()}\n)"

# Cleaned rows (one per feed row) and silver (first row of each visit).
SILVER_CTE = f"""{BRONZE_CTE},
dated AS (
  SELECT *, {date_groups(normalized_date('patient_dob'))} AS dob_g,
         {date_groups(normalized_date('appointment_datetime'))} AS appt_g
  FROM bronze
),
cleaned AS (
  SELECT batch_file, line_no, received_at,
    {clean_text('patient_name')} AS patient_name,
    {parsed_date('dob_g')} AS date_of_birth,
    {gender('patient_gender')} AS gender,
    {parsed_date('appt_g')} AS appointment_datetime,
    {clean_text('doctor_name')} AS doctor_name,
    {clean_text('doctor_specialty')} AS specialty,
    {clean_text('appointment_location')} AS location,
    {clean_text('reason_for_visit')} AS reason,
    {clean_text('note')} AS notes,
    {follow_up('follow_up')} AS follow_up
  FROM dated
),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY patient_name, date_of_birth, appointment_datetime
      ORDER BY received_at, batch_file, line_no) AS rn
    FROM cleaned)
  WHERE rn = 1
),
doctors AS (
  SELECT row_number() OVER (ORDER BY first_seen.received_at, first_seen.batch_file, first_seen.line_no,
                                     doctor_name NULLS FIRST, specialty NULLS FIRST) AS doctor_id,
         doctor_name, specialty
  FROM (SELECT doctor_name, specialty, min({{'received_at': received_at, 'batch_file': batch_file, 'line_no': line_no}}) AS first_seen
        FROM silver GROUP BY doctor_name, specialty)
),
facts AS (
  SELECT s.*, d.doctor_id,
    md5(coalesce(s.patient_name, 'nan') || '_' || coalesce(strftime(s.date_of_birth, '%Y-%m-%d %H:%M:%S'), 'NaT')) AS patient_id
  FROM silver s JOIN doctors d
    ON s.doctor_name IS NOT DISTINCT FROM d.doctor_name AND s.specialty IS NOT DISTINCT FROM d.specialty
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY doctor_id, received_at, batch_file, line_no) AS appointment_id FROM facts
),
published_patients AS (
  SELECT patient_id, substr(patient_name, 1, 100) AS patient_name, date_of_birth, substr(gender, 1, 10) AS gender
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY received_at, batch_file, line_no) AS rn FROM facts)
  WHERE rn = 1
),
view AS (
  SELECT n.appointment_id, n.patient_id, n.doctor_id, n.appointment_datetime, n.location, n.reason, n.notes, n.follow_up,
         d.doctor_name, d.specialty
  FROM numbered n LEFT JOIN doctors d ON n.doctor_id = d.doctor_id
  WHERE n.appointment_datetime IS NOT NULL
),
report AS (
  SELECT patient_id, doctor_id, appointment_datetime, substr(location, 1, 200) AS location,
         substr(reason, 1, 200) AS reason, substr(notes, 1, 500) AS notes, follow_up,
         substr(doctor_name, 1, 100) AS doctor_name, substr(specialty, 1, 50) AS specialty,
         substr(patient_name, 1, 100) AS patient_name, date_of_birth
  FROM facts
)"""


def with_silver(body: str) -> str:
    """A full statement: the shared CTEs, then ``body`` reading them."""
    return f"WITH {SILVER_CTE}\n{body}"


def rate(true_count: str, flagged: str) -> str:
    """SQL for the rounded-half-up percentage from exact integers."""
    return f"(CASE WHEN {flagged} > 0 THEN CAST((20000 * {true_count} + {flagged}) // (2 * {flagged}) AS DOUBLE) / 100 END)"
