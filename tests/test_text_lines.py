from carebeam.schemas import CSV_HEADER
from carebeam.sources.text_lines import classify, malformed, records, repairs, split_lines

# Every line below is made up for the test.
GOOD = 'Ann Lee,1985/05/20,F,07/15/2021 10:00 AM,Dr. Who,ENT,1 Main St., Cough,N/A,Yes'
QUOTED = 'Bob Ray,"March 4, 1990",M,"July 22, 2021 10:00 AM",Dr. Who,ENT,1 Main St., Cough,"Said ""fine"", left",No'
DATE_COMMA = 'Cy Dee,1990-01-01,M,July 22, 2021 10:00 AM,Dr. Who,ENT,1 Main St., Cough,,No'
SHORT = 'Di Eve,1990-01-01,F,2021-01-01 10:00:00,Dr. Who,ENT,1 Main St.'
WIDE = 'Ed Fay,1990-01-01,M,2021-01-01 10:00:00,Dr. Who,ENT,1 Main St., Cough,note,Yes,extra,more'
NOTE_COMMA = 'Flo Gu,1990-01-01,F,2021-01-01 10:00:00,Dr. Who,ENT,1 Main St., Cough,a, b,Yes'


def lines_df(spark, lines):
    rows = [("landing/text/f1.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_split_repair_pad_and_quarantine(spark):
    lines = [CSV_HEADER, GOOD, QUOTED, DATE_COMMA + "\r", SHORT, WIDE, NOTE_COMMA, "", "   ", CSV_HEADER + "\r", ",,,,,,,,,"]
    c = classify(split_lines(lines_df(spark, lines)))
    recs = {r.line_no: r for r in records(c).collect()}
    bad = {r.line_no: r for r in malformed(c).collect()}
    fixed = {r.line_no: r for r in repairs(c).collect()}

    assert set(recs) == {2, 3, 4, 5, 11}
    assert set(bad) == {6, 7}
    assert set(recs).isdisjoint(bad)
    assert recs[2].note is None and recs[2].reason_for_visit == " Cough"
    assert recs[3].patient_dob == "March 4, 1990"
    assert recs[3].appointment_datetime == "July 22, 2021 10:00 AM"
    assert recs[3].note == 'Said "fine", left'
    assert recs[4].appointment_datetime == "July 22  2021 10:00 AM"
    assert recs[4].follow_up == "No" and recs[4].note is None
    assert recs[5].appointment_location == "1 Main St." and recs[5].reason_for_visit is None and recs[5].follow_up is None
    assert all(getattr(recs[11], f) is None for f in ("patient_name", "follow_up"))
    assert bad[6].field_count == 12 and bad[6].line == WIDE
    assert bad[7].field_count == 11
    assert fixed[4].repaired_line == DATE_COMMA.replace("July 22, 2021", "July 22  2021")
    assert fixed[4].field_count == 11


def test_repaired_line_keeps_the_quotes_of_the_date(spark):
    line = 'Ann,1980-01-02,F,"July 22",2021 10:00 AM,Dr. A,ENT,x,y,"z, z",Yes'
    c = classify(split_lines(lines_df(spark, [line])))
    assert repairs(c).first().repaired_line == line.replace('"July 22",2021', '"July 22" 2021')
    assert records(c).first().appointment_datetime == "July 22 2021 10:00 AM"


def test_odd_quote_counts_toggle_left_to_right(spark):
    line = 'A,"b,c,d,e,f,g,h,i,j'
    c = classify(split_lines(lines_df(spark, [line])))
    row = c.collect()[0]
    assert row.field_count == 2


def test_text_records_feed_silver_in_file_order(spark):
    from pyspark.sql import functions as F

    from carebeam.plans.bronze import to_bronze
    from carebeam.plans.silver import to_silver
    from carebeam.schemas import RECORD_FIELDS

    # The second and third lines type the same visit in other shapes; the first one wins.
    lines = [
        CSV_HEADER,
        'Ann Lee,1985/05/20,F,07/15/2021 10:00 AM,Dr. Who,ENT,1 Main St., Cough,N/A,Yes',
        'Ann Lee ,20-05-1985,Female,"July 15, 2021 10:00 AM",Dr. Who,ENT,1 Main St., Cough,,No',
        'Ann Lee,20.05.1985,F,July 15, 2021 10:00 AM,Dr. Who,ENT,1 Main St., Cough,,No',
    ]
    recs = records(classify(split_lines(lines_df(spark, lines))))
    feed_like = recs.select(
        F.col("source_file").alias("batch_file"), "line_no", F.lit(None).cast("timestamp_ntz").alias("received_at"), *RECORD_FIELDS
    )
    rows = to_silver(to_bronze(feed_like)).collect()
    assert [(r.line_no, r.follow_up) for r in rows] == [(2, True)]
