"""Jobs that were stopped or run again must not change or repeat rows."""

import datetime as dt

from carebeam.functions.keys import patient_key
from carebeam.plans.masters import doctor_master_upsert, patient_master_upsert
from carebeam.sources.text_lines import classify, records, split_lines
from carebeam.streaming.feed_stream import write_batch_once
from pyspark.sql import functions as F


def test_second_upsert_changes_nothing(spark, data_dir):
    for job in (patient_master_upsert, doctor_master_upsert):
        first, second = job(spark, f"{data_dir}/sf0.001"), job(spark, f"{data_dir}/sf0.001")
        assert first.count() == second.count() and first.exceptAll(second).count() == 0


def test_batch_replayed_after_a_stop_during_its_write(spark, tmp_path):
    rows = spark.range(10)
    half_written = tmp_path / "_attempts" / "batch=0-stopped"
    half_written.mkdir(parents=True)
    (half_written / "part-0.parquet").write_bytes(b"half a file, made up for the test")
    for _ in range(2):
        write_batch_once(rows, f"{tmp_path}/batch=0")
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_patient_key_ignores_the_session_time_zone(spark):
    born = spark.createDataFrame([("Ann", dt.datetime(1985, 11, 2))], "name string, born timestamp_ntz")
    keys = set()
    for zone in ("America/Sao_Paulo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.add(born.select(patient_key(F.col("name"), F.col("born"))).first()[0])
    assert len(keys) == 1


def test_lines_with_quoted_date_halves_and_many_quotes(spark):
    # Lines made up for the test.
    lines = [
        'Ann,1985-11-02,F,"July 22",2021 10:00 AM,Dr. A,Cardiology,Here,Cough,x,Yes',
        'Ann,1985-11-02,F,July 22,"2021 10:00 AM",Dr. A,Cardiology,Here,Cough,x,Yes\r',
        'Ann,1985-11-02,F,x,Dr. A,Cardiology,Here,Cough,"' + '""' * 20_000 + '",Yes',
        "a,b,c,d,e,f,g,h,i,j\r\r",
    ]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    found = {r.line_no: r for r in records(classify(split_lines(table))).collect()}
    assert found[0].appointment_datetime == found[1].appointment_datetime == "July 22 2021 10:00 AM"
    assert len(found[2].note) == 20_000
    assert found[3].follow_up == "j\r"
