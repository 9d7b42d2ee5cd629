import datetime as dt

from carebeam.sources.csv_export import as_text, read_csv_text, write_csv


def test_csv_export_round_trips_exactly(spark, tmp_path):
    # Rows made up for the test, with commas, quotes, padding, a line break and nulls.
    rows = [
        ("f1", 2, dt.datetime(2021, 1, 1, 8, 0, 0, 123456), ' Ann, "Jr"', True, None),
        ("f1", 3, dt.datetime(2021, 1, 1, 8, 0, 0, 123456), "Bo\nline two", False, dt.datetime(1990, 1, 2)),
        ("f2", 4, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "batch_file string, line_no long, received_at timestamp_ntz, patient_name string, follow_up boolean, date_of_birth timestamp_ntz"
    )
    version = write_csv(df, str(tmp_path / "export"))
    back = read_csv_text(spark, version, df.columns)
    expected = sorted(tuple(r) for r in as_text(df).collect())
    assert sorted(tuple(r) for r in back.collect()) == expected
    texts = {r.line_no: r for r in as_text(df).collect()}
    assert texts["2"].received_at == "2021-01-01 08:00:00.123456"
    assert texts["2"].follow_up == "True" and texts["3"].follow_up == "False"
    assert texts["3"].date_of_birth == "1990-01-02 00:00:00"


def test_files_stay_small_however_many_rows_a_task_writes(spark, tmp_path):
    version = write_csv(spark.range(0, 25, 1, 1), str(tmp_path / "export"), rows_per_file=10)
    assert len(read_csv_text(spark, version, ["id"]).inputFiles()) == 3
    assert read_csv_text(spark, version, ["id"]).count() == 25
