import datetime as dt

from pyspark.sql import functions as F

from carebeam.plans.bronze import to_bronze
from carebeam.plans.dashboard import age_bins, filter_visits, hour_matrix, weekday_hour
from carebeam.plans.gold import build_gold, published_patients, summary_stats
from carebeam.plans.masters import merge_doctors, merge_patients
from carebeam.plans.silver import clean_records, to_silver
from carebeam.plans.warehouse import PublishCheckFailed, Published, publish, to_published
from tests.conftest import feed_rows

T0 = dt.datetime(2021, 1, 1, 8)
T1 = dt.datetime(2021, 3, 2, 8)

# Visits made up for the test.
VISITS = [
    dict(line_no=2, patient_name="Ann", patient_dob="1980-01-02", patient_gender="F", appointment_datetime="2021-01-01 09:00:00", doctor_name="Dr. A", doctor_specialty="ENT", follow_up="Yes"),
    dict(line_no=3, patient_name=" Ann ", patient_dob="02/01/1980", patient_gender="Female", appointment_datetime="01-01-2021 09:00", doctor_name="Dr. B", doctor_specialty="ENT", follow_up="No"),
    dict(line_no=4, patient_name="Ann", patient_dob="1980-01-02", patient_gender="M", appointment_datetime="2021-01-05 10:00:00", doctor_name="Dr. A", doctor_specialty="ENT", follow_up="no"),
    dict(line_no=5, patient_name="NULL", patient_dob="Unknown", patient_gender="U", appointment_datetime="", doctor_name="Dr. A", doctor_specialty="Derm", follow_up="maybe"),
    dict(line_no=6, patient_name=None, patient_dob=None, patient_gender=None, appointment_datetime=None, doctor_name=None, doctor_specialty=None, follow_up=None),
    dict(line_no=7, patient_name="Bo", patient_dob="1990-03-04", patient_gender="M", appointment_datetime="2021-12-31 23:30:00", doctor_name=None, doctor_specialty="Derm", follow_up="true"),
    dict(line_no=2, batch_file="landing/test/file_b.csv", received_at=T1, patient_name="Bo", patient_dob="04-03-1990", appointment_datetime="31.12.2021 23:30", doctor_name="Dr. C", doctor_specialty="Derm", follow_up="true"),
]


def silver_of(spark, rows=VISITS):
    return to_silver(to_bronze(feed_rows(spark, rows)))


def test_silver_keeps_first_visit_and_is_idempotent(spark):
    silver = silver_of(spark)
    keys = sorted((r.batch_file[-10:], r.line_no) for r in silver.collect())
    # line 3 repeats line 2's visit, line 6 repeats line 5's (all-null key), file_b line 2 repeats line 7.
    assert keys == [("file_a.csv", 2), ("file_a.csv", 4), ("file_a.csv", 5), ("file_a.csv", 7)]
    again = to_silver(to_bronze(feed_rows(spark, VISITS))).drop("ingestion_date")
    assert silver.drop("ingestion_date").exceptAll(again).count() == 0
    from carebeam.plans.silver import drop_repeated_visits

    assert drop_repeated_visits(silver).count() == silver.count()


def test_facts_are_numbered_without_attributes_they_do_not_need(spark):
    files = build_gold(silver_of(spark)).facts.inputFiles()
    stored = set(spark.read.parquet(*files).columns)
    assert {"patient_name", "date_of_birth", "doctor_id", "notes"} <= stored
    assert not {"patient_id", "doctor_name", "specialty", "gender"} & stored


def test_patients_are_moved_before_they_are_compared(spark):
    # Patients made up for the test; a missing name and the name "nan" have one key.
    rows = [(None, "Male", 3), ("nan", "Female", 2), ("Ann", None, 5), ("Ann", "Female", 6)]
    silver = spark.createDataFrame(rows, "patient_name string, gender string, line_no long").selectExpr(
        "*", "timestamp_ntz'1980-01-02' AS date_of_birth", "timestamp_ntz'2021-01-01' AS received_at", "'a.csv' AS batch_file"
    )
    patients = published_patients(silver)
    assert {(r.patient_name, r.gender) for r in patients.collect()} == {("nan", "Female"), ("Ann", None)}
    sources = patients._jdf.queryExecution().sparkPlan().toString().split("RepartitionBy")[-1].split("Exchange")[-1]
    assert "Sort" not in sources and "WindowGroupLimit" not in sources


def test_gold_laws_and_summary(spark):
    silver = silver_of(spark)
    gold = build_gold(silver)
    facts = gold.facts
    assert facts.count() == silver.count()
    assert sorted(r.appointment_id for r in facts.collect()) == [1, 2, 3, 4]
    assert facts.join(gold.patients, "patient_id", "left_anti").count() == 0
    assert facts.join(gold.doctors, "doctor_id", "left_anti").count() == 0
    doctors = {(r.doctor_name, r.specialty): r.doctor_id for r in gold.doctors.collect()}
    assert doctors == {("Dr. A", "ENT"): 1, ("Dr. A", "Derm"): 2, (None, "Derm"): 3}
    s = summary_stats(gold.patients, gold.doctors, facts).collect()[0]
    assert s.total_appointments == 4 and s.total_doctors == 3
    assert s.specialties == ["ENT", "Derm"]
    assert s.date_range == "2021-01-01 to 2021-12-31"
    assert s.follow_up_ratio == "2/4"


def test_publish_checks_before_writing(spark, tmp_path):
    gold = build_gold(silver_of(spark))
    published = to_published(gold)
    out = publish(published, str(tmp_path / "lake"), database="test_wh")
    assert out["appointments"].count() == 4
    assert out["patients"].count() == out["patients"].select("patient_id").distinct().count()
    broken = Published(
        patients=published.patients.unionByName(published.patients),
        doctors=published.doctors,
        appointments=published.appointments,
        raw=published.raw,
    )
    try:
        publish(broken, str(tmp_path / "lake"), database="test_wh")
        raise AssertionError("publish accepted a repeated key")
    except PublishCheckFailed:
        pass
    assert spark.table("test_wh.patients").count() == out["patients"].count()


def test_dashboard_filters_and_matrix(spark):
    gold = build_gold(silver_of(spark))
    from carebeam.plans.dashboard import analytics_view

    view = analytics_view(gold)
    assert filter_visits(view).count() == 3
    assert filter_visits(view, end_date="2021-12-31").count() == 3
    assert filter_visits(view, start_date="2021-01-02").count() == 2
    assert filter_visits(view, doctor="Dr. A").count() == 2
    matrix = {r.day_of_week: r for r in hour_matrix(weekday_hour(filter_visits(view))).collect()}
    assert matrix["Friday"].h09 == 1 and matrix["Friday"].h23 == 1 and matrix["Friday"].h10 == 0
    ends = view.where("start_time is not null").select(((F.unix_timestamp("end_time") - F.unix_timestamp("start_time")) / 60).alias("m")).collect()
    assert all(30 <= r.m <= 89 for r in ends)


def test_age_bins_equal_ages_give_one_bin(spark):
    df = spark.createDataFrame([(40,), (40,), (None,)], "age int")
    rows = age_bins(df, 20).collect()
    assert [(r.bin, r.age_from, r.age_to, r.patient_count) for r in rows] == [(0, 40, 40, 2)]
    df2 = spark.createDataFrame([(a,) for a in range(0, 100)], "age int")
    rows2 = sorted(age_bins(df2, 20).collect())
    assert len(rows2) == 20 and all(r.patient_count == 5 for r in rows2)


def test_master_merges_are_idempotent(spark):
    old = dt.datetime(2020, 1, 1)
    run = dt.datetime(2021, 6, 1)
    master = spark.createDataFrame(
        [("k1", "Ann", old, "Female", old, old), ("k2", "Bo", old, None, old, old), ("k3", "Cy", old, "Male", old, old)],
        "patient_id string, patient_name string, date_of_birth timestamp_ntz, gender string, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz",
    )
    published = spark.createDataFrame(
        [("k1", "Ann", old, "Male"), ("k2", "Bo", old, None), ("k4", "Di", old, "Female")],
        "patient_id string, patient_name string, date_of_birth timestamp_ntz, gender string",
    )
    merged = merge_patients(master, published, run)
    got = {r.patient_id: r for r in merged.collect()}
    assert got["k1"].gender == "Male" and got["k1"].last_loaded_at == run and got["k1"].first_loaded_at == old
    assert got["k2"].gender is None and got["k2"].last_loaded_at == old
    assert got["k3"].last_loaded_at == old
    assert got["k4"].first_loaded_at == run
    again = merge_patients(merged, published, dt.datetime(2022, 1, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))

    dmaster = spark.createDataFrame([(1, "Dr. A", "ENT", old), (7, "Dr. B", None, old)], "doctor_id long, doctor_name string, specialty string, first_loaded_at timestamp_ntz")
    dims = spark.createDataFrame([(1, "Dr. B", None), (2, "Dr. C", "ENT"), (3, "Dr. A", "ENT"), (4, "Dr. D", None)], "doctor_id long, doctor_name string, specialty string")
    merged_d = merge_doctors(dmaster, dims, run)
    ids = {(r.doctor_name, r.specialty): r.doctor_id for r in merged_d.collect()}
    assert ids == {("Dr. A", "ENT"): 1, ("Dr. B", None): 7, ("Dr. C", "ENT"): 8, ("Dr. D", None): 9}
    assert merge_doctors(merged_d, dims, run).count() == merged_d.count()


def test_clean_records_keeps_every_row(spark):
    assert clean_records(to_bronze(feed_rows(spark, VISITS))).count() == len(VISITS)


def test_publish_rerun_replaces_what_readers_see(spark, tmp_path):
    gold = build_gold(silver_of(spark))
    published = to_published(gold)
    root = str(tmp_path / "lake2")
    first = publish(published, root, database="test_wh2")
    assert first["appointments"].count() == 4
    smaller = Published(
        patients=published.patients,
        doctors=published.doctors,
        appointments=published.appointments.where("appointment_id <= 2"),
        raw=published.raw,
    )
    publish(smaller, root, database="test_wh2")
    assert spark.table("test_wh2.appointments").count() == 2
    versions = [p.name for p in (tmp_path / "lake2" / "warehouse" / "appointments").iterdir()]
    assert len([v for v in versions if v.startswith("v=")]) == 2


def test_stored_layer_reads_latest_version(spark, tmp_path):
    from carebeam.operators.store import read_layer, write_layer

    path = str(tmp_path / "layer")
    write_layer(spark.range(3), path)
    write_layer(spark.range(5), path)
    assert read_layer(spark, path).count() == 5


def test_ids_and_reports_do_not_depend_on_partitioning(spark, data_dir):
    from carebeam.plans.reports import follow_up_rates
    from carebeam.sources.tables import read_feed

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            silver = to_silver(to_bronze(read_feed(spark, f"{data_dir}/sf0.001")))
            gold = build_gold(silver)
            ids = sorted(tuple(r) for r in gold.numbered.select("batch_file", "line_no", "appointment_id", "doctor_id").collect())
            rates = sorted((tuple(r) for r in follow_up_rates(gold.keyed, ["specialty"]).collect()), key=lambda t: (t[0] is None, t[0] or ""))
            results.append((ids, rates))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
