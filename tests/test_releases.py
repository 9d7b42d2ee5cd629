from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carebeam.plans.bronze import to_bronze
from carebeam.plans.gold import build_gold
from carebeam.plans.releases import current_release, publish_release
from carebeam.plans.silver import to_silver
from carebeam.plans.warehouse import PublishCheckFailed, to_published
from tests.conftest import feed_rows


def published(spark, names):
    # Patients made up for the test.
    rows = [dict(patient_name=n, appointment_datetime="2021-01-01 09:00:00", doctor_name=f"Dr. {n}") for n in names]
    return to_published(build_gold(to_silver(to_bronze(feed_rows(spark, rows)))))


def counts(release):
    return {r.table_name: (r.release, r.row_count) for r in release.row_counts().collect()}


def test_readers_switch_once_all_tables_are_sound(spark, tmp_path):
    root = str(tmp_path)
    assert current_release(spark, root) is None
    publish_release(published(spark, ["Ann"]), root)
    old = current_release(spark, root)
    one = dict.fromkeys(["patients", "doctors", "appointments"], (1, 1))
    assert counts(old) == one

    whole = published(spark, ["Ann", "Bo", None])
    stop = F.raise_error(F.lit("stopped")).cast("string")
    with pytest.raises(PySparkException):
        publish_release(replace(whole, appointments=whole.appointments.withColumn("notes", stop)), root)
    assert counts(current_release(spark, root)) == one

    orphans = whole.appointments.withColumn("doctor_id", F.lit(99).cast("long"))
    twice = whole.patients.union(whole.patients)
    for broken in (replace(whole, appointments=orphans), replace(whole, patients=twice)):
        with pytest.raises(PublishCheckFailed):
            publish_release(broken, root)
        assert counts(current_release(spark, root)) == one

    publish_release(whole, root)
    new = current_release(spark, root)
    assert counts(new) == dict.fromkeys(one, (2, 3))
    assert counts(old) == one
    new.create_views()
    joined = spark.sql("SELECT patient_name, doctor_name FROM appointments JOIN patients USING (patient_id) JOIN doctors USING (doctor_id)")
    assert {tuple(r) for r in joined.collect()} == {("Ann", "Dr. Ann"), ("Bo", "Dr. Bo"), (None, "Dr. None")}
