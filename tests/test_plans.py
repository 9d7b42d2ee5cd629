import pytest

from carebeam.plans import dashboard, gold, reports, visits
from carebeam.plans.bronze import to_bronze
from carebeam.plans.silver import to_silver
from carebeam.sources.tables import read_feed


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.follow_up_by_specialty,
        reports.patient_visit_frequency,
        visits.repeat_visit_gaps,
        visits.top_reasons_by_specialty,
        gold.fact_appointments_job,
        dashboard.weekday_hour_matrix,
    ],
)
def test_batch_jobs_have_no_python_udfs(spark, data_dir, job):
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    silver = to_silver(to_bronze(read_feed(spark, f"{data_dir}/sf0.001")))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    optimized = silver._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in optimized


def test_scan_reads_only_needed_columns(spark, data_dir):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    silver = to_silver(to_bronze(read_feed(spark, f"{data_dir}/sf0.001")))
    monthly = silver.groupBy(F.date_format("appointment_datetime", "yyyy-MM")).count()
    plan = physical_plan(monthly)
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas
    for schema in schemas:
        assert "note:" not in schema and "appointment_location:" not in schema
        assert "appointment_datetime:" in schema


def test_doctor_ids_are_attached_without_shuffling_facts(spark, data_dir):
    from carebeam.plans.dashboard import weekly_appointments
    from carebeam.plans.gold import fact_appointments_job, gold_from_feed

    plan = fact_appointments_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    # A second report reads the numbered facts that the first one stored.
    weekly_appointments(spark, f"{data_dir}/sf0.001")
    files = gold_from_feed(spark, f"{data_dir}/sf0.001").numbered.inputFiles()
    assert gold_from_feed(spark, f"{data_dir}/sf0.001").numbered.inputFiles() == files
