import math

from pyspark.sql import functions as F

from carebeam.plans.estimates import approx_age_quantiles, approx_distinct_patients_by_month, approx_top_reasons
from carebeam.plans.reports import facts_for_reports
from carebeam.plans.visits import dated, with_age_at_visit


def test_distinct_patients_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.month: r.approx_patients for r in approx_distinct_patients_by_month(spark, folder).collect()}
    exact = {
        r.month: r.n
        for r in dated(facts_for_reports(spark, folder)).groupBy("month").agg(F.count_distinct("patient_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quartiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.specialty: r for r in approx_age_quantiles(spark, folder).collect()}
    facts = with_age_at_visit(facts_for_reports(spark, folder))
    ages = facts.where("age_at_visit IS NOT NULL AND age_at_visit >= 0").groupBy("specialty").agg(
        F.sort_array(F.collect_list("age_at_visit")).alias("ages")
    )
    for row in ages.collect():
        values = row.ages
        n = len(values)
        q = got[row.specialty]
        assert q.n == n
        tol = max(1, 0.01 * n)
        for p, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_frequent_reasons_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    facts = facts_for_reports(spark, folder)
    n = facts.count()
    exact = {r.reason: r["count"] for r in facts.where("reason IS NOT NULL").groupBy("reason").count().collect()}
    got = {r.reason: r.approx_visits for r in approx_top_reasons(spark, folder).collect()}
    for reason, count in exact.items():
        if count >= 0.01 * n:
            assert reason in got
        if count < 0.005 * n:
            assert reason not in got
    assert all(abs(got[r] - exact[r]) <= 0.001 * n for r in got)
