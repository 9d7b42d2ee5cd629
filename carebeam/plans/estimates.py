"""One-pass summaries sized for very large fact tables.

* Distinct patients per month: HyperLogLog++ sketches merged per month
  (``approx_count_distinct``), a few kilobytes per group whatever the data.
* Age quartiles per specialty: Greenwald-Khanna summaries
  (``percentile_approx``) merged per specialty.
* Frequent reasons: one partial-then-final count per reason. The map side
  combines counts inside each task, so only one row per reason and task
  crosses the network, and the counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.plans.reports import facts_for_reports
from carebeam.plans.visits import dated, with_age_at_visit

# Relative standard deviation of the distinct-count sketch. One percent keeps
# a 5% error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75)
# A reason is frequent when it holds at least this share of all facts.
FREQUENT_SHARE = 0.01


def approx_distinct_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    facts = dated(facts_for_reports(spark, folder))
    return facts.groupBy("month").agg(
        F.approx_count_distinct("patient_id", rsd=DISTINCT_RSD).cast("double").alias("approx_patients")
    )


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    facts = with_age_at_visit(facts_for_reports(spark, folder))
    known = facts.where(F.col("age_at_visit").isNotNull() & (F.col("age_at_visit") >= 0))
    q = known.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_at_visit", list(QUARTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "specialty",
        "n",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def approx_top_reasons(spark: SparkSession, folder: str) -> DataFrame:
    facts = facts_for_reports(spark, folder)
    counts = facts.groupBy("reason").agg(F.count(F.lit(1)).alias("approx_visits"))
    total = facts.agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.crossJoin(total).where(
        F.col("reason").isNotNull() & (F.col("approx_visits") >= F.col("n") * F.lit(FREQUENT_SHARE))
    )
    return frequent.select("reason", "approx_visits")
