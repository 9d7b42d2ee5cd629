from pyspark.sql import functions as F

from carebeam.plans.propensity import follow_up_propensity
from carebeam.plans.silver import silver_from_feed


def test_propensity_scores_every_visit_and_matches_majority_on_held_out(spark, data_dir):
    every = follow_up_propensity(spark, f"{data_dir}/sf0.01").cache()
    visits = silver_from_feed(spark, f"{data_dir}/sf0.01").select("batch_file", "line_no", "follow_up")
    assert visits.where("follow_up is null").count() > 0
    predicted = every.where("probability between 0 and 1 and predicted_follow_up is not null")
    assert predicted.select(*visits.columns).exceptAll(visits).count() == 0
    assert predicted.count() == visits.count()
    scored = every.where("held_out")
    assert scored.where("follow_up is null").count() == 0
    stats = scored.agg(
        F.avg((F.col("follow_up") == F.col("predicted_follow_up")).cast("double")).alias("accuracy"),
        F.avg(F.col("follow_up").cast("double")).alias("positive_rate"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    majority = max(stats.positive_rate, 1 - stats.positive_rate)
    assert stats.n > 100
    assert stats.accuracy >= majority - 0.02
    labelled = silver_from_feed(spark, f"{data_dir}/sf0.01").where("follow_up is not null").count()
    assert stats.n < labelled / 3
