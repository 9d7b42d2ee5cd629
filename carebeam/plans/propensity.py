"""A model of which visits are flagged for follow-up.

A logistic regression over specialty, reason, doctor and age at visit, trained
on a deterministic hash split of the labelled silver rows, its L2 strength
chosen on a validation bucket. Every visit is scored, with or without a
follow-up flag; labelled ones the model never saw are marked.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.calendar import age_in_full_years
from carebeam.operators.store import materialize
from carebeam.plans.silver import silver_from_feed
from carebeam.session import scratch_path

# Labelled visits are split by a hash of their key into five buckets: one is held
# out to judge the model, one validates the regularisation strength, three train.
SPLIT_BUCKETS = 5
HELD_OUT_BUCKET = 0
VALIDATION_BUCKET = 1
REG_GRID = (0.01, 0.1, 1.0, 10.0)


def propensity_frame(silver: DataFrame) -> DataFrame:
    """Visits with features and label, and a stable hash bucket for those that have a label."""
    age = age_in_full_years(F.col("date_of_birth"), F.to_date("appointment_datetime"))
    return silver.select(
        "batch_file",
        "line_no",
        F.coalesce("specialty", F.lit("unknown")).alias("specialty"),
        F.coalesce("reason", F.lit("unknown")).alias("reason"),
        F.coalesce("doctor_name", F.lit("unknown")).alias("doctor_name"),
        F.coalesce(age, F.lit(-1)).cast("double").alias("age"),
        F.col("follow_up").cast("double").alias("label"),
        F.when(
            F.col("follow_up").isNotNull(), F.pmod(F.xxhash64("batch_file", "line_no"), F.lit(SPLIT_BUCKETS)).cast("int")
        ).alias("bucket"),
    )


def feature_pipeline() -> Pipeline:
    """One-hot encoded specialty, reason and doctor plus age, as one feature vector."""
    cats = ["specialty", "reason", "doctor_name"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["age"], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler])


def _fit_stored(reg: float, rows: DataFrame, spark: SparkSession) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression, store it and load it back.

    A loaded model carries no training summary, whose reference to the
    session would otherwise be serialised with every scoring task.
    """
    path = scratch_path(spark, "propensity-model")
    LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg).fit(rows).write().save(path)
    return LogisticRegressionModel.load(path)


def accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect()[0]
    return float(row.a or 0.0)


def follow_up_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit with its follow-up label, if any, predicted probability and prediction.

    ``held_out`` marks labelled visits the model was not fitted on; only they
    tell how good it is. Visits without a label have no bucket, so no filter
    on buckets lets them into a fit.

    The encoders are fitted once on the training rows and the feature vectors
    stored, so each candidate regression reads ready features. Doctors number
    in the hundreds, so the one-hot features are many and sparse; the L2
    strength is chosen by accuracy on the validation bucket, then the model is
    refitted on training and validation rows together.
    """
    frame = propensity_frame(silver_from_feed(spark, folder))
    training = frame.where(~F.col("bucket").isin(HELD_OUT_BUCKET, VALIDATION_BUCKET))
    encoders = feature_pipeline().fit(training)
    features = materialize(
        encoders.transform(frame).select("batch_file", "line_no", "features", "label", "bucket"), "propensity-features"
    )
    fit_rows = features.where(~F.col("bucket").isin(HELD_OUT_BUCKET, VALIDATION_BUCKET))
    validation = features.where(F.col("bucket") == VALIDATION_BUCKET)
    scores = {reg: accuracy(_fit_stored(reg, fit_rows, spark).transform(validation)) for reg in REG_GRID}
    best = max(REG_GRID, key=lambda reg: (scores[reg], reg))
    model = _fit_stored(best, features.where(F.col("bucket") != HELD_OUT_BUCKET), spark)
    return model.transform(features).select(
        "batch_file",
        "line_no",
        F.col("label").cast("boolean").alias("follow_up"),
        F.get(vector_to_array(F.col("probability")), 1).alias("probability"),
        F.col("prediction").cast("boolean").alias("predicted_follow_up"),
        F.coalesce(F.col("bucket") == HELD_OUT_BUCKET, F.lit(False)).alias("held_out"),
    )
