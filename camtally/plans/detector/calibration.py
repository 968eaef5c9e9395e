"""Calibration of detector confidence scores into probabilities of being correct."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.model import CONFIDENCE
from camtally.plans.detector.evaluation import IS_CORRECT, has_valid_confidence
from camtally.sources.workspace import materialize

PROBABILITY = "calibrated_probability"


def fit_calibration(reviewed: DataFrame, model_path: str) -> DataFrame:
    """Fit an isotonic regression on the reviewed detections and save the model.

    Returns each reviewed score with its counts and its calibrated probability. The fit uses one
    weighted row per score and runs in parallel over score ranges.
    """
    score_counts = (
        reviewed.filter(has_valid_confidence())
        .groupBy(CONFIDENCE)
        .agg(
            F.count("*").alias("reviewed_count"),
            F.count_if(IS_CORRECT).alias("correct_count"),
        )
    )
    score_counts = materialize(score_counts, "confidence-tallies")
    rates = score_counts.withColumn(
        "rate", F.col("correct_count") / F.col("reviewed_count")
    )
    regression = IsotonicRegression(
        featuresCol=CONFIDENCE,
        labelCol="rate",
        weightCol="reviewed_count",
        predictionCol=PROBABILITY,
    )
    regression.fit(rates).save(model_path)
    return calibrate(score_counts, model_path)


def calibrate(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``calibrated_probability`` using a saved model, interpolating between its boundaries.

    The probability is null if the score is missing or invalid, or if the training set was empty.
    """
    model = IsotonicRegressionModel.load(model_path).setFeaturesCol("_score")
    if len(model.boundaries) == 0:
        return df.withColumn(PROBABILITY, F.lit(None).cast("double"))
    is_valid = has_valid_confidence()
    scores = df.withColumn("_score", F.when(is_valid, F.abs(CONFIDENCE)).otherwise(0.0))
    predictions = model.transform(scores).drop("_score")
    return predictions.withColumn(PROBABILITY, F.when(is_valid, F.col(PROBABILITY)))
