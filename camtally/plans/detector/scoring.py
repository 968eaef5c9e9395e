"""Training and scoring for a model that predicts detection errors from human reviews.

The model is a logistic regression on the confidence score, the arrival delay, and target encodings
of the item, camera and hour of day. Each encoding measures how many more errors the reviews found
than the overall error rate predicts, and is shrunk toward zero for values with few reviews.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.functions.times import DAY, HOUR, arrival_delay, plausible_seconds
from camtally.model import CAMERA, CONFIDENCE, ITEM, REVIEWED_AT
from camtally.operators.joins import lookup_join
from camtally.plans.detector.evaluation import IS_CORRECT, has_valid_confidence

logger = logging.getLogger(__name__)

ERROR_PROBABILITY = "wrong_probability"

# Prior variance of the item, camera and hour effects, on the log-odds scale.
PRIOR_VARIANCE = 0.4
EXAMPLES_PER_TASK = 100_000

_ERROR_STATS_SCHEMA = "subject string, excess double, weight double"


class QualityMetrics(NamedTuple):
    """Model evaluation metrics on held-out reviews."""

    row_count: int
    wrong_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def assign_split(cutoff: datetime) -> Column:
    """Assign ``train`` to reviews before the cutoff, ``test`` to others, else ``unreviewed``."""
    reviewed_at = F.col(REVIEWED_AT)
    train_case = F.when(reviewed_at < F.lit(cutoff), "train")
    return train_case.when(reviewed_at.isNotNull(), "test").otherwise("unreviewed")


def fit_error_model(training: DataFrame, model_path: str) -> None:
    """Fit the model on reviewed detections and save it."""
    [(row_count, error_count)] = training.agg(
        F.count("*"), F.count_if(~F.col(IS_CORRECT))
    ).collect()
    error_rate = (error_count + 1) / (row_count + 2)
    excess = F.col("is_wrong") - error_rate
    weight = F.lit(error_rate * (1 - error_rate))
    labelled = training.select("*", _is_wrong())
    stats_key = F.explode(F.array(*_error_stats_keys().values()))
    error_stats = labelled.withColumn("subject", stats_key).groupBy("subject")
    error_stats = error_stats.agg(
        F.sum(excess).alias("excess"), F.sum(weight).alias("weight")
    )
    error_stats.write.parquet(f"{model_path}/records")

    # Leave-one-out encoding: exclude each review from its own error stats to avoid target leakage.
    features = _build_features(own_excess=excess, own_weight=weight)
    examples = _join_error_stats(labelled, model_path).withColumns(features)
    # One all-zero dummy example per class keeps the fit finite when the data has only one class.
    dummies = training.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS is_wrong"
    )
    examples = examples.select("is_wrong", *features).unionByName(
        dummies, allowMissingColumns=True
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples.fillna(0).repartition(row_count // EXAMPLES_PER_TASK + 1)
    )
    l2_penalty = 1 / (row_count + 2)
    regression = LogisticRegression(
        labelCol="is_wrong", regParam=l2_penalty, standardization=False
    )
    regression.fit(vectors).save(f"{model_path}/regression")


def score_detections(detections: DataFrame, model_path: str) -> DataFrame:
    """Add ``wrong_probability`` using a saved model. Null features are treated as zero."""
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    terms = zip(
        model.coefficients.toArray().tolist(), _build_features().values(), strict=True
    )
    log_odds = sum(
        (coefficient * value for coefficient, value in terms), model.intercept
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias(ERROR_PROBABILITY)
    return _join_error_stats(detections, model_path).select(
        *detections.columns, probability
    )


def report_quality(scored: DataFrame) -> QualityMetrics:
    """Log and return evaluation metrics for the scores of reviewed detections."""
    predictions = scored.select(_is_wrong(), ERROR_PROBABILITY)
    [(row_count, error_rate, mean_probability)] = predictions.agg(
        F.count("*"), F.avg("is_wrong"), F.avg(ERROR_PROBABILITY)
    ).collect()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=ERROR_PROBABILITY, labelCol="is_wrong"
    )
    auc = evaluator.evaluate(predictions) if row_count and 0 < error_rate < 1 else None
    metrics = QualityMetrics(row_count, error_rate, mean_probability, auc)
    logger.info("Scores on held-out reviews: %s", metrics)
    return metrics


def _is_wrong() -> Column:
    return (~F.col(IS_CORRECT)).cast("double").alias("is_wrong")


def _error_stats_keys() -> dict[str, Column]:
    """Build the item, camera and hour join keys from each feature's name and nullable value."""
    hour = F.floor(plausible_seconds() % DAY / HOUR)
    values = {"_item": F.col(ITEM), "_camera": F.col(CAMERA), "_hour": hour}
    return {
        feature: F.concat_ws(":", F.lit(feature), value)
        for feature, value in values.items()
    }


def _join_error_stats(detections: DataFrame, model_path: str) -> DataFrame:
    error_stats = detections.sparkSession.read.schema(_ERROR_STATS_SCHEMA).parquet(
        f"{model_path}/records"
    )
    joined = detections
    for feature, join_key in _error_stats_keys().items():
        feature_stats = error_stats.filter(F.col("subject").startswith(feature))
        lookup = feature_stats.select(
            "subject", F.struct("excess", "weight").alias(feature)
        )
        keyed, skew_reference = (
            df.withColumn("subject", join_key) for df in (joined, detections)
        )
        joined = lookup_join(
            keyed, lookup, "subject", "left", skewed_like=skew_reference
        )
    return joined


def _build_features(
    own_excess: Column | float = 0.0, own_weight: Column | float = 0.0
) -> dict[str, Column]:
    """Build the feature columns for detections already joined to their error stats."""
    raw_score = F.col(CONFIDENCE)
    score = F.when(has_valid_confidence(), raw_score).when(
        raw_score.between(1, 100), raw_score / 100
    )
    features = {
        "_log_odds": F.log((score + 0.02) / (1.02 - score)),
        "_unscored": score.isNull().cast("double"),
        "_log_delay": F.log1p(F.abs(arrival_delay())),
    }
    for name in _error_stats_keys():
        excess = F.col(name)["excess"] - own_excess
        weight = F.col(name)["weight"] - own_weight
        features[f"{name}_effect"] = excess / (weight + 1 / PRIOR_VARIANCE)
    return {name: F.zeroifnull(value) for name, value in features.items()}
