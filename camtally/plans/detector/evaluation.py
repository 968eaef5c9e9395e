"""Detector evaluation metrics by item and by confidence threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.functions.values import explode_rows
from camtally.model import CONFIDENCE, DETECTION, ITEM, REVIEWED_AT, TRUE_ITEM
from camtally.operators.dedup import keep_highest
from camtally.operators.ranking import top_n
from camtally.plans.copies import deduplicate_deliveries

IS_CORRECT = "is_correct"
THRESHOLD_PERCENTS = range(0, 101, 5)


def label_detections(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join deduplicated detections that have an item name to their latest review.

    ``is_correct`` is whether the true item equals the detected item, or null without a review.
    """
    detections = deduplicate_deliveries(feed).filter(F.col(ITEM).isNotNull())
    labels = keep_highest(reviews, DETECTION, [REVIEWED_AT, "review_id"]).drop(
        "review_id"
    )
    is_correct = F.when(
        F.col(REVIEWED_AT).isNotNull(), F.col(ITEM).eqNullSafe(F.col(TRUE_ITEM))
    )
    # Use a sort-merge join: both sides are already partitioned and sorted by detection id.
    return detections.join(labels.hint("merge"), DETECTION, "left").withColumn(
        IS_CORRECT, is_correct
    )


def get_reviewed_detections(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the detections that have a review, with their labels."""
    return label_detections(feed, reviews).filter(F.col(REVIEWED_AT).isNotNull())


def has_valid_confidence() -> Column:
    """Check whether the confidence score is in the valid range [0, 1]."""
    return F.col(CONFIDENCE).between(0, 1)


def compute_precision_recall(reviewed: DataFrame) -> DataFrame:
    """Return the detected, true and correct counts per item, with precision and recall."""
    detected = F.col("detected_count")
    actual = F.col("true_count")
    correct = F.col("correct_count")
    item_labels = explode_rows(
        [
            {"name": F.col(ITEM), "is_detected": F.lit(True)},
            {"name": F.col(TRUE_ITEM), "is_detected": F.lit(False)},
        ]
    )
    return (
        reviewed.select(IS_CORRECT, item_labels)
        .dropna(subset="name")
        .groupBy(F.col("name").alias(ITEM))
        .agg(
            F.count_if("is_detected").alias("detected_count"),
            F.count_if(~F.col("is_detected")).alias("true_count"),
            F.count_if(F.col("is_detected") & F.col(IS_CORRECT)).alias("correct_count"),
        )
        .withColumn("item_precision", F.try_divide(correct, detected))
        .withColumn("item_recall", F.try_divide(correct, actual))
    )


def get_top_confusions(reviewed: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most frequent true labels among each detected item's misclassifications.

    A null true label means that no object was present.
    """
    errors = (
        reviewed.filter(~F.col(IS_CORRECT))
        .groupBy(ITEM, TRUE_ITEM)
        .agg(F.count("*").alias("error_count"))
    )
    totals = errors.groupBy(ITEM).agg(F.sum("error_count").alias("total"))
    share = (F.col("error_count") / F.col("total")).alias("error_share")
    return (
        top_n(errors, ITEM, TRUE_ITEM, "error_count", n, "confusion_rank")
        .join(totals, ITEM)
        .select(ITEM, "confusion_rank", TRUE_ITEM, "error_count", share)
    )


def sweep_thresholds(reviewed: DataFrame) -> DataFrame:
    """Return the passed and correct counts, precision and recall at each confidence threshold."""
    conditions = [F.col(CONFIDENCE) >= percent / 100 for percent in THRESHOLD_PERCENTS]
    totals = reviewed.filter(has_valid_confidence()).agg(
        F.array(*(F.count_if(cond) for cond in conditions)).alias("passed"),
        F.array(*(F.count_if(cond & F.col(IS_CORRECT)) for cond in conditions)).alias(
            "correct"
        ),
        F.count_if(IS_CORRECT).alias("all_correct"),
    )
    passed, correct, all_correct = map(F.col, totals.columns)
    return totals.select(
        explode_rows(
            {
                "threshold_percent": F.lit(percent),
                "passed_count": passed[index],
                "correct_count": correct[index],
                "passed_precision": F.try_divide(correct[index], passed[index]),
                "passed_recall": F.try_divide(correct[index], all_correct),
            }
            for index, percent in enumerate(THRESHOLD_PERCENTS)
        )
    )
