"""Entry points that run detector evaluation and model training on a folder of tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from camtally.model import DETECTION
from camtally.plans.detector import evaluation, scoring
from camtally.plans.detector.calibration import fit_calibration
from camtally.sources.tables import Tables
from camtally.sources.workspace import materialize, new_folder


def detector_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the detector's precision and recall per item against human reviews."""
    return evaluation.compute_precision_recall(_load_reviewed_detections(spark, folder))


def detector_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most frequent true labels among each detected item's misclassifications."""
    return evaluation.get_top_confusions(_load_reviewed_detections(spark, folder))


def confidence_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute detection counts, precision and recall at each confidence threshold."""
    return evaluation.sweep_thresholds(_load_reviewed_detections(spark, folder))


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model that maps confidence scores to probabilities of being correct."""
    return fit_calibration(
        _load_reviewed_detections(spark, folder), new_folder(spark, "calibration-model")
    )


def false_detection_scores(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2025, 3, 27, tzinfo=UTC),
) -> DataFrame:
    """Predict each detection's error probability, training on the reviews before a cutoff."""
    tables = Tables(spark, folder)
    labelled = evaluation.label_detections(tables.feed(), tables.reviews())
    labelled = materialize(
        labelled.withColumn("role", scoring.assign_split(cutoff)), "judged"
    )
    model_path = new_folder(spark, "error-model")
    scoring.fit_error_model(labelled.filter("role = 'train'"), model_path)
    scored = scoring.score_detections(labelled, model_path)
    scoring.report_quality(scored.filter("role = 'test'"))
    return scored.select(DETECTION, "role", scoring.ERROR_PROBABILITY)


def _load_reviewed_detections(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return evaluation.get_reviewed_detections(tables.feed(), tables.reviews())
