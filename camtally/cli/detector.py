"""Commands for training models on human reviews and scoring new detections."""

from argparse import Namespace

from pyspark.sql import SparkSession

from camtally.cli.options import add_command, add_group, instant
from camtally.model import FEED, REVIEWS
from camtally.plans.copies import deduplicate_deliveries
from camtally.plans.detector import scoring
from camtally.plans.detector.calibration import calibrate, fit_calibration
from camtally.plans.detector.evaluation import get_reviewed_detections
from camtally.sources.sinks import check_output_path, replace_table
from camtally.sources.tables import read_table
from camtally.sources.workspace import discarding_intermediates, materialize

_FEED = "the stored feed"


def add_commands(subparsers) -> None:
    job_subparsers = add_group(
        subparsers, "detector", "Train or apply the models of the detector's errors."
    )
    parser = add_command(
        job_subparsers,
        "train",
        _train,
        feed=_FEED,
        reviews="human checks",
        models="a new folder",
    )
    parser.add_argument(
        "--cutoff", required=True, type=instant, help="later reviews only test"
    )
    add_command(
        job_subparsers,
        "score",
        _score,
        feed=_FEED,
        models="trained models",
        output="the scored detections",
    )


def _train(spark: SparkSession, given: Namespace) -> None:
    """Fit and save the confidence calibration and error models."""
    feed_df = read_table(spark, given.feed, FEED)
    reviews_df = read_table(spark, given.reviews, REVIEWS)
    split = scoring.assign_split(given.cutoff)
    with discarding_intermediates(spark):
        reviewed_df = materialize(
            get_reviewed_detections(feed_df, reviews_df), "reviewed"
        )
        train_df = reviewed_df.filter(split == "train")
        test_df = reviewed_df.filter(split == "test")
        fit_calibration(train_df, f"{given.models}/calibration")
        scoring.fit_error_model(train_df, f"{given.models}/errors")
        scoring.report_quality(
            scoring.score_detections(test_df, f"{given.models}/errors")
        )


def _score(spark: SparkSession, given: Namespace) -> None:
    """Score deduplicated detections with a calibrated confidence and an error probability."""
    check_output_path(spark, given.output, [given.feed, given.models])
    deduplicated_df = deduplicate_deliveries(read_table(spark, given.feed, FEED))
    calibrated_df = calibrate(deduplicated_df, f"{given.models}/calibration")
    replace_table(
        scoring.score_detections(calibrated_df, f"{given.models}/errors"), given.output
    )
