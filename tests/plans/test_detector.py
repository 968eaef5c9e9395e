"""Test models trained on reviews: calibration against brute force, scoring on held-out reviews."""

import random
from collections import Counter

import pytest

from camtally.model import FEED, REVIEWS
from camtally.plans.detector import queries
from camtally.plans.detector.calibration import calibrate, fit_calibration
from camtally.plans.detector.scoring import fit_error_model, report_quality
from camtally.plans.sql import DEDUPLICATED_DELIVERIES
from camtally.session import overridden
from tests.brute_force import area_under_roc, fit_isotonic
from tests.build import at, delivery, feed, save, table
from tests.compare import assert_rows_equal, run_sql

BEFORE_CUTOFF = at(3 * 86_400 - 1)
AT_CUTOFF = at(3 * 86_400)
REVIEWED_DETECTIONS_SQL = f"""
    SELECT detection_oid, confidence, reviewed_at,
           true_item_name IS NOT DISTINCT FROM item_name AS is_correct
    FROM {DEDUPLICATED_DELIVERIES} LEFT JOIN (
        SELECT * FROM detection_reviews QUALIFY row_number() OVER (
            PARTITION BY detection_oid ORDER BY reviewed_at DESC, review_id DESC
        ) = 1
    ) USING (detection_oid)
    WHERE item_name IS NOT NULL
"""


def expected_calibration(outcomes):
    valid_outcomes = [
        row for row in outcomes if row[0] is not None and 0 <= row[0] <= 1
    ]
    review_counts = Counter(score for score, _ in valid_outcomes)
    correct_counts = Counter(
        score for score, is_correct in valid_outcomes if is_correct
    )
    scores = sorted(review_counts)
    fitted_rates = fit_isotonic(
        [correct_counts[s] for s in scores], [review_counts[s] for s in scores]
    )
    return [
        (score, review_counts[score], correct_counts[score], rate)
        for score, rate in zip(scores, fitted_rates)
    ]


def test_calibration_matches_brute_force_on_edge_cases(spark, odd_folder):
    rows = run_sql(REVIEWED_DETECTIONS_SQL, odd_folder).to_pylist()
    outcomes = [
        (row["confidence"], row["is_correct"]) for row in rows if row["reviewed_at"]
    ]
    assert_rows_equal(
        queries.confidence_calibration(spark, odd_folder),
        expected_calibration(outcomes),
    )


def test_calibration_pools_scores_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    scores = [rng.randrange(61) / 60 for _ in range(500)]
    outcomes = [(score, rng.random() < 0.3 + score / 3) for score in scores]
    reviewed = table(spark, "confidence double, is_correct boolean", outcomes)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        calibration = fit_calibration(reviewed, str(tmp_path / "model"))
    assert_rows_equal(calibration, expected_calibration(outcomes))


def test_saved_calibration_model_scores_new_rows(spark, tmp_path):
    path = str(tmp_path / "model")
    outcomes = [(0.25, False), (0.75, True)]
    fit_calibration(
        table(spark, "confidence double, is_correct boolean", outcomes), path
    )
    expected = [(0.0, 0.0), (0.5, 0.5), (1.0, 1.0), (-1.0, None), (None, None)]
    assert_rows_equal(
        calibrate(table(spark, "confidence double", expected), path), expected
    )


def write_synthetic_detector_tables(folder, rename_held_out=False):
    """Write synthetic feed and review tables with higher error rates for low scores and kites.

    Return a mapping from detection id to whether the detection is wrong.
    """
    rng = random.Random(2)
    deliveries, reviews, is_wrong = [], [], {}
    for n in range(3000):
        score = rng.random()
        item = rng.choice(["car", "bus", "kite"])
        is_wrong[n] = rng.random() < 0.5 * (1 - score) + 0.4 * (item == "kite")
        reported_score = rng.choice([score] * 7 + [None, -1.0, float("nan")])
        timestamp = rng.choice([n, None])
        deliveries.append(
            delivery(n, n, n, item=item, time=timestamp, confidence=reported_score)
        )
        true_name = None if is_wrong[n] else item
        if n % 3 == 0:
            reviews.append((n, n, true_name, BEFORE_CUTOFF))
        elif n % 3 == 1:
            reviews.append((n, n, "other" if rename_held_out else true_name, AT_CUTOFF))
    save(folder / "detection_feed.parquet", FEED, deliveries)
    save(folder / "detection_reviews.parquet", REVIEWS, reviews)
    return is_wrong


def test_scores_are_accurate_on_held_out_reviews_without_label_leakage(spark, tmp_path):
    is_wrong = write_synthetic_detector_tables(tmp_path / "true")
    scored = sorted(
        queries.false_detection_scores(spark, str(tmp_path / "true")).collect()
    )
    assert [row.role for row in scored] == ["train", "test", "unreviewed"] * 1000
    held_out = [
        (probability, is_wrong[n]) for n, role, probability in scored if role == "test"
    ]
    assert area_under_roc(held_out) > 0.72
    assert abs(
        sum(probability - label for probability, label in held_out)
    ) < 0.05 * len(held_out)

    write_synthetic_detector_tables(tmp_path / "renamed", rename_held_out=True)
    rescored = sorted(
        queries.false_detection_scores(spark, str(tmp_path / "renamed")).collect()
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-12
    )


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_folder", 0.65), ("odd_folder", 0)]
)
def test_scores_every_detection_with_an_item_name(spark, request, tables, least_area):
    folder = request.getfixturevalue(tables)
    detections_by_id = {
        row["detection_oid"]: row
        for row in run_sql(REVIEWED_DETECTIONS_SQL, folder).to_pylist()
    }
    scored = queries.false_detection_scores(spark, folder).collect()
    assert sorted(row.detection_oid for row in scored) == sorted(detections_by_id)
    assert all(0 <= row.wrong_probability <= 1 for row in scored)
    held_out = [
        (p, not detections_by_id[n]["is_correct"])
        for n, role, p in scored
        if role == "test"
    ]
    assert area_under_roc(held_out) >= least_area


def test_error_model_stores_statistics_per_item(spark, tmp_path):
    df = feed(spark, [delivery(n, 0, n, item=f"item {n}") for n in range(5000)])
    fit_error_model(
        df.selectExpr("*", "delivery_id % 2 = 0 AS is_correct"), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path / "records")).count() == 5000 + len(
        ["camera", "hour"]
    )


def test_report_quality_computes_evaluation_metrics(spark):
    rows = [(0.9, False), (0.6, True), (0.4, False), (0.1, True)]
    scored = table(spark, "wrong_probability double, is_correct boolean", rows)
    assert report_quality(scored) == pytest.approx((4, 0.5, 0.5, 0.75))
    assert report_quality(scored.filter("is_correct")).area_under_roc is None
