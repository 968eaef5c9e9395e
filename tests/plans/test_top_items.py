"""Tests for each rule of the top-N item ranking."""

import pytest

from camtally import top_items
from camtally.plans.copies import unique_detections
from camtally.plans.ranking.core import item_counts
from tests.build import detections, locations
from tests.compare import assert_rows_equal

SIGHTINGS = [
    (1, 10, 1, "van", 100),
    (1, 10, 1, "van", 100),
    (1, 10, 1, "van", 101),
    (1, 11, 2, "tram", 102),
    (1, 11, 3, "tram", 103),
    (1, 10, 4, "fox", 104),
    (2, 20, 5, "van", 200),
    (2, 20, 6, "owl", 201),
    (2, 21, 7, "van", 202),
    (8, 80, 8, "kite", 300),
]
EXPECTED_RANKING = [
    (1, 1, "tram"),
    (1, 2, "fox"),
    (1, 3, "van"),
    (2, 1, "van"),
    (2, 2, "owl"),
]


def rank(spark, rows, listed=(1, 2), n=10, **options):
    return top_items(detections(spark, rows), locations(spark, listed), n, **options)


def test_counts_deduplicated_detections_per_location(spark):
    counts_df = item_counts(detections(spark, SIGHTINGS), locations(spark, [1, 2]))
    expected = [
        (1, "van", 1),
        (1, "tram", 2),
        (1, "fox", 1),
        (2, "van", 2),
        (2, "owl", 1),
    ]
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize("n", [1, 2, 3, 2000])
def test_top_n_is_prefix_of_full_ranking(spark, n):
    assert_rows_equal(
        rank(spark, SIGHTINGS, n=n), [row for row in EXPECTED_RANKING if row[1] <= n]
    )


def test_ranking_ignores_row_order_and_duplicates(spark):
    assert_rows_equal(rank(spark, SIGHTINGS[::-1] * 3), EXPECTED_RANKING)


def test_ranking_ignores_duplicate_null_and_inactive_locations(spark):
    assert_rows_equal(
        rank(spark, SIGHTINGS, listed=[1, 1, 2, 3, None]), EXPECTED_RANKING
    )


@pytest.mark.parametrize("splits", [1, 12])
def test_hot_locations_option_does_not_change_ranking(spark, splits):
    assert_rows_equal(
        rank(spark, SIGHTINGS, hot_locations={1, 99}, splits=splits), EXPECTED_RANKING
    )


def test_dedup_keeps_location_and_item_of_earliest_record(spark):
    assert_rows_equal(
        rank(spark, [(1, 10, 1, "van", 9), (2, 20, 1, "owl", 5)]), [(2, 1, "owl")]
    )


@pytest.mark.parametrize(
    "earliest", [(8, 10, 1, "van", 1), (None, 10, 1, "van", 1), (1, 10, 1, None, 1)]
)
def test_later_duplicate_does_not_replace_filtered_earliest_record(spark, earliest):
    assert_rows_equal(rank(spark, [earliest, (1, 10, 1, "van", 2)]), [])


def test_dedup_breaks_ties_by_location_camera_and_item_with_null_timestamps_last(spark):
    rows = [
        (2, 10, 1, "a", 5),
        (1, 11, 1, "a", 5),
        (1, 10, 1, "c", 5),
        (1, 10, 1, "b", 5),
        (0, 0, 1, "a", None),
    ]
    assert_rows_equal(unique_detections(detections(spark, rows)), [(1, 10, 1, "b", 5)])


def test_item_names_are_not_normalized(spark):
    rows = [
        (1, 10, detection_id, name, 0)
        for detection_id, name in enumerate(["van", "Van", "van ", ""])
    ]
    assert_rows_equal(
        rank(spark, rows), [(1, 1, ""), (1, 2, "Van"), (1, 3, "van"), (1, 4, "van ")]
    )


def test_rejects_n_below_one_before_building_plan():
    with pytest.raises(ValueError, match="at least 1"):
        top_items(None, None, 0)
