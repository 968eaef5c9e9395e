"""Test each report on a small dataset against hand-calculated results."""

from datetime import date

import pytest

from camtally.model import ITEM_COUNTS, LOCATION_GRANTS, LOCATION_UPDATES, LOCATIONS
from camtally.plans.capacity import skew, traffic
from camtally.plans.detector import evaluation
from camtally.plans.locations import directory, orphans
from camtally.plans.quality import clocks, duplicates, names, profiles
from camtally.plans.ranking import reports, resends, trends
from tests.build import START_SECOND, at, delivery, detections, feed, locations, table
from tests.compare import assert_rows_equal

MONDAY = date(2025, 3, 24)
NEXT_MONDAY = date(2025, 3, 31)
T, WEEK = START_SECOND, 7 * 86_400


@pytest.fixture
def counts(spark):
    rows = [(1, "van", 4), (1, "fox", 3), (1, "owl", 3), (2, "fox", 2), (2, "elk", 6)]
    return table(spark, ITEM_COUNTS, rows)


@pytest.fixture
def listed(spark):
    return locations(spark, [1, 2])


@pytest.fixture
def received(spark):
    """Raw detections: ID 1 appears three times, and the earliest row for ID 4 has unknown location 9."""
    rows = [
        *[(1, 7, 1, "van", T)] * 3,
        (1, 7, 2, "fox", T + 10),
        (1, 8, 3, "fox", T + 20),
        (9, 7, 4, "owl", T + 30),
        (1, 7, 4, "owl", T + 40),
        (1, 8, 5, None, T + 50),
    ]
    return detections(spark, rows)


@pytest.fixture
def two_weeks(spark):
    events = [
        ("van", 0),
        ("van", 2),
        ("fox", 3600),
        ("fox", WEEK),
        ("owl", WEEK),
        ("elk", -2 * T),
    ]
    return detections(
        spark, [(1, 7, n, item, T + offset) for n, (item, offset) in enumerate(events)]
    )


@pytest.fixture
def deliveries(spark):
    arrivals = [(0, 1), (0.5, 2), (9, 1), (10, 3), (10.25, 4), (3600, 2)]
    return feed(spark, [delivery(n, *arrival) for n, arrival in enumerate(arrivals)])


@pytest.fixture
def reviewed(spark):
    rows = [
        ("van", "van", 0.9),
        ("van", "fox", 0.6),
        ("van", None, 0.2),
        ("fox", "fox", 0.5),
    ]
    schema = (
        "item_name string, true_item_name string, confidence double, is_correct boolean"
    )
    return table(spark, schema, [(*row, row[0] == row[1]) for row in rows])


def test_flags_tie_with_item_outside_top_n(counts, listed):
    assert_rows_equal(
        reports.build_ranking_report(counts, listed, 2),
        [
            (1, "place 1", 1, "van", 4, 0.4, False),
            (1, "place 1", 2, "fox", 3, 0.3, True),
            (2, "place 2", 1, "elk", 6, 0.75, False),
            (2, "place 2", 2, "fox", 2, 0.25, False),
        ],
    )


def test_overall_ranking_includes_item_not_first_in_any_location(counts):
    assert_rows_equal(
        reports.rank_items_overall(counts, 2),
        [(1, "elk", 6, 1, 1), (2, "fox", 5, 2, 0)],
    )


def test_ranks_locations_per_item(counts, listed):
    fox_df = reports.rank_locations_per_item(counts, listed).filter("item_name = 'fox'")
    assert_rows_equal(
        fox_df, [("fox", 1, 1, "place 1", 3), ("fox", 2, 2, "place 2", 2)]
    )


def test_staff_ranking_sums_counts_over_granted_locations(spark, counts):
    grants_df = table(
        spark, LOCATION_GRANTS, [(70, 1), (70, 1), (71, 1), (71, 2), (72, 9)]
    )
    assert_rows_equal(
        reports.rank_items_per_staff(counts, grants_df, 2),
        [(70, 1, "van", 4), (70, 2, "fox", 3), (71, 1, "elk", 6), (71, 2, "fox", 5)],
    )


def test_ranks_items_per_day_and_excludes_undated_rows(two_weeks):
    expected = [(MONDAY, 1, 1, "van", 2), (NEXT_MONDAY, 1, 1, "fox", 1)]
    assert_rows_equal(trends.rank_items_daily(two_weeks, 1), expected)


def test_weekly_rank_change_uses_previous_rank_outside_top_n(two_weeks):
    expected = [
        (MONDAY, 1, 1, "van", 2, None, None),
        (NEXT_MONDAY, 1, 1, "fox", 1, 2, 1),
    ]
    assert_rows_equal(trends.compute_weekly_rank_changes(two_weeks, 1), expected)


def test_rollup_period_end_is_exclusive(two_weeks):
    rollup_df = trends.hourly_rollup(two_weeks)
    expected = [(at(0), 1, "van", 2, 1, MONDAY), (None, 1, "elk", 1, 1, None)]
    assert_rows_equal(rollup_df.filter("item_name IN ('van', 'elk')"), expected)
    assert_rows_equal(
        trends.rank_items_in_period(rollup_df, at(3600), at(WEEK)), [(1, 1, "fox", 1)]
    )


def test_deduplicates_resends_within_two_seconds(two_weeks):
    ranking_df = resends.rank_without_resends(two_weeks)
    expected = [(1, "fox", 2, 0), (2, "elk", 1, 0), (3, "owl", 1, 0), (4, "van", 1, 1)]
    assert_rows_equal(ranking_df, [(1, *row) for row in expected])


def test_counts_duplicates_per_camera(received):
    expected = [(7, 6, 3, 2, 3, 2 / 3), (8, 2, 2, 0, 1, 0.0)]
    assert_rows_equal(duplicates.count_duplicates_per_camera(received), expected)


def test_exact_duplicates_are_not_conflicts(received):
    assert_rows_equal(
        duplicates.find_conflicting_duplicates(received),
        [(4, 2, 2, True, False, False, True)],
    )


def test_rank_impact_shows_ranks_swapped_or_added_by_duplicates(received, listed):
    assert_rows_equal(
        duplicates.compute_rank_impact(received, listed),
        [(1, "van", 1, 2, 3, 1), (1, "fox", 2, 1, 2, 2), (1, "owl", 3, None, 1, 0)],
    )


def test_reconciles_batch_and_feed_using_earliest_records(spark, received):
    rows = [(1, 7, 1, "van", T), (1, 7, 4, "owl", T + 40), (1, 7, 6, "", None)]
    feed_df = detections(spark, rows)
    assert_rows_equal(
        duplicates.reconcile(received, feed_df),
        [
            (MONDAY, "same", 1),
            (MONDAY, "different", 1),
            (MONDAY, "batch_only", 3),
            (None, "feed_only", 1),
        ],
    )


def test_row_accounting_assigns_each_row_one_category(received, listed):
    expected = [(1, 7, 3, 0, 1, 2, 1), (9, 1, 0, 1, 0, 0, 0)]
    assert_rows_equal(profiles.account_for_rows(received, listed, 1), expected)


def test_profiles_and_deduplicates_location_table(spark):
    locations_df = table(
        spark, LOCATIONS, [(1, "b"), (1, "a"), (1, "a"), (None, "x" * 501), (2, None)]
    )
    assert_rows_equal(
        profiles.profile_columns(locations_df, "t"),
        [
            ("t", "geographical_location_oid", 5, 1, 2, 0),
            ("t", "geographical_location", 5, 1, 3, 1),
        ],
    )
    assert_rows_equal(
        directory.summarize_locations(locations_df), [(1, "a", 3, 2), (2, None, 1, 0)]
    )


def test_location_history_handles_reinsert_after_delete(spark, listed):
    rows = [(1, 1, None, True, at(5)), (2, 1, "back", False, at(9))]
    updates_df = table(spark, LOCATION_UPDATES, rows)
    assert_rows_equal(
        directory.build_location_history(listed, updates_df),
        [
            (1, 1, "place 1", None, at(5)),
            (1, 2, "back", at(9), None),
            (2, 1, "place 2", None, None),
        ],
    )


def test_finds_orphans_and_suggests_last_known_camera_location(received, listed):
    assert_rows_equal(
        orphans.find_orphans(received, listed), [(9, 7, 4, "owl", T + 30, True)]
    )
    assert_rows_equal(orphans.suggest_locations(received, listed), [(4, 7, 9, 1, 2)])


def test_coverage_includes_inactive_and_unknown_locations(received, listed):
    assert_rows_equal(
        orphans.compute_coverage(received, listed),
        [
            (1, "place 1", 4, 2, 2, T + 50),
            (2, "place 2", 0, 0, 0, None),
            (None, "(unknown)", 1, 1, 1, T + 30),
        ],
    )


def test_name_variants_map_to_most_frequent_spelling(spark):
    df = detections(
        spark, [(1, 7, 1, name, T) for name in ("a b", "a b", "A-B", "abc")]
    )
    assert_rows_equal(
        names.find_name_variants(df), [("a b", "ab", 2, "a b"), ("A-B", "ab", 1, "a b")]
    )


def test_skew_is_measured_on_all_rows(received):
    assert_rows_equal(
        skew.profile_skew(received), [(1, 7, 3, 7 / 8, 7 / 4), (9, 1, 1, 1 / 8, 1 / 4)]
    )


def test_detects_clock_skew_despite_one_late_delivery(spark):
    rows = [
        delivery(1, 0, 1, time=90),
        delivery(2, 5, 2, time=95),
        delivery(3, 9000, 3, time=99),
    ]
    assert_rows_equal(
        clocks.estimate_clock_offsets(feed(spark, rows)), [(7, 3, -90, True)]
    )


def test_peak_throughput_breaks_ties_by_earliest_second(deliveries):
    expected = [(at(0), 5, 4, 2, at(0), 0.5), (at(3600), 1, 0, 1, at(3600), 0.25)]
    assert_rows_equal(traffic.compute_hourly_throughput(deliveries, 4), expected)


def test_retry_at_window_end_counts_as_missed(deliveries):
    expected = [(9, 0, 2, 2, 0.0), (10, 1, 1, 1, 0.5)]
    assert_rows_equal(traffic.count_retries_by_window(deliveries, (9, 10)), expected)


def test_id_is_evicted_from_state_at_window_end(deliveries):
    expected = [(10, 3, at(10.25)), (60, 4, at(10.25))]
    assert_rows_equal(traffic.compute_peak_state_size(deliveries, (10, 60)), expected)


def test_misclassification_lowers_predicted_item_precision_and_true_item_recall(
    reviewed,
):
    expected = [("van", 3, 1, 1, 1 / 3, 1.0), ("fox", 1, 2, 1, 1.0, 0.5)]
    assert_rows_equal(evaluation.compute_precision_recall(reviewed), expected)
    expected_confusions = [("van", 1, "fox", 1, 0.5), ("van", 2, None, 1, 0.5)]
    assert_rows_equal(evaluation.get_top_confusions(reviewed), expected_confusions)


def test_confidence_threshold_is_inclusive(reviewed):
    sweep_df = evaluation.sweep_thresholds(reviewed).filter(
        "threshold_percent IN (50, 55, 100)"
    )
    assert_rows_equal(
        sweep_df, [(50, 3, 2, 2 / 3, 1.0), (55, 2, 1, 0.5, 0.5), (100, 0, 0, None, 0.0)]
    )
