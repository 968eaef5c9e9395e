"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from camtally.plans.capacity import queries, sketches, skew
from camtally.plans.quality.queries import partition_profile
from camtally.plans.ranking.sql import LOCATION_ITEM_COUNTS
from camtally.plans.sql import ARRIVAL_SECOND, IS_DATED
from tests.build import START_SECOND, detections
from tests.compare import assert_rows_equal, get_physical_plan, run_sql


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def assert_top_items_close(estimates, counts):
    rankings = defaultdict(list)
    exact_counts = defaultdict(Counter)
    for location, item, row_count in counts:
        exact_counts[location][item] = row_count
    for location, rank, item, estimate in sorted(estimates.collect()):
        rankings[location].append((-estimate, item))
        assert rank == len(rankings[location])
        assert (
            abs(estimate - exact_counts[location][item])
            <= exact_counts[location].total() / 100
        )
    assert rankings.keys() == exact_counts.keys()
    for location, entries in rankings.items():
        item_counts, top_items = exact_counts[location], {item for _, item in entries}
        assert entries == sorted(entries)
        assert (
            len(top_items & item_counts.keys())
            == len(entries)
            == min(10, len(item_counts))
        )
        max_omitted_count = max(
            (item_counts[item] for item in item_counts.keys() - top_items), default=0
        )
        assert (
            max_omitted_count
            <= min(item_counts[item] for item in top_items) + item_counts.total() / 50
        )


def test_approx_top_items_within_error_bounds(spark, folder):
    estimates = queries.approx_top_items(spark, folder)
    assert_top_items_close(estimates, query_exact_rows(LOCATION_ITEM_COUNTS, folder))


def test_approx_top_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(60_000, numPartitions=5).selectExpr(
        "id % 2 AS geographical_location_oid",
        "concat('item ', if(id % 4 = 0, id % 60, id)) AS item_name",
    )
    counts = df.groupBy(*df.columns).count().collect()
    estimates = sketches.estimate_top_items(df)
    assert get_physical_plan(estimates).count("Exchange") == 1
    assert_top_items_close(estimates, counts)


def test_approx_distinct_detections_within_error_bounds(spark, folder):
    expected = query_exact_rows(
        "SELECT geographical_location_oid, count(*), count(DISTINCT detection_oid) FROM detections"
        " WHERE geographical_location_oid IS NOT NULL GROUP BY ALL ORDER BY ALL",
        folder,
    )
    actual = sorted(queries.approx_distinct_detections(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )


def test_daily_summaries_merge_across_date_ranges_without_double_counting(spark):
    ids_by_day = {0: range(0, 20), 1: range(10, 30), 2: range(25, 40)}
    rows = [
        (1, 1, n, "car", START_SECOND + day * 86_400)
        for day in ids_by_day
        for n in ids_by_day[day]
    ]
    summaries = sketches.daily_summaries(
        detections(spark, [*rows, (1, 1, 99, None, None)])
    )
    assert_rows_equal(sketches.estimate_distinct_detections(summaries), [(1, 56, 41)])
    range_estimates = sketches.estimate_distinct_detections(
        summaries, date(2025, 3, 25), date(2025, 3, 26)
    )
    assert_rows_equal(range_estimates, [(1, 35, 30)])


def test_approx_arrival_delays_within_error_bounds(spark, folder):
    delays_by_location = dict(
        query_exact_rows(
            f"SELECT geographical_location_oid, list({ARRIVAL_SECOND} - timestamp_detected)"
            f" FROM detection_feed WHERE geographical_location_oid IS NOT NULL AND {IS_DATED}"
            " GROUP BY ALL",
            folder,
        )
    )
    actual = queries.approx_arrival_delays(spark, folder).collect()
    assert sorted(row[0] for row in actual) == sorted(delays_by_location)
    for location, row_count, *quantiles, max_delay in actual:
        delays = delays_by_location[location]
        assert (row_count, max_delay) == (len(delays), max(delays))
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert estimate in delays
            assert (
                sum(delay <= estimate for delay in delays)
                >= (probability - 0.01) * row_count
            )
            assert (
                sum(delay < estimate for delay in delays)
                <= (probability + 0.01) * row_count
            )


def test_sampled_hot_locations_are_exact_for_small_tables(spark, folder):
    counts = Counter(
        query_exact_rows("SELECT geographical_location_oid FROM detections", folder)
    )
    shares = [
        (location, row_count / counts.total())
        for (location,), row_count in counts.items()
    ]
    expected = [
        (location, share)
        for location, share in shares
        if location is not None and share > 0.01
    ]
    assert_rows_equal(queries.hot_locations_sampled(spark, folder), expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_sampling_detects_hot_locations_in_sorted_input(spark, seed):
    df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id < 660000 THEN 1 WHEN id < 700000 THEN 2 WHEN id < 708000 THEN 3"
        " WHEN id >= 900000 THEN 10 + id % 5000 END AS geographical_location_oid"
    )
    hot_locations = skew.sample_hot_locations(df, seed=seed)
    assert dict(hot_locations.collect()) == pytest.approx({1: 0.33, 2: 0.02}, abs=0.005)
    assert skew.collect_location_ids(hot_locations) == {1, 2}


def test_partition_profile_counts_all_rows_per_file(spark, odd_folder):
    profile = partition_profile(spark, odd_folder)
    rows_per_file = (
        profile.groupBy("table_name", "file_name").sum("row_count").drop("file_name")
    )
    assert_rows_equal(rows_per_file, [("detections", 750), ("locations", 25)] * 2)
