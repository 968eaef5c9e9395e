"""Test resent event grouping and misspelling clustering against a brute-force pairwise search."""

from collections import Counter
from itertools import combinations

from camtally.plans.quality.names import cluster_misspellings
from camtally.plans.quality.queries import item_name_clusters
from camtally.plans.ranking.queries import resent_event_groups
from camtally.plans.ranking.resends import event_groups
from camtally.sources.tables import Tables
from tests.brute_force import is_one_edit_apart, find_connected_components
from tests.build import LARGEST, SMALLEST, detections
from tests.compare import assert_rows_equal, rows_of


def expected_events(rows):
    complete_rows = {row[1:] for row in rows if None not in row[1:]}
    edges = (
        (left[1], right[1])
        for left, right in combinations(complete_rows, 2)
        if (left[0], left[2]) == (right[0], right[2]) and abs(left[3] - right[3]) <= 2
    )
    return [
        (detection_id, min(ids), len(ids))
        for ids in find_connected_components(edges)
        for detection_id in ids
    ]


def expected_name_clusters(rows):
    counts = Counter(row[3] for row in rows if row[3] is not None)
    clusters = find_connected_components(
        pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)
    )
    return [
        (
            name,
            counts[name],
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]


def load_edge_case_rows(spark, folder):
    return list(rows_of(Tables(spark, folder).detections()).elements())


def test_event_groups_match_brute_force_on_edge_cases(spark, odd_folder):
    expected = expected_events(load_edge_case_rows(spark, odd_folder))
    assert len({event_id for _, event_id, _ in expected}) > 5
    assert_rows_equal(resent_event_groups(spark, odd_folder), expected)


def test_event_groups_link_across_time_duplicates_and_bursts(spark, no_broadcast):
    chain = [(1, 7, 1000 - step, "car", 16_300 + 2 * step) for step in range(90)]
    bridge = [(2, 8, 1000, "bus", 5), (None, 8, 3, "bus", 7), (2, 8, 4, "bus", 10)]
    burst = [(1, 9, 2000 + n, "", 0) for n in range(50)] * 2
    boundary_rows = [
        (1, 7, 5, "car", SMALLEST),
        (1, 7, 6, "car", LARGEST),
        (1, 7, 7, "car", LARGEST - 2),
    ]
    unlinked = [
        (1, None, 8, "car", 1),
        (1, None, 9, "car", 1),
        (1, 7, 10, "Car", 16_300),
    ]
    rows = [*chain, *bridge, *burst, *boundary_rows, *unlinked]
    expected = expected_events(rows)
    assert {row[1:] for row in expected} == {(3, 91), (2000, 50), (6, 2)}
    assert_rows_equal(event_groups(detections(spark, rows)), expected)


def test_name_clusters_match_brute_force_on_edge_cases(spark, odd_folder):
    expected = expected_name_clusters(load_edge_case_rows(spark, odd_folder))
    assert "y" * 5001 in {row[0] for row in expected}
    assert_rows_equal(item_name_clusters(spark, odd_folder), expected)


def test_name_clusters_are_transitive_and_use_most_frequent_name(spark, no_broadcast):
    names = [
        "cold",
        "cord",
        "card",
        "ward",
        "ward",
        "warm",
        "warm",
        "wrap",
        "ab",
        "ba",
        None,
    ]
    rows = [(1, 1, 1, name, 1) for name in names]
    expected = expected_name_clusters(rows)
    assert {row[2:] for row in expected} == {("ward", 5)}
    assert_rows_equal(cluster_misspellings(detections(spark, rows)), expected)
