"""Test that alias learning finds the aliases in synthetic data and ignores merely similar names."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from camtally.model import DETECTION_LABELS, ITEM_CATALOG, REVIEWS
from camtally.plans.quality.aliases import apply_aliases, learn_aliases
from camtally.plans.quality.queries import item_alias_mapping, top_items_standard_names
from camtally.plans.ranking.queries import location_item_counts
from tests.build import at, delivery, detections, feed, table
from tests.compare import assert_rows_equal

ROWS_PER_NAME = {
    "bicycle": 200,
    "traffic light": 120,
    "Traffic-Light": 5,
    "traf lig": 3,
    "bycicle": 2,
    "bicyxle": 2,
    "café": 9,
    "CAFE": 1,
    "tram": 300,
    "tractor": 100,
    "tract": 4,
    "tra": 2,
    "bic": 2,
    "Kran": 3,
    "crane": 90,
    "crate": 40,
    "car": 200,
    "cat": 2,
    "": 3,
    None: 3,
}
REVIEW_COUNTS = {
    ("Fahrrad", "bicycle"): 12,
    ("Fahrrad", "car"): 1,
    ("wolf", "dog"): 12,
    ("dog", "wolf"): 2,
    ("dog", "dog"): 20,
    ("drone", None): 12,
    ("kite", "crane"): 2,
}


@pytest.fixture(scope="module")
def aliases(spark):
    ids = count()
    rows = [(1, 1, next(ids), name, 0) for name in Counter(ROWS_PER_NAME).elements()]
    for duplicate_id in [next(ids) for _ in range(8)]:
        rows += [(1, 1, duplicate_id, "汽车", 0), (1, 1, duplicate_id, "car", 0)]
    labels = []
    for n in [next(ids) for _ in range(12)]:
        rows += [(1, 1, n, "тачка", 0), (1, 1, -n, "blur", 0)]
        labels += [(n, "Handcart" if n % 12 else "tram"), (n, "thing")]
        labels.append((-n, ["tram", "car"][n % 2]))
    reviewed = [(next(ids), *pair) for pair in Counter(REVIEW_COUNTS).elements()]
    deliveries = feed(spark, [delivery(n, 0, n, item=name) for n, name, _ in reviewed])
    reviews = table(
        spark, REVIEWS, [(n, n, true_name, at(0)) for n, _, true_name in reviewed]
    )
    catalog = table(
        spark, ITEM_CATALOG, [("Handcart",), ("tram",), ("car",), ("bic",), (None,)]
    )
    known_aliases = table(
        spark, "item_name string, standard_name string", [("Kran", "crane"), ("", None)]
    )
    evidence = reviews, catalog, table(spark, DETECTION_LABELS, labels), known_aliases
    return learn_aliases(detections(spark, rows), deliveries, *evidence)


def test_learns_only_expected_aliases(aliases):
    assert_rows_equal(
        aliases.filter("evidence != 'standard'").drop("row_count"),
        [
            ("Traffic-Light", "traffic light", "spelling"),
            ("CAFE", "café", "spelling"),
            ("traf lig", "traffic light", "short_form"),
            ("tract", "tractor", "short_form"),
            ("тачка", "Handcart", "labels"),
            ("Kran", "crane", "known"),
            ("bicyxle", "bicycle", "typo"),
            ("Fahrrad", "bicycle", "reviews"),
            ("汽车", "car", "copies"),
        ],
    )


def test_apply_aliases_preserves_unknown_and_null_names(spark, aliases):
    df = table(spark, "item_name string", [("Fahrrad",), ("wolf",), ("new",), (None,)])
    assert_rows_equal(
        apply_aliases(df, aliases), [("bicycle",), ("wolf",), ("new",), (None,)]
    )


def test_ranking_aggregates_alias_counts_by_standard_name(spark, odd_folder):
    mapping = item_alias_mapping(spark, odd_folder).collect()
    standard_names = {row.item_name: row.standard_name for row in mapping}
    assert len(standard_names) == len(mapping)
    assert all(standard_names[name] == name for name in standard_names.values())
    assert standard_names["Car"] == "car"

    counts = defaultdict(Counter)
    for location, item, row_count in location_item_counts(spark, odd_folder).collect():
        counts[location][standard_names[item]] += row_count
    expected = [
        (location, rank, item, item_counts[item])
        for location, item_counts in counts.items()
        for rank, item in enumerate(
            sorted(item_counts, key=lambda name: (-item_counts[name], name))[:10], 1
        )
    ]
    assert_rows_equal(top_items_standard_names(spark, odd_folder), expected)
