import random
from collections import Counter

import pytest

from camtally.model import RANKING
from camtally.plans.ranking.stored_counts import StoredCounts
from camtally.sources.versions import SnapshotTable, read_current
from tests.build import list_parquet_files, locations, table
from tests.compare import assert_rows_equal

CHANGES_SCHEMA = "geographical_location_oid long, item_name string, delta int"
LOCATION_IDS = (1, 2, 3, None)
HISTORY = [
    *(
        (location_id, f"item {n}", 1 + n // 25 + n // 58)
        for location_id in LOCATION_IDS
        for n in range(60)
    ),
    (1, None, 9),
    (4, "lonely", 1),
]


class StoredCountsHarness:
    """Apply each batch of deltas to both StoredCounts and an in-memory reference Counter."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.stored = StoredCounts(spark, str(folder / "counts"))
        self.rankings = SnapshotTable(spark, str(folder / "ranking"), RANKING)
        self.expected = Counter()
        self.version = -1
        self.add(HISTORY)

    def add(self, changes):
        self.version += 1
        self.stored.add(table(self.spark, CHANGES_SCHEMA, changes), self.version)
        for location_id, item, delta in changes:
            self.expected[location_id, item] += delta

    def check_counts(self):
        counts_df = read_current(self.spark, self.stored.table.path)
        assert_rows_equal(
            counts_df, [(*key, count) for key, count in (+self.expected).items()]
        )

    def check_ranking(self, n=3, listed=(1, 2, 4)):
        ranking_df = self.stored.ranking(
            locations(self.spark, listed), n, self.rankings
        )
        self.rankings.replace(ranking_df, self.version)
        sort_keys = [
            (location_id, -count, item)
            for (location_id, item), count in (+self.expected).items()
            if item
        ]
        expected = [
            (location_id, rank, item, -negated_count)
            for location_id in listed
            for rank, (_, negated_count, item) in enumerate(
                sorted(key for key in sort_keys if key[0] == location_id)[:n], 1
            )
        ]
        assert_rows_equal(self.rankings.read(), expected)


@pytest.fixture
def ledger(spark, tmp_path):
    return StoredCountsHarness(spark, tmp_path)


def test_small_batch_writes_only_deltas_and_is_immediately_visible(
    spark, ledger, tmp_path
):
    initial_files = list_parquet_files(tmp_path / "counts")
    changes = [(1, "new", 1), (1, "new", 1), (None, "item 0", -1), (1, None, -2)]
    ledger.add(changes)
    ledger.stored.add(table(spark, CHANGES_SCHEMA, changes), ledger.version)
    ledger.check_counts()
    assert initial_files < list_parquet_files(tmp_path / "counts")
    assert ledger.stored.table.layer_sizes() == {0: len(HISTORY), 1: 3}


def test_compacts_small_batches_without_rewriting_base_layer(ledger):
    for delta in (1, 1, 1, -3, 2, 1, 1, 1):
        ledger.add([(1, "a", delta)])
    ledger.check_counts()
    assert ledger.stored.table.layer_sizes() == {0: len(HISTORY), 7: 1, 8: 1}


def test_counts_before_excludes_given_version(spark, ledger):
    ledger.add([(1, "item 0", 5)])
    ledger.add(HISTORY)
    keys_df = table(
        spark, CHANGES_SCHEMA, [(1, "item 0", 0), (1, "item 0", 0), (1, "absent", 0)]
    )
    assert_rows_equal(ledger.stored.counts_before(2, keys_df), [(1, "item 0", 6)])


def test_ranking_reflects_increments_decrements_and_parameter_changes(ledger):
    ledger.check_ranking()
    ledger.add([(1, "item 7", 9), (2, "newcomer", 3), (4, "company", 1)])
    ledger.check_ranking()
    ledger.add([(1, "item 7", -10), (4, "lonely", -1), (4, "company", -1)])
    ledger.check_ranking()
    ledger.add([(2, "item 58", -4)])
    ledger.add([(1, "item 1", 1)])
    ledger.check_ranking(listed=(2, 3))
    ledger.add([(3, "item 2", 1)])
    ledger.check_ranking(n=5, listed=(1, 2, 3))


def test_ranking_reflects_random_deltas_with_broadcast_disabled(ledger, no_broadcast):
    rng = random.Random(6)
    ledger.check_ranking()
    for _ in range(3):
        keys = {
            (rng.choice(LOCATION_IDS), f"item {rng.randrange(48, 60)}")
            for _ in range(9)
        }
        ledger.add(
            [(*key, max(rng.randrange(-2, 4), -ledger.expected[key])) for key in keys]
        )
        ledger.check_ranking()
