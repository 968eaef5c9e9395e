"""Persisted counts per location and item, updated incrementally from signed deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.model import DELTA, ITEM, ITEM_COUNT, ITEM_COUNTS, LOCATION
from camtally.operators.joins import lookup_join
from camtally.plans.ranking.core import filter_rankable, rank_items
from camtally.sources.versions import SnapshotTable, SumTable

# Above this fraction of changed counts, a full rerank is cheaper. The result is the same.
FULL_RERANK_THRESHOLD = 0.1

_KEY = [LOCATION, ITEM]


class StoredCounts:
    """Versioned counts at ``path``, visible to all readers after each update. Keys may be null.

    Each update writes only its deltas, so a stream does not rewrite its history on every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SumTable(spark, path, ITEM_COUNTS)

    def add(self, changes: DataFrame, version: int) -> None:
        """Commit rows of location, item and ``delta`` as ``version``. Idempotent per version."""
        deltas = changes.select(*_KEY, F.col(DELTA).cast("long").alias(ITEM_COUNT))
        self.table.add(self.table.merged(deltas), version)

    def read(self) -> DataFrame:
        """Return one row per location and item with a nonzero count."""
        return self.table.read()

    def counts_before(self, version: int, keys: DataFrame) -> DataFrame:
        """Return the counts for the (location, item) ``keys`` before the latest ``version``."""
        deltas = self.table.layers(before=version)
        return self.table.merged(
            lookup_join(deltas, keys.select(_KEY), _KEY, "left_semi")
        )

    def ranking(
        self, locations: DataFrame, n: int, snapshots: SnapshotTable
    ) -> DataFrame:
        """Return the current top ``n`` items per known location, reusing the previous ranking.

        If a location had ``n`` ranked items and none of their counts has decreased, only those
        items and items with changed counts are candidates. Its other items are not shuffled.
        """
        deltas = filter_rankable(self.table.layers(), locations)
        ranked_version = snapshots.last_version()
        layer_sizes = self.table.layer_sizes()
        num_changes = sum(
            size for version, size in layer_sizes.items() if version > ranked_version
        )
        if (
            ranked_version in layer_sizes
            and num_changes < FULL_RERANK_THRESHOLD * layer_sizes.total()
        ):
            deltas = self._contending(
                deltas, snapshots.read().select(_KEY), ranked_version, n
            )
        return rank_items(self.table.merged(deltas), n)

    def _contending(
        self, deltas: DataFrame, ranked_keys: DataFrame, ranked_version: int, n: int
    ) -> DataFrame:
        changes = self.table.layers(after=ranked_version)
        decreases = self.table.merged(changes).filter(F.col(ITEM_COUNT) < 0)
        non_decreased_counts = (
            ranked_keys.join(decreases, _KEY, "left_anti").groupBy(LOCATION).count()
        )
        candidate_keys = ranked_keys.union(changes.select(_KEY))
        candidates = candidate_keys.distinct().withColumn("contends", F.lit(True))
        flagged = lookup_join(
            deltas, non_decreased_counts, LOCATION, "left", no_larger_than=ranked_keys
        )
        flagged = lookup_join(
            flagged,
            candidates,
            _KEY,
            "left",
            no_larger_than=candidate_keys,
            skewed_like=changes,
        )
        return flagged.filter(F.col("contends") | (F.zeroifnull("count") < n))
