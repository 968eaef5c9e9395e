"""Incremental updates to the persisted deduplicated detections, item counts and ranking."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from camtally.arguments import require_positive
from camtally.functions.values import nulls_last_struct
from camtally.model import (
    DELTA,
    DETECTION,
    DETECTION_COLUMNS,
    DETECTIONS,
    ITEM,
    ITEM_RANK,
    LOCATION,
    RANKING,
    build_schema,
)
from camtally.plans.copies import DEDUP_ORDER, unique_detections
from camtally.plans.ranking.core import DEFAULT_TOP_N
from camtally.plans.ranking.stored_counts import StoredCounts
from camtally.sources.files import Files
from camtally.sources.versions import VERSION, KeyedTable, SnapshotTable
from camtally.sources.workspace import cached, discarding_intermediates

_PREVIOUS = "former"
_CHANGED_ROWS_SCHEMA = build_schema(
    {name: DETECTIONS[name].dataType for name in (DETECTION, *DEDUP_ORDER)},
    {
        VERSION: LongType(),
        _PREVIOUS: build_schema({LOCATION: LongType(), ITEM: StringType()}),
    },
)
_RANK_COMPARISON_SCHEMA = build_schema(RANKING, {"previous_rank": IntegerType()})


class DetectionStore:
    """Persisted table of deduplicated detections that retains the earliest record per id.

    Each load writes only inserted or updated rows, and shuffles only the existing rows whose ids
    appear in the load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _CHANGED_ROWS_SCHEMA)
        self._files = Files(spark, path)

    def last_version(self) -> int:
        """Return the version of the latest load, or -1 if there is none."""
        return self._table.last_version()

    def merge(self, detections: DataFrame, load_id: str) -> None:
        """Atomically upsert a load, skipping it if ``load_id`` has already been merged."""
        last_version, last_load_id, _ = self._table.manifest()
        # The manifest records only the latest load id, so marker files track earlier loads.
        if last_version >= 0 and not self._files.exists(self._receipt(last_load_id)):
            self._files.create_text(self._receipt(last_load_id), last_load_id)
        if self._files.exists(self._receipt(load_id)):
            return
        incoming = unique_detections(detections.select(*DETECTION_COLUMNS))
        if last_version < 0:
            self._table.add(
                _find_changed_rows(incoming, self._table.layers()), 0, load_id
            )
            return
        with cached(incoming), discarding_intermediates(detections.sparkSession):
            existing = self._table.rows_of(incoming, before=last_version + 1)
            self._table.add(
                _find_changed_rows(incoming, existing), last_version + 1, load_id
            )

    def read(self) -> DataFrame:
        """Return one row per detection, with its merge ``outcome`` for the latest load."""
        outcome = (
            F.when(F.col(VERSION) < self.last_version(), "kept")
            .when(F.isnull(_PREVIOUS), "inserted")
            .otherwise("replaced")
        )
        current = self._table.read(may_replace=F.isnotnull(_PREVIOUS))
        return current.select(*DETECTION_COLUMNS, outcome.alias("outcome"))

    def count_changes(self) -> DataFrame:
        """Return the latest load's count changes as rows of location, item and ``delta``."""
        changes = self._table.layers(after=self.last_version() - 1)
        retractions = changes.filter(F.isnotnull(_PREVIOUS)).select(
            f"{_PREVIOUS}.*", F.lit(-1)
        )
        return changes.select(LOCATION, ITEM, F.lit(1).alias(DELTA)).union(retractions)

    def _receipt(self, load_id: str) -> str:
        return f"{self._table.path}/_loads/{sha256(load_id.encode()).hexdigest()}"


def _find_changed_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to insert or update, with the location and item of any row they replace."""
    sort_key = nulls_last_struct(DEDUP_ORDER)
    existing_sort_key = F.col("rival")
    lookup = existing.select(
        DETECTION, sort_key.alias("rival"), F.struct(LOCATION, ITEM).alias(_PREVIOUS)
    )
    return incoming.join(lookup, DETECTION, "left").filter(
        existing_sort_key.isNull() | (sort_key < existing_sort_key)
    )


class IncrementalRanking:
    """A ranking updated from new loads without recounting earlier detections.

    Counts are also stored for unknown locations, so a location added later is ranked on its full
    history.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = DEFAULT_TOP_N):
        require_positive("n", n)
        self._n = n
        self._detections = DetectionStore(spark, f"{path}/detections")
        self._counts = StoredCounts(spark, f"{path}/counts")
        self._ranking = SnapshotTable(spark, f"{path}/ranking", _RANK_COMPARISON_SCHEMA)

    def apply(self, detections: DataFrame, locations: DataFrame, load_id: str) -> None:
        """Apply a load idempotently. A retry after a failure runs only the incomplete steps."""
        self._count_last_load()
        self._detections.merge(detections, load_id)
        version = self._count_last_load()
        if self._ranking.is_complete(version):
            return
        previous = self.read().select(
            LOCATION, ITEM, F.col(ITEM_RANK).alias("previous_rank")
        )
        ranking = self._counts.ranking(locations, self._n, self._ranking)
        self._ranking.replace(ranking.join(previous, [LOCATION, ITEM], "left"), version)

    def read(self) -> DataFrame:
        """Return the stored ranking. ``previous_rank`` is the rank before the latest load."""
        return self._ranking.read()

    def _count_last_load(self) -> int:
        version = self._detections.last_version()
        if not self._counts.table.is_complete(version):
            self._counts.add(self._detections.count_changes(), version)
        return version
