"""Live counts and rankings based on each detection's earliest record, however late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from camtally.arguments import require_positive
from camtally.model import (
    DELIVERY,
    DELTA,
    DETECTION,
    ITEM,
    LOCATION,
    LOCATIONS,
    RANKING,
    build_schema,
)
from camtally.plans.ranking.core import DEFAULT_TOP_N
from camtally.plans.ranking.stored_counts import StoredCounts
from camtally.sources.tables import read_table
from camtally.sources.versions import AppendTable, SnapshotTable
from camtally.sources.workspace import discarding_intermediates
from camtally.streaming.job import StreamJob
from camtally.streaming.retraction import (
    COPY,
    ReplacementStore,
    find_changed_ids,
    to_sortable_copies,
    count_changes,
    expand_replacements,
)

COUNT_CHANGES = build_schema(
    {
        DELIVERY: LongType(),
        DELTA: IntegerType(),
        DETECTION: LongType(),
        LOCATION: LongType(),
        ITEM: StringType(),
    }
)


class ChangeLog(StreamJob):
    """Append +1 and -1 deltas to a changelog so downstream systems can maintain accurate counts.

    The first delivery of a detection emits +1. A later delivery with an earlier timestamp, or the
    first non-null one, emits -1 to retract the previous record and +1 for the new record.
    """

    output_mode = "update"
    needs_order = True

    def __init__(self, spark: SparkSession, path: str):
        self._log = AppendTable(spark, path, COUNT_CHANGES)
        self._replacements = ReplacementStore(spark, f"{path}/_replacements")
        self.tables = [self._log, self._replacements.table]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        copies_df = to_sortable_copies(stream_df)
        return find_changed_ids(copies_df).unionByName(
            copies_df, allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        copies_df = batch_df.filter(F.isnotnull(COPY)).select(DETECTION, COPY)
        with discarding_intermediates(self._log.spark):
            changes = self._replacements.settle(
                batch_df.filter(F.isnull(COPY)).drop(COPY), batch_id
            )
            self._log.append(
                count_changes(expand_replacements(copies_df, changes)), batch_id
            )

    def read(self) -> DataFrame:
        return self._log.read()


class LiveCounts(StreamJob):
    """Incrementally maintain counts per location ID and item, including null keys."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        self._counts = StoredCounts(spark, path)
        self._replacements = ReplacementStore(spark, f"{path}/_replacements")
        self.tables = [self._counts.table, self._replacements.table]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return find_changed_ids(to_sortable_copies(stream_df))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(self._counts.table.spark):
            self._counts.add(
                count_changes(self._replacements.settle(batch_df, batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        return self._counts.read()


class LiveRanking(LiveCounts):
    """Maintain the top N items for each known location in ``path/ranking``.

    Counts for all items are stored in ``path/counts``, since a retraction can move any item
    into the top N. The locations table is reloaded for every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations_path: str,
        path: str,
        n: int = DEFAULT_TOP_N,
    ):
        require_positive("n", n)
        super().__init__(spark, f"{path}/counts")
        self._locations_path = locations_path
        self._n = n
        self._ranking = SnapshotTable(spark, f"{path}/ranking", RANKING)
        self.tables = [*self.tables, self._ranking]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        locations_df = read_table(
            batch_df.sparkSession, self._locations_path, LOCATIONS
        )
        self._ranking.replace(
            self._counts.ranking(locations_df, self._n, self._ranking), batch_id
        )

    def read(self) -> DataFrame:
        return self._ranking.read()
