"""The location dimension table: deduplication, upserts and version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtally.model import LOCATION, LOCATION_NAME, LOCATION_UPDATES
from camtally.operators.dedup import keep_highest
from camtally.sources.versions import SnapshotTable


def summarize_locations(locations: DataFrame) -> DataFrame:
    """Return the minimum name, row count and distinct name count for each non-null id."""
    return (
        locations.filter(F.col(LOCATION).isNotNull())
        .groupBy(LOCATION)
        .agg(
            F.min(LOCATION_NAME).alias(LOCATION_NAME),
            F.count("*").alias("row_count"),
            F.count_distinct(LOCATION_NAME).alias("name_count"),
        )
    )


def get_location_names(locations: DataFrame) -> DataFrame:
    """Return one row per non-null id with its minimum name, to prevent join fan-out."""
    valid_locations = locations.filter(F.col(LOCATION).isNotNull())
    return valid_locations.groupBy(LOCATION).agg(
        F.min(LOCATION_NAME).alias(LOCATION_NAME)
    )


def build_location_history(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of location names, with versions numbered per id in time order.

    ``valid_from`` is inclusive and null for the initial snapshot; ``valid_to`` is exclusive and
    null for the current version. Among updates with the same location id and effective time, the
    highest ``update_id`` is kept.
    """
    deduplicated = keep_highest(updates, [LOCATION, "effective_at"], "update_id")
    version_window = Window.partitionBy(LOCATION).orderBy(
        F.asc_nulls_first("effective_at")
    )
    return (
        deduplicated.unionByName(_as_initial_updates(locations))
        .withColumn("valid_to", F.lead("effective_at").over(version_window))
        .filter(~F.col("is_removed"))
        .select(
            LOCATION,
            F.row_number().over(version_window).alias("version_number"),
            LOCATION_NAME,
            F.col("effective_at").alias("valid_from"),
            "valid_to",
        )
    )


def apply_location_updates(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all updates and return the id and name of each remaining location."""
    latest = _get_latest_updates(_as_initial_updates(locations).unionByName(updates))
    return latest.filter(~F.col("is_removed")).select(LOCATION, LOCATION_NAME)


class LocationStore:
    """A persisted location table that supports upserts and deletes.

    The latest effective update is stored for each id, including tombstones for deletes. Merges are
    therefore idempotent and order-independent, and a stale update that arrives late cannot restore
    a deleted location.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, LOCATION_UPDATES)

    def start_from(self, locations: DataFrame) -> None:
        """Write the initial snapshot, unless the store is already initialized."""
        self._table.replace(_as_initial_updates(locations), 0)

    def merge(self, updates: DataFrame) -> None:
        """Merge the updates into a new version. Readers see the old one until it is committed."""
        latest = _get_latest_updates(self._table.read().unionByName(updates))
        self._table.replace(latest, self._table.last_version() + 1)

    def read(self) -> DataFrame:
        """Return the current locations with their ``last_update_id`` (null if never updated)."""
        active = self._table.read().filter(~F.col("is_removed"))
        return active.select(
            LOCATION, LOCATION_NAME, F.col("update_id").alias("last_update_id")
        )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return keep_highest(updates, LOCATION, ["effective_at", "update_id"])


def _as_initial_updates(locations: DataFrame) -> DataFrame:
    """Convert the initial snapshot to inserts that sort before all updates."""
    return get_location_names(locations).withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "is_removed": F.lit(False),
            "effective_at": F.lit(None).cast("timestamp"),
        }
    )
