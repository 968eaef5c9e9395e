"""Incremental restatement of stored enriched detections after the location table changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from camtally.model import (
    DETECTION,
    DETECTION_COLUMNS,
    DETECTIONS,
    LOCATION,
    LOCATION_NAME,
    build_schema,
)
from camtally.operators.joins import filter_by_ids
from camtally.plans.copies import unique_detections
from camtally.plans.locations.directory import get_location_names
from camtally.plans.locations.matching import (
    filter_known_locations,
    with_location_names,
)
from camtally.sources.versions import FILE_NAME, AppendTable
from camtally.sources.workspace import discarding_intermediates, materialize


class EnrichedDetectionStore:
    """A table of deduplicated detections at known locations, enriched with the location name.

    Files are range-partitioned by location, so a restatement rewrites only the affected files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, build_schema(DETECTIONS, {LOCATION_NAME: StringType()})
        )

    def start_from(self, detections: DataFrame, locations: DataFrame) -> None:
        """Run the initial load, unless it has already completed."""
        if not self._table.is_complete(0):
            deduplicated = unique_detections(detections)
            enriched = with_location_names(
                deduplicated, locations, skewed_like=detections
            )
            self._table.append(_partition_by_location(enriched), 0)

    def restate(self, detections: DataFrame, locations: DataFrame) -> None:
        """Insert, delete and update rows atomically. Readers see the old table until the commit.

        Only detection ids with a record at a location not yet in the table are deduplicated again.
        """
        with discarding_intermediates(detections.sparkSession):
            new_names = materialize(get_location_names(locations), "names")
            stored = self._table.read_with_file_names().select(
                FILE_NAME, LOCATION, LOCATION_NAME
            )
            old_names = materialize(stored.distinct(), "held")
            join_condition = [
                old_names[name].eqNullSafe(new_names[name])
                for name in new_names.columns
            ]
            stale = old_names.join(new_names, join_condition, "left_anti")

            missing_locations = materialize(
                new_names.join(old_names, LOCATION, "left_anti"), "absent"
            )
            ids = materialize(
                filter_known_locations(detections, missing_locations)
                .select(DETECTION)
                .distinct(),
                "ids",
            )
            deduplicated = unique_detections(filter_by_ids(detections, ids, DETECTION))
            inserts = filter_known_locations(deduplicated, missing_locations)

            def apply_changes(df: DataFrame) -> DataFrame:
                combined = df.drop(LOCATION_NAME).unionByName(inserts)
                return _partition_by_location(with_location_names(combined, new_names))

            self._table.rewrite(stale, apply_changes)

    def read(self) -> DataFrame:
        return self._table.read()


def compare_location_names(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each detection in either table with its old and new location name and ``outcome``."""
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "admitted")
        .when(new.isNull(), "withdrawn")
        .when(old[LOCATION_NAME].eqNullSafe(new[LOCATION_NAME]), "unchanged")
        .otherwise("renamed")
    )
    old_rows = before.select(DETECTION, F.struct("*").alias("old"))
    new_rows = after.select(DETECTION, F.struct("*").alias("new"))
    return old_rows.join(new_rows, DETECTION, "full").select(
        *(F.coalesce(new, old)[name].alias(name) for name in DETECTION_COLUMNS),
        old[LOCATION_NAME].alias("previous_location"),
        new[LOCATION_NAME].alias(LOCATION_NAME),
        outcome.alias("outcome"),
    )


def _partition_by_location(df: DataFrame) -> DataFrame:
    """Range-partition and sort by location, then by detection id to split skewed locations."""
    return df.repartitionByRange(LOCATION, DETECTION).sortWithinPartitions(
        LOCATION, DETECTION
    )
