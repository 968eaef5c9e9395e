"""Entry points for the location jobs, each reading its input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from camtally.plans.copies import unique_detections
from camtally.plans.locations.directory import (
    LocationStore,
    summarize_locations,
    build_location_history,
    apply_location_updates,
)
from camtally.plans.locations.matching import with_location_names
from camtally.plans.locations.orphans import (
    compute_coverage,
    find_orphans,
    suggest_locations,
)
from camtally.plans.locations.restatement import (
    EnrichedDetectionStore,
    compare_location_names,
)
from camtally.sources.sinks import replace_table
from camtally.sources.tables import Tables
from camtally.sources.workspace import new_folder


def known_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per known location id, with counts that show duplicates and name conflicts."""
    return summarize_locations(Tables(spark, folder).locations())


def locations_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a location store, merge all updates into it and return the result."""
    tables = Tables(spark, folder)
    store = LocationStore(spark, new_folder(spark, "locations"))
    store.start_from(tables.locations())
    store.merge(tables.location_updates())
    return store.read()


def location_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each location, with a validity period per version."""
    tables = Tables(spark, folder)
    history = build_location_history(tables.locations(), tables.location_updates())
    return replace_table(history, output or new_folder(spark, "location-history"))


def detections_with_location(
    spark: SparkSession, folder: str, strategy: str = "auto"
) -> DataFrame:
    """Return deduplicated detections at known locations, enriched with the location name."""
    tables = Tables(spark, folder)
    detections = tables.detections()
    return with_location_names(
        unique_detections(detections), tables.locations(), strategy, detections
    )


def detections_with_location_sort_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich detections using a sort-merge join, so neither side has to fit in memory."""
    return detections_with_location(spark, folder, "merge")


def detections_with_location_shuffle_hash(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Enrich detections using a shuffle hash join, which avoids sorting either side."""
    return detections_with_location(spark, folder, "shuffle_hash")


def serving_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restate the stored enriched detections after location updates and report each row's outcome.

    The table at ``output`` is initialized from the original locations on the first run only.
    """
    tables = Tables(spark, folder)
    detections = tables.detections()
    locations = tables.locations()
    store = EnrichedDetectionStore(
        spark, output or new_folder(spark, "named-detections")
    )
    store.start_from(detections, locations)
    before = store.read()
    store.restate(
        detections, apply_location_updates(locations, tables.location_updates())
    )
    return compare_location_names(before, store.read())


def orphan_detections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the detections that are dropped because their location is unknown."""
    tables = Tables(spark, folder)
    orphans = find_orphans(tables.detections(), tables.locations())
    return replace_table(orphans, output or new_folder(spark, "orphan-quarantine"))


def orphan_location_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a location for each orphan detection from its camera's last known location."""
    tables = Tables(spark, folder)
    return suggest_locations(tables.detections(), tables.locations())


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count detections, cameras and items per known location, plus one row for all orphans."""
    tables = Tables(spark, folder)
    return compute_coverage(tables.detections(), tables.locations())
