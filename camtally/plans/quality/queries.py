"""Entry points for the data quality checks, each reading its input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.model import ITEM, ITEM_COUNT, LOCATION
from camtally.plans.quality import clocks, duplicates, messages, names, profiles
from camtally.plans.quality.aliases import apply_aliases, learn_aliases
from camtally.plans.ranking.core import DEFAULT_TOP_N, item_counts, rank_items
from camtally.sources.tables import Tables


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, nulls, distinct values and over-length strings per column of both inputs."""
    tables = Tables(spark, folder)
    return profiles.profile_columns(tables.detections(), "detections").union(
        profiles.profile_columns(tables.locations(), "locations")
    )


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the rows of both inputs are distributed across files and scan partitions."""
    tables = Tables(spark, folder)
    return profiles.profile_partitions(tables.detections(), "detections").union(
        profiles.profile_partitions(tables.locations(), "locations")
    )


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows by outcome: duplicate, unknown location, null item, below top N or ranked."""
    tables = Tables(spark, folder)
    return profiles.account_for_rows(tables.detections(), tables.locations())


def camera_duplicate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate of duplicated detections for each camera."""
    return duplicates.count_duplicates_per_camera(Tables(spark, folder).detections())


def camera_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each camera's clock offset from its most frequent arrival delay."""
    return clocks.estimate_clock_offsets(Tables(spark, folder).feed())


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detection ids with conflicting duplicates, flagging the columns that differ."""
    return duplicates.find_conflicting_duplicates(Tables(spark, folder).detections())


def duplicate_rank_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report where counting duplicates would change the published ranking."""
    tables = Tables(spark, folder)
    return duplicates.compute_rank_impact(tables.detections(), tables.locations())


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count detections per day that match, differ, or are only in the batch extract or the feed."""
    tables = Tables(spark, folder)
    return duplicates.reconcile(tables.detections(), tables.feed())


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log messages that fail schema validation, with the rejection reason."""
    return messages.get_rejected_messages(Tables(spark, folder).messages())


def message_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: each field and JSON type in the log, with its count and time range."""
    return messages.field_drift(Tables(spark, folder).messages())


def log_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges that are missing from the log and need to be replayed."""
    return messages.find_offset_gaps(Tables(spark, folder).messages())


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return item names that differ only in case, spaces, hyphens or underscores."""
    return names.find_name_variants(Tables(spark, folder).detections())


def item_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster misspelled item names and propose a standard name for each cluster."""
    return names.cluster_misspellings(Tables(spark, folder).detections())


def item_alias_mapping(
    spark: SparkSession, folder: str, known_aliases: str | None = None
) -> DataFrame:
    """Map each item name to its standard name, with the supporting evidence.

    ``known_aliases`` is the path to a Parquet table of ``item_name`` and ``standard_name``.
    """
    tables = Tables(spark, folder)
    known_aliases_df = spark.read.parquet(known_aliases) if known_aliases else None
    evidence = (
        tables.reviews(),
        tables.item_catalog(),
        tables.detection_labels(),
        known_aliases_df,
    )
    return learn_aliases(tables.detections(), tables.feed(), *evidence)


def top_items_standard_names(
    spark: SparkSession, folder: str, known_aliases: str | None = None
) -> DataFrame:
    """Return the top items per known location, with counts aggregated by standard name."""
    tables = Tables(spark, folder)
    counts = item_counts(tables.detections(), tables.locations())
    standardized = apply_aliases(
        counts, item_alias_mapping(spark, folder, known_aliases)
    )
    totals = standardized.groupBy(LOCATION, ITEM).agg(
        F.sum(ITEM_COUNT).alias(ITEM_COUNT)
    )
    return rank_items(totals, DEFAULT_TOP_N)
