"""Entry points that run the ranking jobs against a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.model import (
    CAMERA,
    DETECTED_AT,
    DETECTION,
    EVENT_DATE,
    ITEM,
    ITEM_COUNT,
    LOCATION,
)
from camtally.operators.dedup import keep_lowest
from camtally.operators.joins import lookup_join
from camtally.operators.ordering import sort_and_number
from camtally.operators.ranking import top_n, top_n_lists
from camtally.plans.copies import unique_detections
from camtally.plans.ranking import reports, resends, trends
from camtally.plans.ranking.core import (
    DEFAULT_TOP_N,
    count_items,
    item_counts,
    rank_items,
    get_rankable_detections,
    top_items,
)
from camtally.plans.ranking.incremental import DetectionStore, IncrementalRanking
from camtally.plans.ranking.job import preview, run_job
from camtally.sources.sinks import replace_table
from camtally.sources.tables import Tables
from camtally.sources.workspace import new_folder


def top_items_job(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_N,
    output_path: str | None = None,
) -> DataFrame:
    """Write the top ``n`` items per known location and return the output table."""
    tables = Tables(spark, data_dir)
    output_path = output_path or new_folder(spark, "top-items")
    return run_job(
        spark, tables.path("detections"), tables.path("locations"), output_path, n
    )


def top_items_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five items per location and return the first 50 output rows."""
    return preview(top_items_job(spark, data_dir, n=5))


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections, keeping the earliest record per detection id."""
    return unique_detections(Tables(spark, data_dir).detections())


def location_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated detections per known location and item."""
    tables = Tables(spark, data_dir)
    return item_counts(tables.detections(), tables.locations())


def top_items_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered array of top items and their counts for each known location."""
    counts = location_item_counts(spark, data_dir)
    return top_n_lists(
        counts, LOCATION, ITEM, ITEM_COUNT, DEFAULT_TOP_N, "ranked_items"
    )


def top_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking with location names, counts, shares and tie flags."""
    counts = location_item_counts(spark, data_dir)
    return reports.build_ranking_report(counts, Tables(spark, data_dir).locations())


def top_items_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items across all known locations."""
    return reports.rank_items_overall(location_item_counts(spark, data_dir))


def top_items_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per known location and camera."""
    group_cols = [LOCATION, CAMERA]
    return rank_items(
        count_items(
            _load_rankable_detections(spark, data_dir).dropna(subset=CAMERA), group_cols
        ),
        5,
        group_cols,
    )


def top_locations_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five known locations per item by detection count."""
    counts = location_item_counts(spark, data_dir)
    return reports.rank_locations_per_item(counts, Tables(spark, data_dir).locations())


def staff_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's top items across the locations they can access."""
    counts = location_item_counts(spark, data_dir)
    return reports.rank_items_per_staff(
        counts, Tables(spark, data_dir).location_grants()
    )


def top_items_daily(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the top items per known location and day, partitioned by date."""
    ranking = trends.rank_items_daily(_load_rankable_detections(spark, data_dir))
    return replace_table(
        ranking, output_path or new_folder(spark, "daily-top-items"), EVENT_DATE
    )


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week rank changes for each location's top items."""
    return trends.compute_weekly_rank_changes(
        _load_rankable_detections(spark, data_dir)
    )


def serving_rollup(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write hourly counts per location and item for a dashboard, partitioned by date."""
    return _write_rollup(spark, data_dir, output_path).drop(EVENT_DATE)


def top_items_in_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10, 6, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 14, 18, tzinfo=UTC),
    rollup_path: str | None = None,
) -> DataFrame:
    """Return the top items for a time range from the dashboard's hourly rollup.

    ``rollup_path`` points to the output of ``serving_rollup``; only the date partitions in range
    are read. If it is omitted, a rollup is first built from the tables in ``data_dir``.
    """
    rollup = (
        spark.read.parquet(rollup_path)
        if rollup_path
        else _write_rollup(spark, data_dir)
    )
    return trends.rank_items_in_period(rollup, start, end)


def top_items_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, counting an event resent under new detection ids only once."""
    return resends.rank_without_resends(_load_rankable_detections(spark, data_dir))


def resent_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the detection ids that represent the same physical event."""
    return resends.event_groups(Tables(spark, data_dir).detections())


def detections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated extract, upsert the feed into it and return the merged table."""
    tables = Tables(spark, data_dir)
    store = DetectionStore(spark, new_folder(spark, "unique-detections"))
    store.merge(tables.detections(), "extract")
    store.merge(tables.feed(), "feed")
    return store.read()


def top_items_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the extract, then update the stored counts and ranking with the feed."""
    tables = Tables(spark, data_dir)
    locations = tables.locations()
    ranking = IncrementalRanking(spark, new_folder(spark, "incremental-ranking"))
    ranking.apply(tables.detections(), locations, "extract")
    ranking.apply(tables.feed(), locations, "feed")
    return ranking.read()


def detections_sorted_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export deduplicated detections with row numbers, globally sorted by location and time."""
    sort_cols = [LOCATION, DETECTED_AT, DETECTION]
    numbered = sort_and_number(
        dedup_earliest(spark, data_dir), sort_cols, "row_position"
    )
    return replace_table(
        numbered, output_path or new_folder(spark, "sorted-detections")
    )


def detections_locally_sorted_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export deduplicated detections sorted within partitions, avoiding an extra shuffle."""
    sort_cols = map(F.asc_nulls_last, [LOCATION, DETECTED_AT, DETECTION])
    ordered = dedup_earliest(spark, data_dir).sortWithinPartitions(*sort_cols)
    return replace_table(
        ordered, output_path or new_folder(spark, "locally-sorted-detections")
    )


def dedup_lowest_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event per user and type, using the generic deduplication operator."""
    events = Tables(spark, data_dir).other("events")
    return keep_lowest(
        events, ["user_id", "event_type"], ["ts", "event_id", "value", "props"]
    )


def top_n_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top 20 line items by quantity, using the generic top-N operator."""
    line_items = Tables(spark, data_dir).other("lineitem")
    scores = line_items.select(
        F.col("l_suppkey").alias("group_key"),
        F.col("l_partkey").alias("member"),
        F.col("l_quantity").alias("score"),
    ).dropna()
    ranked = top_n(scores, "group_key", "member", "score", 20, "member_rank")
    return ranked.select("group_key", "member_rank", "member", "score")


def top_parts_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three part names per supplier, using the main ranking.

    Only the earliest-shipped line item of each order is counted.
    """
    tables = Tables(spark, data_dir)
    line_items = tables.other("lineitem").select(
        "l_partkey",
        F.col("l_suppkey").alias(LOCATION),
        F.col("l_linenumber").alias(CAMERA),
        F.col("l_orderkey").alias(DETECTION),
        F.col("l_shipdate").alias(DETECTED_AT),
    )
    part_names = tables.other("part").select(
        F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias(ITEM)
    )
    suppliers = tables.other("supplier").select(F.col("s_suppkey").alias(LOCATION))
    ranking = top_items(lookup_join(line_items, part_names, "l_partkey"), suppliers, 3)
    return ranking.withColumnsRenamed({LOCATION: "l_suppkey", ITEM: "p_name"})


def _write_rollup(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    rollup = trends.hourly_rollup(_load_rankable_detections(spark, data_dir))
    return replace_table(
        rollup, output_path or new_folder(spark, "hourly-rollup"), EVENT_DATE
    )


def _load_rankable_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return get_rankable_detections(tables.detections(), tables.locations())
