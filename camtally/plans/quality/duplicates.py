"""Audits of duplicate detections: their sources, conflicts and impact on rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.functions.times import event_date
from camtally.functions.values import has_multiple_values
from camtally.model import (
    CAMERA,
    DETECTED_AT,
    DETECTION,
    DETECTION_COLUMNS,
    EVENT_DATE,
    ITEM,
    LOCATION,
)
from camtally.operators.ranking import compute_member_ranks, top_n
from camtally.plans.copies import DEDUP_ORDER, unique_detections
from camtally.plans.ranking.core import DEFAULT_TOP_N, filter_rankable
from camtally.sources.workspace import materialize


def count_duplicates_per_camera(detections: DataFrame) -> DataFrame:
    """Count rows, distinct detections and duplicated detections per camera."""
    copy_count = F.col("count")
    return (
        detections.groupBy(CAMERA, DETECTION)
        .count()
        .groupBy(CAMERA)
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.count("*").alias("detection_count"),
            F.count_if(copy_count > 1).alias("repeated_count"),
            F.max(copy_count).alias("max_copies"),
        )
        .withColumn(
            "duplicate_rate", F.col("repeated_count") / F.col("detection_count")
        )
    )


def find_conflicting_duplicates(detections: DataFrame) -> DataFrame:
    """Return the detection ids with conflicting duplicates, flagging the columns that differ."""
    return (
        detections.groupBy(*DETECTION_COLUMNS)
        .count()
        .groupBy(DETECTION)
        .agg(
            F.sum("count").alias("copy_count"),
            F.count("*").alias("version_count"),
            has_multiple_values(LOCATION).alias("location_differs"),
            has_multiple_values(CAMERA).alias("camera_differs"),
            has_multiple_values(ITEM).alias("item_differs"),
            has_multiple_values(DETECTED_AT).alias("timestamp_differs"),
        )
        .filter(F.col("version_count") > 1)
    )


def compute_rank_impact(
    detections: DataFrame, locations: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return items in a location's raw or deduplicated top ``n`` whose two ranks differ."""
    keys = [LOCATION, ITEM]
    raw_rows = detections.select(*keys, F.lit(False).alias("is_kept"))
    deduplicated_rows = unique_detections(detections).select(*keys, F.lit(True))
    counts = (
        filter_rankable(raw_rows.union(deduplicated_rows), locations)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_kept")).alias("raw_count"),
            F.count_if("is_kept").alias("clean_count"),
        )
    )
    raw = materialize(counts, "raw-and-clean-counts")
    clean = raw.filter(F.col("clean_count") > 0)

    raw_top = top_n(raw, LOCATION, ITEM, "raw_count", n)
    clean_top = top_n(clean, LOCATION, ITEM, "clean_count", n)
    top_items = materialize(
        raw_top.union(clean_top).drop("rank").distinct(), "listed-items"
    )
    return (
        top_items.join(
            compute_member_ranks(
                top_items, raw, [LOCATION], ITEM, "raw_count", "raw_rank"
            ),
            keys,
        )
        .join(
            compute_member_ranks(
                top_items, clean, [LOCATION], ITEM, "clean_count", "clean_rank"
            ),
            keys,
            "left",
        )
        .filter(~F.col("raw_rank").eqNullSafe(F.col("clean_rank")))
        .select(*keys, "raw_rank", "clean_rank", "raw_count", "clean_count")
    )


def reconcile(detections: DataFrame, feed: DataFrame) -> DataFrame:
    """Count detections per day that match, differ, or are only in the batch extract or the feed."""
    batch = F.col("batch")
    streamed = F.col("streamed")
    status = (
        F.when(streamed.isNull(), "batch_only")
        .when(batch.isNull(), "feed_only")
        .when(batch == streamed, "same")
        .otherwise("different")
    )
    date = event_date(F.coalesce(batch, streamed)[DETECTED_AT])
    # Deduplication leaves both sides partitioned by id, so the join needs no extra shuffle.
    return (
        _deduplicate_as_struct(detections, "batch")
        .join(_deduplicate_as_struct(feed, "streamed"), DETECTION, "full")
        .groupBy(date.alias(EVENT_DATE), status.alias("status"))
        .agg(F.count("*").alias("detection_count"))
    )


def _deduplicate_as_struct(detections: DataFrame, output_col: str) -> DataFrame:
    return unique_detections(detections).select(
        DETECTION, F.struct(*DEDUP_ORDER).alias(output_col)
    )
