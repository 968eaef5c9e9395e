"""Identify and deduplicate physical events that a camera resends under new detection ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.model import CAMERA, DETECTED_AT, DETECTION, ITEM, ITEM_COUNT, LOCATION
from camtally.operators.components import connected_components
from camtally.operators.joins import lookup_join
from camtally.operators.sequences import with_previous
from camtally.plans.ranking.core import DEFAULT_TOP_N, rank_items
from camtally.sources.workspace import materialize

RESEND_WINDOW_SECONDS = 2


def rank_without_resends(
    rankable: DataFrame,
    n: int = DEFAULT_TOP_N,
    window_seconds: int = RESEND_WINDOW_SECONDS,
) -> DataFrame:
    """Return each location's top items by ``event_count``, counting resends separately.

    A detection is a resend if the same camera reported the same item at the same location at most
    ``window_seconds`` earlier. A detection with a null camera or timestamp is never a resend.
    """
    partition_cols = [LOCATION, CAMERA, ITEM]
    has_camera_and_time = F.col(CAMERA).isNotNull() & F.col(DETECTED_AT).isNotNull()
    per_second = rankable.groupBy(
        LOCATION,
        F.when(has_camera_and_time, F.col(CAMERA)).alias(CAMERA),
        ITEM,
        F.when(has_camera_and_time, F.col(DETECTED_AT)).otherwise(0).alias("second"),
    ).agg(F.count("*").alias("rows"))
    per_second = with_previous(
        per_second, partition_cols, "second", window_seconds, "second", "previous"
    )
    event_count = (
        F.when(F.col(CAMERA).isNull(), F.col("rows"))
        .when(F.col("previous").isNull(), 1)
        .otherwise(0)
    )
    counts = per_second.groupBy(LOCATION, ITEM).agg(
        F.sum(event_count).alias(ITEM_COUNT),
        F.sum(F.col("rows") - event_count).alias("resend_count"),
    )
    return rank_items(counts, n).withColumnRenamed(ITEM_COUNT, "event_count")


def event_groups(
    detections: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS
) -> DataFrame:
    """Group detection ids by event, returning each id with its group's minimum id and size.

    Two ids share an edge if any of their records have the same camera and item and are at most
    ``window_seconds`` apart. Each connected component is one event. Isolated ids are omitted.
    """
    components = connected_components(
        _build_resend_edges(detections, window_seconds), "lowest", "other"
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("event_oid"), F.count("*").alias("group_size")
    )
    return lookup_join(
        components, materialize(groups, "event-groups"), "component"
    ).select(F.col("node").alias(DETECTION), "event_oid", "group_size")


def _build_resend_edges(detections: DataFrame, window_seconds: int) -> DataFrame:
    """Build a sparse edge list with the same connected components as all matching pairs.

    Per camera and item, each second's minimum id is linked to the other ids in that second and to
    the minimum id of the closest earlier second within the window. This keeps the edge count
    linear in the number of rows.
    """
    group_cols = [CAMERA, ITEM, DETECTED_AT]
    valid_rows = detections.select(*group_cols, DETECTION).dropna()
    per_second = valid_rows.groupBy(*group_cols).agg(
        F.min(DETECTION).alias("lowest"),
        (F.min(DETECTION) < F.max(DETECTION)).alias("is_shared"),
    )
    per_second = with_previous(
        per_second, [CAMERA, ITEM], DETECTED_AT, window_seconds, "lowest", "other"
    )
    linked_groups = materialize(
        per_second.filter("is_shared OR other != lowest"), "linked-seconds"
    )
    multi_id_groups = linked_groups.filter("is_shared").select(*group_cols, "lowest")
    same_second_edges = lookup_join(valid_rows, multi_id_groups, group_cols).select(
        "lowest", DETECTION
    )
    return linked_groups.select("lowest", "other").union(same_second_edges)
