"""Rankings and counts of rankable detections by UTC hour, day and week."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.functions.times import (
    event_date,
    hour_start,
    plausible_seconds,
    week_start,
)
from camtally.model import CAMERA, EVENT_DATE, ITEM, ITEM_COUNT, ITEM_RANK, LOCATION
from camtally.operators.ranking import compute_member_ranks
from camtally.plans.ranking.core import DEFAULT_TOP_N, count_items, rank_items
from camtally.sources.workspace import materialize

WEEK = "week_start"


def rank_items_daily(rankable: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top items per location and day, excluding detections without an event date."""
    group_cols = [EVENT_DATE, LOCATION]
    with_date = rankable.withColumn(EVENT_DATE, event_date()).dropna(subset=EVENT_DATE)
    return rank_items(count_items(with_date, group_cols), n, group_cols)


def compute_weekly_rank_changes(
    rankable: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top items per location and week, with week-over-week rank changes.

    The previous week's rank is reported even if it was outside the top ``n``.
    """
    group_cols = [WEEK, LOCATION]
    with_week = rankable.withColumn(WEEK, week_start()).dropna(subset=WEEK)
    counts = materialize(count_items(with_week, group_cols), "weekly-counts")
    ranked = materialize(rank_items(counts, n, group_cols), "weekly-ranking")

    previous_week_keys = ranked.select(F.date_sub(WEEK, 7).alias(WEEK), LOCATION, ITEM)
    previous_ranks = compute_member_ranks(
        previous_week_keys, counts, group_cols, ITEM, ITEM_COUNT, "previous_rank"
    )
    rank_change = (F.col("previous_rank") - F.col(ITEM_RANK)).alias("places_gained")
    return ranked.join(
        previous_ranks.withColumn(WEEK, F.date_add(WEEK, 7)),
        [*group_cols, ITEM],
        "left",
    ).select(*ranked.columns, "previous_rank", rank_change)


def hourly_rollup(rankable: DataFrame) -> DataFrame:
    """Count detections and distinct cameras per hour, location and item, and add ``event_date``.

    Detections without a valid timestamp are grouped under a null hour, so the hourly counts sum
    to the main ranking's counts.
    """
    return (
        rankable.groupBy(
            hour_start(plausible_seconds()).alias("hour_start"), LOCATION, ITEM
        )
        .agg(
            F.count("*").alias(ITEM_COUNT),
            F.count_distinct(CAMERA).alias("camera_count"),
        )
        .withColumn(EVENT_DATE, event_date(F.unix_seconds("hour_start")))
    )


def rank_items_in_period(
    rollup: DataFrame, start: datetime, end: datetime, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each location's top items over the rollup hours starting in ``[start, end)``.

    The date filter enables partition pruning when the rollup is partitioned by date.
    """
    if start >= end:
        raise ValueError(f"the period's start {start} must lie before its end {end}")
    hour = F.col("hour_start")
    date_filter = F.col(EVENT_DATE).between(
        start.astimezone(UTC).date(), end.astimezone(UTC).date()
    )
    hourly_counts = rollup.filter(
        date_filter & (hour >= F.lit(start)) & (hour < F.lit(end))
    )
    return rank_items(
        hourly_counts.groupBy(LOCATION, ITEM).agg(F.sum(ITEM_COUNT).alias(ITEM_COUNT)),
        n,
    )
