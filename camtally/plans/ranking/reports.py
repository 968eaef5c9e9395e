"""Reports derived from the main ranking's counts per location and item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.model import ITEM, ITEM_COUNT, ITEM_RANK, LOCATION, LOCATION_NAME, STAFF
from camtally.operators.joins import lookup_join
from camtally.operators.ranking import top_n
from camtally.plans.locations.matching import with_location_names
from camtally.plans.ranking.core import DEFAULT_TOP_N, rank_items


def build_ranking_report(
    counts: DataFrame, locations: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top items with location name, share of the location's detections and ``is_tied``.

    An item is tied if another item at the location has the same count, even outside the top ``n``.
    Equal counts are adjacent in the ranking, so ``n + 1`` items are enough to detect ties.
    """
    require_positive("n", n)
    count = F.col(ITEM_COUNT)
    rank_window = Window.partitionBy(LOCATION).orderBy(ITEM_RANK)
    previous_count = F.lag(count).over(rank_window)
    next_count = F.lead(count).over(rank_window)
    totals = counts.groupBy(LOCATION).agg(F.sum(count).alias("total"))
    ranked = (
        rank_items(counts, n + 1)
        .withColumn(
            "is_tied", count.eqNullSafe(previous_count) | count.eqNullSafe(next_count)
        )
        .filter(F.col(ITEM_RANK) <= n)
        .join(totals, LOCATION)
        .withColumn("item_share", count / F.col("total"))
    )
    return with_location_names(ranked, locations).select(
        LOCATION, LOCATION_NAME, ITEM_RANK, ITEM, ITEM_COUNT, "item_share", "is_tied"
    )


def rank_items_overall(counts: DataFrame, n: int = 100) -> DataFrame:
    """Return the overall top ``n`` items with their location and first-place counts."""
    totals = counts.groupBy(ITEM).agg(
        F.sum(ITEM_COUNT).alias(ITEM_COUNT), F.count("*").alias("location_count")
    )
    first_place_counts = (
        rank_items(counts, 1).groupBy(ITEM).agg(F.count("*").alias("first_place_count"))
    )
    item_stats = totals.join(first_place_counts, ITEM, "left").fillna(
        0, ["first_place_count"]
    )
    return rank_items(item_stats, n, per=[])


def rank_locations_per_item(
    counts: DataFrame, locations: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` locations per item by count, breaking ties by lowest location id."""
    ranked = top_n(counts, ITEM, LOCATION, ITEM_COUNT, n, "location_rank")
    return with_location_names(ranked, locations).select(
        ITEM, "location_rank", LOCATION, LOCATION_NAME, ITEM_COUNT
    )


def rank_items_per_staff(
    counts: DataFrame, grants: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each staff member's top ``n`` items across the locations they can access.

    A location's ``n``-th highest count is a lower bound on the top-N cutoff for anyone with access
    to it. Items whose global total is below that bound cannot reach their top ``n``, so each
    location's long tail is pruned before the join with grants fans out its rows.
    """
    cutoffs = (
        rank_items(counts, n)
        .filter(F.col(ITEM_RANK) == n)
        .select(LOCATION, F.col(ITEM_COUNT).alias("cut"))
    )
    granted_cutoffs = grants.select(LOCATION).distinct().join(cutoffs, LOCATION, "left")
    global_totals = counts.groupBy(ITEM).agg(F.sum(ITEM_COUNT).alias("overall"))
    with_cutoffs = lookup_join(
        counts.join(global_totals, ITEM),
        granted_cutoffs,
        LOCATION,
        no_larger_than=grants,
    )
    candidates = with_cutoffs.filter(F.col("overall") >= F.zeroifnull("cut"))

    staff_counts = lookup_join(
        candidates, grants.distinct(), LOCATION, no_larger_than=grants
    )
    totals = staff_counts.groupBy(STAFF, ITEM).agg(F.sum(ITEM_COUNT).alias(ITEM_COUNT))
    return rank_items(totals, n, per=STAFF)
