"""Core ranking logic: deduplicate detections and rank items per known location."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.arguments import Columns, as_list, require_positive
from camtally.model import DETECTION, ITEM, ITEM_COUNT, ITEM_RANK, LOCATION
from camtally.operators.ranking import top_n
from camtally.operators.skew import DEFAULT_SALT_BUCKETS, salted_count
from camtally.plans.copies import unique_detections
from camtally.plans.locations.matching import filter_known_locations

DEFAULT_TOP_N = 10


def top_items(
    detections: DataFrame,
    locations: DataFrame,
    n: int = DEFAULT_TOP_N,
    hot_locations: Collection[int] = (),
    splits: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Return the top ``n`` items per known location as location id, rank and item name.

    Each of ``hot_locations`` is salted into ``splits`` buckets. Salting does not affect the result.
    """
    require_positive("n", n)
    counts = item_counts(detections, locations, hot_locations, splits)
    return rank_items(counts, n).drop(ITEM_COUNT)


def item_counts(
    detections: DataFrame,
    locations: DataFrame,
    hot_locations: Collection[int] = (),
    splits: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Count deduplicated detections per known location and non-null item.

    Spark pushes a broadcast filter below the aggregation. If the locations table is too large to
    broadcast, the join shuffles the aggregated counts rather than the detections.
    """
    counts = count_location_items(unique_detections(detections), hot_locations, splits)
    return filter_rankable(counts, locations)


def get_rankable_detections(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the deduplicated detections that are eligible for ranking.

    Deduplication runs first, so a detection whose earliest record has an unknown location is
    excluded. Filtering first would retain a later duplicate instead.
    """
    return filter_rankable(unique_detections(detections), locations)


def filter_rankable(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows with a non-null item name and a known location."""
    return filter_known_locations(df.filter(F.col(ITEM).isNotNull()), locations)


def count_items(df: DataFrame, per: Columns = LOCATION) -> DataFrame:
    """Count rows per group and item."""
    return df.groupBy(*as_list(per), ITEM).agg(F.count("*").alias(ITEM_COUNT))


def count_location_items(
    df: DataFrame,
    hot_locations: Collection[int] = (),
    splits: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Count rows per location and item, using salted aggregation for hot locations."""
    require_positive("splits", splits)
    if not hot_locations:
        return count_items(df)
    is_hot = F.col(LOCATION).isin(list(hot_locations))
    return salted_count(df, [LOCATION, ITEM], is_hot, DETECTION, splits, ITEM_COUNT)


def rank_items(
    counts: DataFrame, n: int, per: str | Sequence[str] = LOCATION
) -> DataFrame:
    """Return the top ``n`` items per group by count descending, then name ascending."""
    ranked = top_n(counts, per, ITEM, ITEM_COUNT, n, ITEM_RANK)
    first_cols = [*as_list(per), ITEM_RANK, ITEM, ITEM_COUNT]
    return ranked.select(
        *first_cols, *(name for name in counts.columns if name not in first_cols)
    )
