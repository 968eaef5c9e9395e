"""Location skew profiling, hot key detection and skew-aware counting."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.model import ITEM, LOCATION
from camtally.operators.skew import DEFAULT_SALT_BUCKETS, find_hot_keys
from camtally.plans.copies import unique_detections
from camtally.plans.ranking.core import count_location_items
from camtally.sources.workspace import materialize

HOT_LOCATION_MIN_SHARE = 0.01
# At this sample size, an estimated share is off by 0.005 less than once in a billion runs.
DEFAULT_SAMPLE_SIZE = 400_000


def profile_skew(detections: DataFrame) -> DataFrame:
    """Return each location's row count, distinct items, row share and ratio to the median count.

    The exact median stores one counter per distinct row count, and a table of N rows has fewer
    than sqrt(2N) distinct counts.
    """
    row_count = F.col("row_count")
    sizes = detections.groupBy(LOCATION).agg(
        F.count("*").alias("row_count"), F.count_distinct(ITEM).alias("distinct_items")
    )
    sizes = materialize(sizes, "location-sizes")
    [(total, median)] = sizes.agg(F.sum(row_count), F.median(row_count)).collect()
    return sizes.withColumns(
        {"row_share": row_count / total, "times_median": row_count / median}
    )


def hot_locations(
    detections: DataFrame, min_share: float = HOT_LOCATION_MIN_SHARE
) -> DataFrame:
    """Return the location ids with more than ``min_share`` of all rows, and their ``share``."""
    return find_hot_keys(detections, LOCATION, min_share).dropna(subset=LOCATION)


def sample_hot_locations(
    detections: DataFrame,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
    min_share: float = HOT_LOCATION_MIN_SHARE,
) -> DataFrame:
    """Find hot locations in a random sample of about ``sample_size`` rows (all rows if fewer)."""
    require_positive("sample_size", sample_size)
    fraction = min(1.0, sample_size / max(1, detections.count()))
    sample = detections.select(LOCATION).sample(fraction, seed)
    return hot_locations(sample, min_share).withColumnRenamed(
        "share", "estimated_share"
    )


def collect_location_ids(locations: DataFrame) -> set[int]:
    """Collect hot location ids into a set, as accepted by the count functions and the main job."""
    return {row[LOCATION] for row in locations.collect()}


def count_with_hot_locations(
    detections: DataFrame,
    hot_ids: Collection[int] | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Count unique detections per location id and item, including nulls, and add ``is_hot``.

    Hot locations are detected from the input unless ``hot_ids`` is provided.
    """
    require_positive("splits", salt_buckets)
    if hot_ids is None:
        hot_ids = collect_location_ids(hot_locations(detections))
    is_hot = F.col(LOCATION).isNotNull() & F.col(LOCATION).isin(list(hot_ids))
    counts = count_location_items(unique_detections(detections), hot_ids, salt_buckets)
    return counts.withColumn("is_hot", is_hot)
