"""Approximate aggregations using sketches whose size does not grow with a location's row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.functions.times import arrival_delay, event_date
from camtally.model import DETECTION, EVENT_DATE, ITEM, ITEM_COUNT, LOCATION
from camtally.operators.skew import salt
from camtally.plans.ranking.core import DEFAULT_TOP_N, rank_items

# For a top 10, a frequent-items sketch of this size has an error below 0.35% of the row count.
MAX_ITEMS_TRACKED = 75
# 2**13 registers take about 4 KB and give a standard error of 1.2%.
DISTINCT_PRECISION = 13
# The quantile rank error is at most 1/1000 of a location's row count.
QUANTILE_ACCURACY = 1_000
DELAY_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}


def estimate_top_items(detections: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each location's top items by ``estimated_count``, using a frequent-items sketch.

    When nearly all items are rare, the sketch can evict so many that fewer than ``n`` remain.
    Each location therefore keeps one fallback item from each of ``n`` hash buckets to pad the
    list, with an estimated count of 1. Eviction only occurs at cardinalities high enough that no
    bucket is empty.
    """
    require_positive("n", n)
    sketch = F.call_function(
        "approx_top_k", F.col(ITEM), F.lit(n), F.lit(n * MAX_ITEMS_TRACKED)
    )
    fallbacks = (
        F.min(F.when(F.col("class") == bucket, F.col(ITEM))) for bucket in range(n)
    )
    summaries = (
        detections.withColumn("class", salt(ITEM, n))
        .groupBy(LOCATION)
        .agg(sketch.alias("top"), F.array_compact(F.array(*fallbacks)).alias("spares"))
    )
    default_count = F.lit(1).cast("long").alias("count")
    extra_items = F.array_except("spares", "top.item")
    padding = F.transform(
        extra_items, lambda name: F.struct(name.alias("item"), default_count)
    )
    top_items = F.inline(F.slice(F.concat("top", padding), 1, n)).alias(
        ITEM, ITEM_COUNT
    )
    ranked = rank_items(summaries.select(LOCATION, top_items), n)
    return ranked.withColumnRenamed(ITEM_COUNT, "estimated_count")


def daily_summaries(detections: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of detection ids per location and day.

    Duplicates do not affect the sketch, so no deduplication is needed. Undated rows are grouped
    under a null date.
    """
    return (
        detections.dropna(subset=LOCATION)
        .groupBy(LOCATION, event_date().alias(EVENT_DATE))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(DETECTION, DISTINCT_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_detections(
    summaries: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Count rows and estimate distinct detections per location, optionally within a date range."""
    if first_date is not None:
        summaries = summaries.filter(F.col(EVENT_DATE) >= first_date)
    if last_date is not None:
        summaries = summaries.filter(F.col(EVENT_DATE) <= last_date)
    return summaries.groupBy(LOCATION).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_detections"),
    )


def estimate_delays(feed: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of arrival delay per location, in seconds."""
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        feed.select(LOCATION, arrival_delay().alias("delay"))
        .dropna()
        .groupBy(LOCATION)
        .agg(
            F.count("*").alias("delivery_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_delay"),
        )
    )
