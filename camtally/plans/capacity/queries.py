"""Capacity planning jobs that run on a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from camtally.model import EVENT_DATE
from camtally.plans.capacity import sketches, skew, traffic
from camtally.plans.capacity.forecast import forecast_volume
from camtally.plans.copies import unique_detections
from camtally.plans.locations.matching import filter_known_locations
from camtally.plans.ranking.core import (
    DEFAULT_TOP_N,
    get_rankable_detections,
    top_items,
)
from camtally.sources.sinks import replace_table
from camtally.sources.tables import Tables
from camtally.sources.workspace import new_folder


def location_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile data skew across location ids."""
    return skew.profile_skew(Tables(spark, folder).detections())


def hot_locations_sampled(
    spark: SparkSession,
    folder: str,
    sample_size: int = skew.DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the locations that account for more than 1% of a random sample of rows."""
    return skew.sample_hot_locations(
        Tables(spark, folder).detections(), sample_size, seed
    )


def skew_aware_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique detections per location id and item, salting the hot locations."""
    return skew.count_with_hot_locations(Tables(spark, folder).detections())


def top_items_skew_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main ranking, salting the hot locations found by sampling."""
    tables = Tables(spark, folder)
    detections = tables.detections()
    hot_location_ids = skew.collect_location_ids(skew.sample_hot_locations(detections))
    return top_items(detections, tables.locations(), DEFAULT_TOP_N, hot_location_ids)


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stream's hourly volume and peak rate with its design capacity."""
    return traffic.compute_hourly_throughput(Tables(spark, folder).feed())


def retry_window_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicates that each candidate retry window would catch or miss."""
    return traffic.count_retries_by_window(Tables(spark, folder).feed())


def dedup_store_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of ids in deduplication state for each candidate retry window."""
    return traffic.compute_peak_state_size(Tables(spark, folder).feed())


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each known location's top items using bounded memory per location."""
    tables = Tables(spark, folder)
    return sketches.estimate_top_items(
        get_rankable_detections(tables.detections(), tables.locations())
    )


def approx_distinct_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per location and day, then estimate distinct detections from the sketches."""
    summaries = sketches.daily_summaries(Tables(spark, folder).detections())
    stored_df = replace_table(
        summaries, new_folder(spark, "daily-summaries"), EVENT_DATE
    )
    return sketches.estimate_distinct_detections(stored_df)


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and worst-case delivery delays per location."""
    return sketches.estimate_delays(Tables(spark, folder).feed())


def location_volume_forecast(
    spark: SparkSession,
    folder: str,
    first_date: date = date(2025, 3, 3),
    last_date: date = date(2025, 3, 16),
) -> DataFrame:
    """Forecast each known location's daily detections for the week after the training period."""
    tables = Tables(spark, folder)
    deduplicated_df = filter_known_locations(
        unique_detections(tables.detections()), tables.locations()
    )
    return forecast_volume(deduplicated_df, first_date, last_date)
