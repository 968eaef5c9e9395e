"""Deduplication rules for detections that were received more than once."""

from pyspark.sql import DataFrame

from camtally.model import (
    ARRIVED_AT,
    CAMERA,
    DELIVERY,
    DETECTED_AT,
    DETECTION,
    ITEM,
    LOCATION,
)
from camtally.operators.dedup import keep_lowest

# Keep the earliest record. The other columns are tie-breakers that make the result deterministic.
DEDUP_ORDER = (DETECTED_AT, LOCATION, CAMERA, ITEM)
DELIVERY_ORDER = (DETECTED_AT, ARRIVED_AT, DELIVERY)


def unique_detections(detections: DataFrame) -> DataFrame:
    """Deduplicate by detection id, keeping the full row with the earliest detection time."""
    return keep_lowest(detections, DETECTION, DEDUP_ORDER)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Keep the earliest delivery row per detection id, by detection time and then arrival time."""
    return keep_lowest(feed, DETECTION, DELIVERY_ORDER)
