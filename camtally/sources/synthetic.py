"""Synthetic detections and locations at any scale, for smoke tests and load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.model import (
    CAMERA,
    DETECTED_AT,
    DETECTION,
    DETECTION_COLUMNS,
    ITEM,
    LOCATION,
    LOCATION_NAME,
)

# Item names, the base timestamp, and values for the single orphan detection (unknown location).
ITEM_NAMES = (
    "car",
    "bicycle",
    "pedestrian",
    "traffic_light",
    "dog",
    "motorbike",
    "bus",
    "truck",
    "cat",
    "stroller",
)
START_SECOND = 1_700_000_000
ORPHAN_ITEM = "ghost_item"
ORPHAN_LOCATION_OFFSET = 999


def generate_locations(spark: SparkSession, locations: int = 20) -> DataFrame:
    """Generate locations with IDs 1, 2, ... and names Location-1, Location-2, ..."""
    require_positive("locations", locations)
    name = F.format_string("Location-%d", "id").alias(LOCATION_NAME)
    return spark.range(1, locations + 1).select(F.col("id").alias(LOCATION), name)


def generate_detections(
    spark: SparkSession,
    detections: int = 2000,
    locations: int = 20,
    cameras: int = 50,
    duplicate_rate: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Generate ``detections`` IDs uniformly across locations, cameras and items, plus one orphan.

    A ``duplicate_rate`` fraction of the IDs get one or two exact duplicates. Random values are
    derived from a hash of the seed and ID, so output is deterministic across clusters and retries.
    """
    for name, value in (
        ("detections", detections),
        ("locations", locations),
        ("cameras", cameras),
    ):
        require_positive(name, value)
    if not 0 <= duplicate_rate <= 1:
        raise ValueError(f"duplicate_rate must lie from 0 to 1, not {duplicate_rate!r}")

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(num_buckets))

    is_orphan = F.col("id") > detections
    is_duplicated = ~is_orphan & (hash_bucket("repeat", 2**30) < duplicate_rate * 2**30)
    num_duplicates = F.when(is_duplicated, 1 + hash_bucket("copies", 2)).otherwise(0)
    location = 1 + hash_bucket("location", locations)
    item = F.get(
        F.lit(list(ITEM_NAMES)), hash_bucket("item", len(ITEM_NAMES)).cast("int")
    )
    column_exprs = {
        LOCATION: F.when(is_orphan, locations + ORPHAN_LOCATION_OFFSET).otherwise(
            location
        ),
        CAMERA: 1 + hash_bucket("camera", cameras),
        DETECTION: F.col("id"),
        ITEM: F.when(is_orphan, ORPHAN_ITEM).otherwise(item),
        DETECTED_AT: START_SECOND + F.col("id"),
        "copy": F.explode(F.sequence(F.lit(0), num_duplicates)),
    }
    return (
        spark.range(1, detections + 2)
        .withColumns(column_exprs)
        .select(*DETECTION_COLUMNS)
    )
