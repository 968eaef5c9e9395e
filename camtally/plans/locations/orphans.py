"""Detections without a known location, and locations without detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.functions.values import nulls_last_struct
from camtally.model import (
    CAMERA,
    DETECTED_AT,
    DETECTION,
    DETECTION_COLUMNS,
    ITEM,
    LOCATION,
    LOCATION_NAME,
)
from camtally.operators.joins import lookup_join
from camtally.operators.sequences import as_of_join
from camtally.plans.copies import DEDUP_ORDER, unique_detections
from camtally.plans.locations.directory import get_location_names
from camtally.plans.locations.matching import IS_KNOWN, flag_known_locations
from camtally.sources.workspace import materialize

UNKNOWN_LOCATION_NAME = "(unknown)"


def find_orphans(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the deduplicated detections excluded from rankings because their location is unknown.

    ``has_known_copy`` indicates whether a dropped duplicate of the detection has a known location.
    """
    deduplicated = (
        flag_known_locations(detections, locations)
        .groupBy(DETECTION)
        .agg(
            F.min(nulls_last_struct(DEDUP_ORDER)).alias("copy"),
            F.bool_or(IS_KNOWN).alias("has_known_copy"),
        )
        .select(DETECTION, "copy.*", "has_known_copy")
        .select(*DETECTION_COLUMNS, "has_known_copy")
    )
    return lookup_join(deduplicated, locations.select(LOCATION), LOCATION, "left_anti")


def suggest_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Suggest the camera's last known location for each orphan, with the supporting detection."""
    flagged = flag_known_locations(unique_detections(detections).drop(ITEM), locations)
    flagged = materialize(flagged, "located-detections")
    evidence = F.struct(DETECTION, LOCATION).alias("sighting")
    matched = flagged.filter(IS_KNOWN).select(CAMERA, DETECTED_AT, evidence)
    orphans = flagged.filter(~F.col(IS_KNOWN))
    return as_of_join(orphans, matched, [CAMERA], DETECTED_AT, "sighting").select(
        DETECTION,
        CAMERA,
        LOCATION,
        F.col("sighting")[LOCATION].alias("suggested_location_oid"),
        F.col("sighting")[DETECTION].alias("evidence_detection_oid"),
    )


def compute_coverage(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize activity per known location, including inactive ones, plus one row for orphans."""
    location_key = F.when(F.col(IS_KNOWN), F.col(LOCATION)).alias("place")
    activity = (
        flag_known_locations(unique_detections(detections), locations)
        .groupBy(location_key, CAMERA, ITEM)
        .agg(F.count("*").alias("detections"), F.max(DETECTED_AT).alias(DETECTED_AT))
        .groupBy("place")
        .agg(
            F.sum("detections").alias("detection_count"),
            F.count_distinct(CAMERA).alias("camera_count"),
            F.count_distinct(ITEM).alias("distinct_items"),
            F.max(DETECTED_AT).alias("last_detected"),
        )
    )
    placeholder = locations.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_LOCATION_NAME).alias(LOCATION_NAME)
    )
    return (
        get_location_names(locations)
        .unionByName(placeholder, allowMissingColumns=True)
        .join(activity, F.col(LOCATION).eqNullSafe(F.col("place")), "left")
        .drop("place")
        .fillna(0, ["detection_count", "camera_count", "distinct_items"])
    )
