"""Checks for camera clock skew, which biases deduplication and assigns events to the wrong date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.functions.times import arrival_delay
from camtally.model import CAMERA

CLOCK_TOLERANCE_SECONDS = 60


def estimate_clock_offsets(
    feed: DataFrame, tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS
) -> DataFrame:
    """Return each camera's ``usual_delay`` and ``is_off`` flag, from its timestamped deliveries.

    Most deliveries take a second or two, so the mode of the arrival delay approximates how far the
    clock is behind; a negative value means it is ahead. Ties go to the delay closest to zero.
    """
    delay, row_count = F.col("delay"), F.col("count")
    sort_key = F.struct(-row_count, F.abs(delay), delay)
    return (
        feed.groupBy(CAMERA, arrival_delay().alias("delay"))
        .count()
        .dropna()
        .groupBy(CAMERA)
        .agg(
            F.sum(row_count).alias("delivery_count"),
            F.min(sort_key)["delay"].alias("usual_delay"),
        )
        .withColumn("is_off", F.abs("usual_delay") > tolerance_seconds)
    )
