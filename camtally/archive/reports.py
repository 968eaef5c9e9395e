"""Reports on an archive's contents and file layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from camtally.archive.store import Archive
from camtally.model import (
    CONFIDENCE,
    DELIVERY,
    DETECTED_AT,
    DETECTION,
    EVENT_DATE,
    FEED,
    LOCATION,
    build_schema,
)
from camtally.plans.detector.evaluation import has_valid_confidence
from camtally.sources.versions import empty_table


def summarize_by_date(archive: Archive) -> DataFrame:
    """Return daily counts of rows, distinct detections and valid scores, with the mean valid score.

    Rows archived before the confidence column was added are treated as unscored.
    """
    valid_confidence = F.when(has_valid_confidence(), F.col(CONFIDENCE))
    return (
        archive.read(FEED)
        .groupBy(EVENT_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(DETECTION).alias("detection_count"),
            F.count(valid_confidence).alias("scored_count"),
            F.avg(valid_confidence).alias("mean_confidence"),
        )
    )


def get_row_positions(archive: Archive) -> DataFrame:
    """Return each delivery's sort columns, file path and zero-based row index within the file."""
    df = archive.read(FEED).select(DELIVERY, EVENT_DATE, LOCATION, DETECTED_AT)
    if not archive.parts():
        position_fields = {"file_name": StringType(), "file_position": LongType()}
        return empty_table(archive.spark, build_schema(df.schema, position_fields))
    return df.withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "file_position": F.col("_metadata.row_index"),
        }
    )
