"""Serving tables of deduplicated detections enriched with location names.

Deduplication runs before the join, so a detection first delivered with an unknown location never
appears. The locations table is reloaded for every batch, so changes apply without a restart.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampType

from camtally.functions.times import MICROS_PER_SECOND
from camtally.model import (
    ARRIVED_AT,
    CONFIDENCE,
    DETECTION,
    DETECTION_COLUMNS,
    LOCATION_UPDATES,
    LOCATIONS,
    NAMED_DETECTIONS,
    OFFSET,
    PAYLOAD,
    SHARD,
    build_schema,
)
from camtally.plans.locations.matching import with_location_names, with_names_as_of
from camtally.plans.quality.messages import REASON, decode_messages
from camtally.sources.tables import read_table
from camtally.sources.versions import AppendTable, SmallFiles
from camtally.sources.workspace import discarding_intermediates
from camtally.streaming.dedup import (
    FirstDeliveryJob,
    get_first_marked_rows,
    new_ids,
    union_with_markers,
)
from camtally.streaming.ingest import QUARANTINE
from camtally.streaming.job import StreamJob

PUBLISHED_AT = "published_at"
DEFAULT_LATENCY_TARGET_SECONDS = 5.0

VISIBILITY = build_schema(
    {
        "batch_number": LongType(),
        "visible_at": TimestampType(),
        "detection_count": LongType(),
        "within_goal_count": LongType(),
        "mean_latency_seconds": DoubleType(),
        "max_latency_seconds": DoubleType(),
        "meets_goal": BooleanType(),
    }
)


def with_current_names(batch_df: DataFrame, locations_path: str) -> DataFrame:
    """Add current location names to a batch, dropping rows with unknown locations."""
    return with_location_names(
        batch_df, read_table(batch_df.sparkSession, locations_path, LOCATIONS)
    )


class DashboardJob(StreamJob):
    """Build the dashboard's serving table from the raw event log, one row per detection.

    Invalid messages go to a quarantine table, by default in a directory next to the serving table.
    """

    output_mode = "update"
    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        locations_path: str,
        serving_path: str,
        quarantine_path: str | None = None,
    ):
        quarantine_path = quarantine_path or f"{serving_path.rstrip('/')}-quarantine"
        self._locations_path = locations_path
        self._serving = AppendTable(spark, serving_path, NAMED_DETECTIONS)
        self.quarantine = AppendTable(spark, quarantine_path, QUARANTINE)
        self.tables = [self._serving, self.quarantine]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = F.col(REASON).isNotNull()
        decoded_df = decode_messages(stream_df).withColumns(
            {
                "invalid_at": F.when(is_invalid, F.concat_ws(":", SHARD, OFFSET)),
                PAYLOAD: F.when(is_invalid, F.col(PAYLOAD)),
            }
        )
        return union_with_markers(
            decoded_df.drop(CONFIDENCE), new_ids(decoded_df.filter(~is_invalid))
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Keep the first delivery of each new detection, along with all invalid messages.

        Invalid messages are keyed by shard and offset, so they survive deduplication and never
        displace a valid message.
        """
        return get_first_marked_rows(
            batch_df, (DETECTION, "invalid_at"), F.isnotnull(REASON)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(F.col(REASON).isNull())
        self._serving.append(
            with_current_names(valid_df, self._locations_path), batch_id
        )
        self.quarantine.append(batch_df.filter(F.col(REASON).isNotNull()), batch_id)

    def read(self) -> DataFrame:
        return self._serving.read()


class FeedServingJob(FirstDeliveryJob):
    """Build a serving table from the decoded feed, compacting small files as the stream runs."""

    def __init__(
        self,
        spark: SparkSession,
        locations_path: str,
        path: str,
        small_files: SmallFiles = SmallFiles(),
    ):
        self._locations_path = locations_path
        self._serving = AppendTable(spark, path, NAMED_DETECTIONS, small_files)
        self.tables = [self._serving]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._serving.append(
            with_current_names(batch_df, self._locations_path), batch_id
        )

    def read(self) -> DataFrame:
        """Return the serving table with each row's current data file name."""
        return self._serving.read_with_file_names()


class PointInTimeEnrichmentJob(FirstDeliveryJob):
    """Enrich each detection with its location name as of its first arrival.

    A detection is dropped if its location did not exist at that time. Later updates never alter
    rows that have already been written.
    """

    def __init__(
        self, spark: SparkSession, locations_path: str, updates_path: str, path: str
    ):
        self._locations_path = locations_path
        self._updates_path = updates_path
        self._named = AppendTable(spark, path, NAMED_DETECTIONS)
        self.tables = [self._named]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        locations_df = read_table(
            batch_df.sparkSession, self._locations_path, LOCATIONS
        )
        updates_df = read_table(
            batch_df.sparkSession, self._updates_path, LOCATION_UPDATES
        )
        with discarding_intermediates(batch_df.sparkSession):
            self._named.append(
                with_names_as_of(batch_df, ARRIVED_AT, locations_df, updates_df),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._named.read()


class TimedServingJob(FirstDeliveryJob):
    """Maintain ``path/detections`` from the feed and measure end-to-end latency.

    The stream must have a ``published_at`` column, such as the log append time. Latency is measured
    from that time until the batch is queryable in the serving table.
    """

    columns = (PUBLISHED_AT, *DETECTION_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        locations_path: str,
        path: str,
        latency_target_seconds: float = DEFAULT_LATENCY_TARGET_SECONDS,
    ):
        self._locations_path = locations_path
        self._goal_seconds = latency_target_seconds
        serving_schema = build_schema(NAMED_DETECTIONS, {PUBLISHED_AT: TimestampType()})
        self.serving = AppendTable(spark, f"{path}/detections", serving_schema)
        self._visibility = AppendTable(spark, f"{path}/visibility", VISIBILITY)
        self.tables = [self.serving, self._visibility]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_current_names(batch_df, self._locations_path)
        self.serving.append(enriched_df, batch_id)
        visible_at = F.lit(datetime.now(UTC))
        latency = (
            F.unix_micros(visible_at) - F.unix_micros(PUBLISHED_AT)
        ) / MICROS_PER_SECOND
        within_target_count = F.count_if(latency <= self._goal_seconds)
        metrics_df = enriched_df.agg(
            F.lit(batch_id).cast("long").alias("batch_number"),
            visible_at.alias("visible_at"),
            F.count("*").alias("detection_count"),
            within_target_count.alias("within_goal_count"),
            F.avg(latency).alias("mean_latency_seconds"),
            F.max(latency).alias("max_latency_seconds"),
            (within_target_count == F.count("*")).alias("meets_goal"),
        )
        self._visibility.append(metrics_df, batch_id)

    def read(self) -> DataFrame:
        """Return per-batch metrics: detection count, latency and whether all met the target."""
        return self._visibility.read()
