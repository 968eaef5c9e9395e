"""Entry points that run each streaming job over all events stored in a folder of tables.

Stateless jobs read the source files in any order. Stateful jobs have the events replayed in
arrival order, across several micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.archive.store import Archive
from camtally.arguments import require_positive
from camtally.functions.times import MICROS_PER_SECOND
from camtally.model import (
    ARRIVED_AT,
    CAMERA,
    DELIVERY,
    DETECTION,
    ITEM,
    LOCATION,
    LOCATION_NAME,
)
from camtally.plans.quality.messages import REASON
from camtally.sources.tables import Tables
from camtally.sources.versions import SmallFiles
from camtally.sources.workspace import new_folder
from camtally.streaming.archiving import EnrichedArchiveJob, RawArchiveJob
from camtally.streaming.counts import ChangeLog, LiveCounts, LiveRanking
from camtally.streaming.dedup import DEFAULT_RETRY_WINDOW, RetryFilter
from camtally.streaming.ingest import DELAY, LateDataRoutingJob, MessageIngestJob
from camtally.streaming.leaders import LeaderChangeJob
from camtally.streaming.replay import run_available_now, released_at, replay
from camtally.streaming.serving import (
    PUBLISHED_AT,
    DashboardJob,
    FeedServingJob,
    PointInTimeEnrichmentJob,
    TimedServingJob,
)

LOCATION_GROUPS = 4


def stream_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and deduplicate the event log, add location names and return the serving table."""
    tables = Tables(spark, folder)
    job = DashboardJob(spark, tables.path("locations"), new_folder(spark, "dashboard"))
    return replay(job, tables.message_stream())


def stream_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the event log, quarantine invalid messages and return the typed table."""
    job = MessageIngestJob(
        spark, new_folder(spark, "typed"), new_folder(spark, "quarantine")
    )
    return run_available_now(
        job, Tables(spark, folder).message_stream(whole_backlog=False)
    )


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries routed to the side output as late, future-dated or undated."""
    job = LateDataRoutingJob(
        spark, new_folder(spark, "on-time"), new_folder(spark, "set-aside")
    )
    side_output_df = run_available_now(job, _read_unordered_feed(spark, folder))
    return side_output_df.select(DELIVERY, DETECTION, CAMERA, REASON, DELAY)


def stream_archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every delivery by date and location, and return the archive."""
    archive = Archive(spark, new_folder(spark, "raw-archive"), LOCATION_GROUPS)
    return run_available_now(
        RawArchiveJob(archive), _read_unordered_feed(spark, folder)
    )


def stream_archive_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Archive unique detections with location names by date and location; return the archive."""
    tables = Tables(spark, folder)
    archive = Archive(spark, new_folder(spark, "joined-archive"), LOCATION_GROUPS)
    return replay(
        EnrichedArchiveJob(archive, tables.path("locations")), tables.feed_stream()
    )


def stream_dedup(
    spark: SparkSession, folder: str, window_seconds: int = DEFAULT_RETRY_WINDOW
) -> DataFrame:
    """Deduplicate deliveries, keeping each detection id in state for only one retry window."""
    job = RetryFilter(spark, new_folder(spark, "without-retries"), window_seconds)
    return replay(job, Tables(spark, folder).feed_stream())


def stream_location_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated detections with their location names as of arrival time."""
    tables = Tables(spark, folder)
    paths = (
        tables.path("locations"),
        tables.path("location_updates"),
        new_folder(spark, "named"),
    )
    enriched_df = replay(PointInTimeEnrichmentJob(spark, *paths), tables.feed_stream())
    return enriched_df.select(DETECTION, ARRIVED_AT, LOCATION, ITEM, LOCATION_NAME)


def stream_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changelog of +1 and -1 deltas that lets downstream systems maintain counts."""
    job = ChangeLog(spark, new_folder(spark, "count-changes"))
    return replay(job, Tables(spark, folder).feed_stream())


def stream_retracting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return live counts, retracting a copy when a late duplicate has an earlier timestamp."""
    job = LiveCounts(spark, new_folder(spark, "live-counts"))
    return replay(job, Tables(spark, folder).feed_stream())


def stream_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving table of the ten most detected items per known location."""
    tables = Tables(spark, folder)
    job = LiveRanking(
        spark, tables.path("locations"), new_folder(spark, "live-ranking")
    )
    return replay(job, tables.feed_stream())


def stream_leader_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a notification for each hour that ended with a new top item at a location."""
    tables = Tables(spark, folder)
    job = LeaderChangeJob(spark, tables.path("locations"), new_folder(spark, "leaders"))
    return replay(job, tables.feed_stream())


def stream_serving_compaction(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    periods: int = 8,
    small_files: int = 4,
    small_file_rows: int = 100_000,
) -> DataFrame:
    """Build a serving table with small-file compaction and return each row with its file name.

    The checkpoint is stored with the table, so rerunning with the same ``output`` resumes the job.
    """
    tables = Tables(spark, folder)
    policy = SmallFiles(small_files, small_file_rows)
    path = output or new_folder(spark, "serving")
    job = FeedServingJob(spark, tables.path("locations"), path, policy)
    return replay(job, tables.feed_stream(), periods, progress_path=f"{path}/progress")


def stream_visibility_latency(
    spark: SparkSession, folder: str, periods: int = 6, trigger_seconds: int = 1
) -> DataFrame:
    """Return the latency from publication until detections are queryable, per micro-batch.

    Latency is the simulated wait from a detection's arrival to the next trigger, plus the measured
    wall-clock processing time.
    """
    require_positive("trigger_seconds", trigger_seconds)
    wait_micros = F.pmod(
        -F.unix_micros(ARRIVED_AT), F.lit(trigger_seconds * MICROS_PER_SECOND)
    )

    def with_publication_time(released_df: DataFrame) -> DataFrame:
        return released_df.withColumn(
            PUBLISHED_AT, F.timestamp_micros(released_at() - wait_micros)
        )

    tables = Tables(spark, folder)
    job = TimedServingJob(
        spark, tables.path("locations"), new_folder(spark, "timed-serving")
    )
    return replay(job, tables.feed_stream(), periods, with_publication_time)


def _read_unordered_feed(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).feed_stream(whole_backlog=False)
