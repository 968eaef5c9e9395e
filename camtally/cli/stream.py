"""Commands for the streaming jobs.

Each job monitors a source directory for Parquet files moved into it. Jobs that read the raw event
log also accept a source of the form ``kafka://HOST:PORT/TOPIC``.
"""

from argparse import ArgumentParser, Namespace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from camtally.archive.store import Archive
from camtally.cli.options import add_command, add_group, positive
from camtally.model import FEED, MESSAGES
from camtally.plans.ranking.core import DEFAULT_TOP_N
from camtally.sources.event_log import read_topic
from camtally.sources.tables import read_stream
from camtally.sources.versions import SmallFiles
from camtally.streaming.archiving import EnrichedArchiveJob, RawArchiveJob
from camtally.streaming.counts import ChangeLog, LiveCounts, LiveRanking
from camtally.streaming.dedup import DEFAULT_RETRY_WINDOW, RetryFilter
from camtally.streaming.ingest import (
    DEFAULT_ALLOWED_LATENESS,
    LateDataRoutingJob,
    MessageIngestJob,
)
from camtally.streaming.job import StreamJob
from camtally.streaming.leaders import LeaderChangeJob
from camtally.streaming.replay import run_in_arrival_order
from camtally.streaming.serving import (
    PUBLISHED_AT,
    DashboardJob,
    FeedServingJob,
    PointInTimeEnrichmentJob,
    TimedServingJob,
)

ARCHIVE_BATCH_SECONDS = 300

_LOCATIONS = "the location table, read anew for every batch"
_OUTPUT = "where the job keeps its tables"


def add_commands(subparsers) -> None:
    job_subparsers = add_group(subparsers, "stream", "Run a streaming job.")
    _add_job(
        job_subparsers,
        "dashboard",
        _dashboard,
        locations=_LOCATIONS,
        serving="the serving table",
    )
    _add_job(
        job_subparsers,
        "ingest",
        _ingest,
        output="the typed table",
        quarantine="invalid messages",
    )
    _add_job(job_subparsers, "changes", _log_count_changes, output=_OUTPUT)
    _add_job(job_subparsers, "counts", _counts, output=_OUTPUT)
    _add_job(job_subparsers, "leaders", _leaders, locations=_LOCATIONS, output=_OUTPUT)
    _add_job(
        job_subparsers,
        "latency",
        _measure_latency,
        locations=_LOCATIONS,
        output=_OUTPUT,
    )
    _add_job(
        job_subparsers,
        "name",
        _enrich_location_names,
        locations=_LOCATIONS,
        updates="its updates",
        output=_OUTPUT,
    )

    parser = _add_job(
        job_subparsers,
        "serve",
        _serve,
        locations=_LOCATIONS,
        output="the serving table",
    )
    parser.add_argument(
        "--small-files", type=positive, default=SmallFiles().count, help="at most"
    )
    parser.add_argument("--small-file-rows", type=positive, default=SmallFiles().rows)
    parser = _add_job(
        job_subparsers, "rank", _rank, locations=_LOCATIONS, output=_OUTPUT
    )
    parser.add_argument(
        "--top", type=positive, default=DEFAULT_TOP_N, help="items per location"
    )
    parser = _add_job(job_subparsers, "dedup", _dedup, output=_OUTPUT)
    parser.add_argument(
        "--window", type=positive, default=DEFAULT_RETRY_WINDOW, metavar="SECONDS"
    )
    parser = _add_job(
        job_subparsers,
        "late",
        _quarantine_late,
        output="on-time deliveries",
        side="all others",
    )
    parser.add_argument(
        "--allowance",
        type=positive,
        default=DEFAULT_ALLOWED_LATENESS,
        metavar="SECONDS",
    )
    parser = _add_job(job_subparsers, "archive", _archive, output="the archive")
    parser.add_argument(
        "--locations", metavar="PATH", help="archive unique, named detections"
    )
    parser.add_argument(
        "--location-groups",
        type=int,
        default=16,
        help="folders per date; 0 for one per location",
    )
    parser.set_defaults(every=ARCHIVE_BATCH_SECONDS)


def _add_job(subparsers, name: str, run, **path_options: str) -> ArgumentParser:
    parser = add_command(
        subparsers,
        name,
        run,
        source="the folder to follow",
        **path_options,
        progress="what a restart needs",
    )
    parser.add_argument(
        "--batch-rows",
        type=positive,
        help="of a backlog, in the jobs that need arrival order",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when the source is worked off"
    )
    trigger_group.add_argument(
        "--every", type=positive, default=1, metavar="SECONDS", help="batch interval"
    )
    return parser


def _run_from_source(
    spark: SparkSession, given: Namespace, schema: StructType, job: StreamJob
) -> None:
    _run_streaming_job(
        job, _read_stream(spark, given.source, schema, job.needs_order), given
    )


def _run_streaming_job(job: StreamJob, stream_df: DataFrame, given: Namespace) -> None:
    trigger = (
        {"availableNow": True}
        if given.once
        else {"processingTime": f"{given.every} seconds"}
    )
    if job.needs_order:
        run_in_arrival_order(
            job, stream_df, given.progress, given.batch_rows, **trigger
        )
    else:
        job.start(stream_df, given.progress, **trigger).awaitTermination()


def _read_stream(
    spark: SparkSession, source: str, schema: StructType, whole_backlog: bool
) -> DataFrame:
    source_url = urlsplit(source)
    if source_url.scheme != "kafka":
        return read_stream(spark, source, schema, whole_backlog)
    if schema != MESSAGES:
        raise ValueError(
            "a topic holds raw messages, which only dashboard and ingest read"
        )
    return read_topic(spark, source_url.netloc, source_url.path.lstrip("/"))


def _dashboard(spark: SparkSession, given: Namespace) -> None:
    """Decode the event log and serve deduplicated detections enriched with location names."""
    _run_from_source(
        spark, given, MESSAGES, DashboardJob(spark, given.locations, given.serving)
    )


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Decode the event log into a typed table and quarantine invalid messages."""
    _run_from_source(
        spark, given, MESSAGES, MessageIngestJob(spark, given.output, given.quarantine)
    )


def _serve(spark: SparkSession, given: Namespace) -> None:
    """Serve deduplicated detections from the decoded feed, enriched with location names."""
    compaction_policy = SmallFiles(given.small_files, given.small_file_rows)
    _run_from_source(
        spark,
        given,
        FEED,
        FeedServingJob(spark, given.locations, given.output, compaction_policy),
    )


def _log_count_changes(spark: SparkSession, given: Namespace) -> None:
    """Write a changelog of +1 and -1 count deltas from the feed."""
    _run_from_source(spark, given, FEED, ChangeLog(spark, given.output))


def _counts(spark: SparkSession, given: Namespace) -> None:
    """Maintain running detection counts per location and item."""
    _run_from_source(spark, given, FEED, LiveCounts(spark, given.output))


def _rank(spark: SparkSession, given: Namespace) -> None:
    """Maintain the top N detected items for each known location."""
    _run_from_source(
        spark, given, FEED, LiveRanking(spark, given.locations, given.output, given.top)
    )


def _leaders(spark: SparkSession, given: Namespace) -> None:
    """Emit a notification when a location's most detected item changes."""
    _run_from_source(
        spark, given, FEED, LeaderChangeJob(spark, given.locations, given.output)
    )


def _measure_latency(spark: SparkSession, given: Namespace) -> None:
    """Serve detections and measure the latency from source file write to serving visibility."""
    written_at = F.col("_metadata.file_modification_time")
    feed_df = read_stream(spark, given.source, FEED).withColumn(
        PUBLISHED_AT, written_at
    )
    _run_streaming_job(
        TimedServingJob(spark, given.locations, given.output), feed_df, given
    )


def _enrich_location_names(spark: SparkSession, given: Namespace) -> None:
    """Enrich each detection with its location name as of its arrival time."""
    job = PointInTimeEnrichmentJob(spark, given.locations, given.updates, given.output)
    _run_from_source(spark, given, FEED, job)


def _dedup(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate retried deliveries within a time window."""
    _run_from_source(spark, given, FEED, RetryFilter(spark, given.output, given.window))


def _quarantine_late(spark: SparkSession, given: Namespace) -> None:
    """Route late, future-dated and undated deliveries to a side output."""
    _run_from_source(
        spark,
        given,
        FEED,
        LateDataRoutingJob(spark, given.output, given.side, given.allowance),
    )


def _archive(spark: SparkSession, given: Namespace) -> None:
    """Archive the feed, partitioned by date and location."""
    archive = Archive(spark, given.output, given.location_groups)
    job = (
        EnrichedArchiveJob(archive, given.locations)
        if given.locations
        else RawArchiveJob(archive)
    )
    _run_from_source(spark, given, FEED, job)
