"""Queries that build an archive from a directory of tables and run an archive job on it."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from camtally.archive.maintenance import (
    DEFAULT_FILE_BYTES,
    compact,
    expire,
    replay_ranking_from_archive,
)
from camtally.archive.reports import summarize_by_date, get_row_positions
from camtally.archive.store import Archive
from camtally.arguments import require_positive
from camtally.model import CONFIDENCE, DELIVERY, DETECTION_COLUMNS, FEED
from camtally.operators.skew import salt
from camtally.sources.tables import Tables
from camtally.sources.workspace import new_folder
from camtally.streaming.archiving import RawArchiveJob
from camtally.streaming.replay import replay

logger = logging.getLogger(__name__)


def archive_replay_top_items(
    spark: SparkSession,
    tables_dir: str,
    first_date: date = date(2025, 3, 24),
    last_date: date = date(2025, 3, 26),
    output: str | None = None,
) -> DataFrame:
    """Archive the feed, then recompute the item ranking for a historical date range."""
    tables = Tables(spark, tables_dir)
    archive = _create_archive(spark)
    archive.append(tables.feed(), "feed")
    output = output or new_folder(spark, "replayed-ranking")
    return replay_ranking_from_archive(
        archive, tables.locations(), first_date, last_date, output
    )


def archive_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the extract, append the feed with its new confidence column and summarize by date."""
    tables = Tables(spark, tables_dir)
    archive = _create_archive(spark)
    archive.append(tables.detections(), "extract")
    archive.append(tables.feed().select(*DETECTION_COLUMNS, CONFIDENCE), "feed")
    return summarize_by_date(archive)


def archive_compaction(
    spark: SparkSession, tables_dir: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Stream the feed into an archive, compact it and return each row's file and position."""
    archive = _create_archive(spark)
    replay(RawArchiveJob(archive), Tables(spark, tables_dir).feed_stream())
    compact(archive, target_file_bytes)
    return get_row_positions(archive)


def archive_retention(
    spark: SparkSession,
    tables_dir: str,
    retention_days: int = 14,
    as_of: date = date(2025, 3, 24),
) -> DataFrame:
    """Archive the extract, enforce a retention period and return row counts before and after."""
    archive = _create_archive(spark)
    archive.append(Tables(spark, tables_dir).detections(), "extract")
    return expire(archive, retention_days, as_of)


def archive_manifest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    loads: int = 3,
    retention_days: int = 14,
    as_of: date = date(2025, 3, 29),
) -> DataFrame:
    """Archive the feed in batches, apply compaction and retention, and return the manifest.

    If an archive already exists at ``output``, only the missing deliveries are appended.
    """
    require_positive("loads", loads)
    feed_df = Tables(spark, tables_dir).feed()
    archive = Archive(spark, output) if output else _create_archive(spark)
    missing_df = feed_df.join(
        archive.read(FEED).select(DELIVERY), DELIVERY, "left_anti"
    )
    for load_index in range(loads):
        batch_df = missing_df.filter(salt(DELIVERY, loads) == load_index)
        archive.append(batch_df, f"feed-{uuid.uuid4().hex[:12]}")
    compact(archive)
    expire(archive, retention_days, as_of)
    for path in archive.unlisted_files():
        logger.warning("Still on disk, but not in the manifest: %s", path)
    return archive.manifest()


def _create_archive(spark: SparkSession) -> Archive:
    return Archive(spark, new_folder(spark, "archive"))
