"""Commands that operate on an existing archive."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from camtally.archive.maintenance import (
    DEFAULT_FILE_BYTES,
    backfill,
    compact,
    expire,
    replay_ranking_from_archive,
)
from camtally.archive.manifest import MANIFEST
from camtally.archive.store import Archive
from camtally.cli.options import add_command, add_group, instant, positive
from camtally.model import EVENT_DATE, FEED, LOCATIONS
from camtally.plans.ranking.core import DEFAULT_TOP_N
from camtally.sources.tables import read_table

_ARCHIVE = "the archive's root folder"


def add_commands(subparsers) -> None:
    job_subparsers = add_group(subparsers, "archive", "Maintain or replay an archive.")
    parser = add_command(
        job_subparsers,
        "replay",
        _replay,
        archive=_ARCHIVE,
        locations="the location table",
        output="ranking",
    )
    parser.add_argument("--first-date", required=True, type=date.fromisoformat)
    parser.add_argument("--last-date", required=True, type=date.fromisoformat)
    parser.add_argument(
        "--top", type=positive, default=DEFAULT_TOP_N, help="items per location"
    )

    parser = add_command(
        job_subparsers, "backfill", _backfill, archive=_ARCHIVE, feed="the stored feed"
    )
    parser.add_argument(
        "--since", required=True, type=instant, help="first arrival to replay"
    )

    parser = add_command(job_subparsers, "compact", _compact, archive=_ARCHIVE)
    parser.add_argument("--file-bytes", type=positive, default=DEFAULT_FILE_BYTES)

    parser = add_command(job_subparsers, "expire", _expire, archive=_ARCHIVE)
    parser.add_argument(
        "--days", required=True, type=positive, help="the retention period"
    )
    parser.add_argument("--as-of", required=True, type=date.fromisoformat)

    add_command(job_subparsers, "retired", _list_retired, archive=_ARCHIVE)


def _replay(spark: SparkSession, given: Namespace) -> None:
    """Recompute the item ranking for a historical date range."""
    archive = Archive(spark, given.archive)
    locations_df = read_table(spark, given.locations, LOCATIONS)
    replay_ranking_from_archive(
        archive,
        locations_df,
        given.first_date,
        given.last_date,
        given.output,
        given.top,
    )


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill deliveries missed during an outage."""
    feed_df = read_table(spark, given.feed, FEED)
    _print_daily_counts(backfill(Archive(spark, given.archive), feed_df, given.since))


def _compact(spark: SparkSession, given: Namespace) -> None:
    """Compact small files into larger, sorted files."""
    archive = Archive(spark, given.archive)
    compact(archive, given.file_bytes)
    _print_unlisted_file_count(archive)


def _expire(spark: SparkSession, given: Namespace) -> None:
    """Retire date partitions older than the retention period."""
    archive = Archive(spark, given.archive)
    _print_daily_counts(expire(archive, given.days, given.as_of))
    _print_unlisted_file_count(archive)


def _list_retired(spark: SparkSession, given: Namespace) -> None:
    """List directories retired by compaction or retention, which are safe to delete."""
    for retired_dir in Archive(spark, given.archive).retired_folders():
        print(retired_dir)


def _print_daily_counts(daily_counts_df: DataFrame) -> None:
    print(daily_counts_df.orderBy(EVENT_DATE).toPandas().to_string(index=False))


def _print_unlisted_file_count(archive: Archive) -> None:
    print(f"The live files are listed in {archive.root}/{MANIFEST}.")
    if unlisted_files := archive.unlisted_files():
        print(
            f"{len(unlisted_files)} other data files are still on disk; see 'archive retired'."
        )
