"""Idempotent archive maintenance jobs: backfill, compaction, retention and replay."""

import logging
import math
import uuid
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from camtally.archive.store import LOAD, Archive, Part
from camtally.arguments import require_positive
from camtally.model import ARRIVED_AT, DELIVERY, DETECTIONS, EVENT_DATE, FEED
from camtally.plans.ranking.core import DEFAULT_TOP_N, item_counts, rank_items
from camtally.sources.sinks import check_output_path, replace_table
from camtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 256 << 20
_COMPACTED = "compacted"
_NO_COLUMNS = StructType()


def replay_ranking_from_archive(
    archive: Archive,
    locations_df: DataFrame,
    first_date: date,
    last_date: date,
    output_path: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recompute the item ranking for an inclusive date range and overwrite the output."""
    if first_date > last_date:
        raise ValueError(
            f"the first date {first_date} lies after the last date {last_date}"
        )
    check_output_path(archive.spark, output_path, [archive.root])
    counts_df = item_counts(
        archive.read(DETECTIONS, first_date, last_date), locations_df
    )
    return replace_table(rank_items(counts_df, top_n), output_path)


def backfill(archive: Archive, feed_df: DataFrame, since: datetime) -> DataFrame:
    """Append deliveries that arrived at or after ``since`` and are missing from the archive.

    Returns ``rows_before``, ``rows_added`` and ``rows_after`` for every date. No files are written
    for dates that are already complete.
    """
    before_df = _snapshot_daily_row_counts(archive, "rows_before")
    in_backfill_range = F.col(ARRIVED_AT) >= F.lit(since)
    archived_ids_df = archive.read(FEED).filter(in_backfill_range).select(DELIVERY)
    missing_df = feed_df.filter(in_backfill_range).join(
        archived_ids_df, DELIVERY, "left_anti"
    )
    archive.append(missing_df, f"backfill-{uuid.uuid4().hex[:12]}")
    counts_df = _snapshot_daily_row_counts(archive, "rows_after").unionByName(
        before_df, allowMissingColumns=True
    )
    rows_before = F.zeroifnull(F.sum("rows_before"))
    rows_after = F.sum("rows_after")
    return counts_df.groupBy(EVENT_DATE).agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
    )


def expire(archive: Archive, retention_days: int, as_of: date) -> DataFrame:
    """Retire date partitions more than ``retention_days`` before ``as_of``.

    Rows with a null event date are retained. Returns ``is_expired``, ``rows_before`` and
    ``rows_after`` for every date present before the run.
    """
    require_positive("retention_days", retention_days)
    cutoff_date = as_of - timedelta(days=retention_days)
    before_df = _snapshot_daily_row_counts(archive, "rows_before")
    dated_parts = (part for part in archive.parts() if part.event_date is not None)
    archive.retire([part for part in dated_parts if part.event_date < cutoff_date])
    counts_df = _snapshot_daily_row_counts(archive, "rows_after").unionByName(
        before_df, allowMissingColumns=True
    )
    return counts_df.groupBy(EVENT_DATE).agg(
        F.coalesce(F.col(EVENT_DATE) < cutoff_date, F.lit(False)).alias("is_expired"),
        F.zeroifnull(F.sum("rows_before")).alias("rows_before"),
        F.zeroifnull(F.sum("rows_after")).alias("rows_after"),
    )


def compact(
    archive: Archive, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> list[date | None]:
    """Compact date partitions with new loads since their last compaction and return their dates.

    Rows are range-partitioned to roughly the target file size, so a large date or location is
    split across tasks. The new files are published only if the row count per date is unchanged.
    """
    require_positive("target_file_bytes", target_file_bytes)
    parts = archive.parts()
    dates = list(
        {p.event_date: None for p in parts if not p.load.startswith(f"{_COMPACTED}-")}
    )
    old_parts = [part for part in parts if part.event_date in dates]
    if not old_parts:
        archive.publish_manifest()
        return []

    df = archive.read_parts(old_parts).drop(LOAD)
    min_partitions = min(len(dates), archive.spark.sparkContext.defaultParallelism)
    num_partitions = max(
        math.ceil(_total_size_bytes(archive, old_parts) / target_file_bytes),
        min_partitions,
    )
    load_name = f"{_COMPACTED}-{uuid.uuid4().hex[:12]}"
    load_id, new_parts = archive.stage(
        df.repartitionByRange(num_partitions, *archive.file_order(df)), load_name
    )

    old_counts = _count_rows_by_date(old_parts)
    new_counts = _count_rows_by_date(new_parts)
    if new_counts != old_counts:
        raise RuntimeError(
            f"compaction changed the rows per date from {old_counts} to {new_counts}"
        )
    archive.publish(load_id, new_parts, retiring=old_parts)
    file_counts = (
        sum(len(part.files) for part in parts) for parts in (old_parts, new_parts)
    )
    logger.info("Compacted %d dates from %d to %d files", len(dates), *file_counts)
    return dates


def _snapshot_daily_row_counts(archive: Archive, count_col: str) -> DataFrame:
    """Materialize the row count per date so later archive changes do not affect the result."""
    counts_df = (
        archive.read(_NO_COLUMNS).groupBy(EVENT_DATE).agg(F.count("*").alias(count_col))
    )
    return materialize(counts_df, "archive-counts")


def _count_rows_by_date(parts: list[Part]) -> Counter:
    row_counts = Counter()
    for part in parts:
        row_counts[part.event_date] += part.row_count
    return row_counts


def _total_size_bytes(archive: Archive, parts: list[Part]) -> int:
    df = archive.read_parts(parts, _NO_COLUMNS)
    files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    [(total_bytes,)] = files_df.agg(F.sum("file_size")).collect()
    return total_bytes
