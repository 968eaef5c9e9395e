"""A job restarted after a mid-batch failure produces the same table as an uninterrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from camtally.archive.store import Archive
from camtally.catalog import discover_queries
from camtally.model import FEED, MESSAGES
from camtally.sources.files import Files
from camtally.sources.tables import Tables
from camtally.streaming.archiving import EnrichedArchiveJob, RawArchiveJob
from camtally.streaming.counts import ChangeLog, LiveCounts, LiveRanking
from camtally.streaming.dedup import RetryFilter
from camtally.streaming.ingest import LateDataRoutingJob, MessageIngestJob
from camtally.streaming.leaders import LeaderChangeJob
from camtally.streaming.serving import DashboardJob, PointInTimeEnrichmentJob
from tests.build import delivery
from tests.compare import assert_matches_sql, run_sql

JOBS = {
    "stream_dashboard_job": lambda spark, loc_path, path: DashboardJob(
        spark, loc_path, path
    ),
    "stream_message_ingest": lambda spark, _, path: MessageIngestJob(
        spark, path, f"{path}-bad"
    ),
    "stream_archive_raw": lambda spark, _, path: RawArchiveJob(Archive(spark, path)),
    "stream_archive_joined": lambda spark, loc_path, path: EnrichedArchiveJob(
        Archive(spark, path), loc_path
    ),
    "stream_count_changes": lambda spark, _, path: ChangeLog(spark, path),
    "stream_late_rows": lambda spark, _, path: LateDataRoutingJob(
        spark, path, f"{path}-aside"
    ),
    "stream_location_refresh": lambda spark, loc_path, path: PointInTimeEnrichmentJob(
        spark, loc_path, str(Path(loc_path).with_stem("location_updates")), path
    ),
    "stream_dedup": lambda spark, _, path: RetryFilter(
        spark, path, window_seconds=10**7
    ),
    "stream_top_items": lambda spark, loc_path, path: LiveRanking(
        spark, loc_path, path
    ),
    "stream_leader_changes": lambda spark, loc_path, path: LeaderChangeJob(
        spark, loc_path, path
    ),
}
LOG = ("detection_messages", MESSAGES)
DECODED_FEED = ("detection_feed", FEED)
DISTINCT_IDS_SQL = "SELECT DISTINCT detection_oid FROM detection_feed"
MESSAGE_LOG_JOBS = ("stream_dashboard_job", "stream_message_ingest")


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_first_commit_of_batch_writes_rows_exactly_once(
    spark, stream, odd_folder, output, monkeypatch, name
):
    tables = Tables(spark, odd_folder)
    source, schema = LOG if name in MESSAGE_LOG_JOBS else DECODED_FEED
    sort_keys = ["arrived_at", *schema.names[:2]]
    source_table = pq.read_table(tables.path(source)).sort_by(
        [(key, "ascending") for key in sort_keys]
    )
    rows = [tuple(row.values()) for row in source_table.to_pylist()]
    first_batch = rows[:300]
    second_batch = rows[300:-7]
    third_batch = rows[-7:]

    def run_job(new_rows=None):
        job = JOBS[name](spark, tables.path("locations"), output)
        return stream.run(job, new_rows, schema)

    original_replace_text = Files.replace_text

    def commit_then_fail(fs, path, text):
        original_replace_text(fs, path, text)
        raise InterruptedError

    run_job(first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "replace_text", commit_then_fail)
        run_job(second_batch)
    run_job(third_batch)
    sql = discover_queries()[name].sql or DISTINCT_IDS_SQL
    assert_matches_sql(
        run_job().select(run_sql(sql, odd_folder).column_names), sql, odd_folder
    )


def test_rejects_mismatched_checkpoint_and_output_tables(
    spark, stream, output, tmp_path
):
    stream.run(ChangeLog(spark, output), [delivery(1, 0, 1)])
    with pytest.raises(ValueError, match="holds the progress of"):
        stream.run(LiveCounts(spark, str(tmp_path / "other")))

    stream.progress = str(Path(stream.progress).with_name("fresh"))
    with pytest.raises(ValueError, match="was not filled from"):
        stream.run(ChangeLog(spark, output))
