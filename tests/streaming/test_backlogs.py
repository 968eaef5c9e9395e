"""Test that backlog processing gives the same result regardless of file layout or backlog size."""

import pytest
from pyspark.errors import StreamingQueryException

from camtally import read_current
from camtally.catalog import discover_queries
from camtally.cli import main
from camtally.model import FEED
from camtally.sources import tables
from camtally.sources.tables import read_stream
from camtally.streaming.job import StreamJob
from camtally.streaming.replay import run_in_arrival_order
from tests.build import START_SECOND, delivery, list_parquet_files, save
from tests.compare import assert_matches_sql, run_sql


class BatchRecorder(StreamJob):
    """Record the delivery IDs in each micro-batch, failing once before writing batch ``stop_at``."""

    def __init__(self, stop_at=None):
        self.batches, self._stop_at = {}, stop_at

    def write(self, batch_df, batch_id):
        if batch_id == self._stop_at:
            self._stop_at = None
            raise InterruptedError
        self.batches[batch_id] = sorted(row.delivery_id for row in batch_df.collect())

    def read(self):
        return [self.batches[batch_id] for batch_id in sorted(self.batches)]


def run_streaming_job(job, stream):
    events_df = read_stream(stream.spark, str(stream.source), FEED)
    run_in_arrival_order(
        job, events_df, stream.progress, batch_rows=30, availableNow=True
    )
    return job.read()


@pytest.fixture
def backlog(stream):
    """Write 90 deliveries round-robin to three files and return the expected IDs per batch.

    One delivery arrives in 1970; the rest share a single arrival timestamp.
    """
    rows = [delivery(n, 0 if n else -START_SECOND, n) for n in range(90)]
    for file_index in range(3):
        save(stream.source, FEED, rows[file_index::3])
    return [list(range(start, start + 30)) for start in (0, 30, 60)]


def test_balances_batches_despite_outliers_and_ties_and_removes_staging_files(
    stream, backlog, tmp_path
):
    assert run_streaming_job(BatchRecorder(), stream) == backlog
    assert not list_parquet_files(tmp_path / "progress")


def test_resumes_interrupted_backlog_before_new_data(stream, backlog):
    job = BatchRecorder(stop_at=1)
    with pytest.raises(StreamingQueryException):
        run_streaming_job(job, stream)
    save(stream.source, FEED, [delivery(90, 1, 90)])
    assert run_streaming_job(job, stream) == [*backlog, [90]]


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("dedup --output {out}", "", "stream_dedup"),
        ("changes --output {out}", "", "stream_count_changes"),
        (
            "leaders --locations {places} --output {out}",
            "/notices",
            "stream_leader_changes",
        ),
        (
            "name --locations {places} --updates {updates} --output {out}",
            "",
            "stream_location_refresh",
        ),
        ("dashboard --locations {places} --serving {out}", "", "stream_dashboard_job"),
    ],
)
def test_cli_output_matches_sql_with_interleaved_files_and_small_batches(
    spark, odd_folder, stream, output, monkeypatch, command, table, query
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    get_path = tables.Tables(spark, odd_folder).path
    source = get_path(
        "detection_messages" if "dashboard" in command else "detection_feed"
    )
    paths = {
        "out": output,
        "places": get_path("locations"),
        "updates": get_path("location_updates"),
    }
    command_args = [arg.format(**paths) for arg in command.split()]
    stream_args = ["--progress", stream.progress, "--batch-rows", "500", "--once"]
    main(["stream", *command_args, "--source", source, *stream_args])

    output_df = read_current(spark, output + table)
    sql = discover_queries()[query].sql
    if sql is None:
        output_df = output_df.select("detection_oid").distinct()
        sql = "SELECT DISTINCT detection_oid FROM detection_feed"
    assert_matches_sql(
        output_df.select(run_sql(sql, odd_folder).column_names), sql, odd_folder
    )
