"""Tests for each streaming job's behavior across micro-batches."""

import json
import logging
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from camtally.model import (
    DETECTION_COLUMNS,
    FEED,
    LOCATION_UPDATES,
    LOCATIONS,
    MESSAGES,
    build_schema,
)
from camtally.sources.tables import Tables
from camtally.sources.versions import read_current
from camtally.streaming import queries
from camtally.streaming.counts import ChangeLog, LiveCounts, LiveRanking
from camtally.streaming.dedup import RetryFilter
from camtally.streaming.ingest import LateDataRoutingJob
from camtally.streaming.leaders import LeaderChangeJob
from camtally.streaming.serving import (
    PUBLISHED_AT,
    DashboardJob,
    PointInTimeEnrichmentJob,
    TimedServingJob,
)
from camtally.streaming.sql import STREAM_ARCHIVE_JOINED
from tests.build import (
    LARGEST,
    SMALLEST,
    START_SECOND,
    at,
    delivery,
    feed,
    places,
    save,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of, run_sql


def test_duplicate_with_earlier_timestamp_retracts_previous_count(
    spark, stream, output
):
    stream.run(ChangeLog(spark, output), [delivery(1, 0, 5, time=None)])
    next_batch = [
        delivery(2, 10, 5, location=2, item="bus", time=9),
        delivery(3, 20, 5, item="equal time", time=9),
        delivery(4, 30, 5, location=None, item=None, time=8),
    ]
    assert_rows_equal(
        stream.run(ChangeLog(spark, output), next_batch),
        [
            (1, 1, 5, 1, "car"),
            (2, -1, 5, 1, "car"),
            (2, 1, 5, 2, "bus"),
            (4, -1, 5, 2, "bus"),
            (4, 1, 5, None, None),
        ],
    )


def test_removes_row_when_count_drops_to_zero(spark, stream, output):
    assert_rows_equal(
        stream.run(LiveCounts(spark, output), [delivery(1, 0, 5)]), [(1, "car", 1)]
    )
    earlier_record = delivery(2, 10**6, 5, location=2, time=-1)
    assert_rows_equal(
        stream.run(LiveCounts(spark, output), [earlier_record]), [(2, "car", 1)]
    )


def test_counts_only_earliest_of_out_of_order_duplicates(spark, stream, output):
    duplicates = [delivery(n, n, 5, item=f"item {n}", time=-n) for n in range(200)]
    stream.run(LiveCounts(spark, output), duplicates[:100])
    assert_rows_equal(
        stream.run(LiveCounts(spark, output), duplicates[100:]), [(1, "item 199", 1)]
    )


def test_upserts_sparse_ids_across_batches(spark, stream, output):
    ids = [SMALLEST, -(2**40), 3, LARGEST]
    for batch_id in range(7):
        rows = [
            delivery(batch_id, batch_id, n, item=f"item {batch_id}", time=-batch_id)
            for n in ids[batch_id % 2 :]
        ]
        counts_df = stream.run(LiveCounts(spark, output), rows)
        remaining_counts = [(1, f"item {batch_id - 1}", 1)] * (batch_id % 2)
        assert_rows_equal(
            counts_df, [(1, f"item {batch_id}", len(rows)), *remaining_counts]
        )


def test_ranking_updates_after_every_batch(spark, stream, listed, output):
    def run_batch(rows):
        return stream.run(LiveRanking(spark, listed, output, n=1), rows)

    initial_rows = [delivery(n, 0, n, item=f"item {n:02}") for n in range(40)]
    assert_rows_equal(
        run_batch([*initial_rows, delivery(40, 0, 40, location=3)]),
        [(1, 1, "item 00", 1)],
    )
    assert_rows_equal(
        run_batch([delivery(41, 1, 41, item="item 39")]), [(1, 1, "item 39", 2)]
    )
    save(Path(listed), LOCATIONS, places([3]))
    retraction = delivery(42, 2, 39, location=9, time=-1)
    assert_rows_equal(run_batch([retraction]), [(1, 1, "item 00", 1), (3, 1, "car", 1)])


def test_leader_changes_include_provisional_result_for_open_hour(
    spark, stream, listed, output
):
    job = LeaderChangeJob(spark, listed, output)
    stream.run(job, [delivery(1, 0, 1)])
    assert_rows_equal(
        read_current(spark, job.notices.path), [(1, at(0), "car", 1, None)]
    )

    stream.run(job, [delivery(2, 3599, 2, item="bus"), delivery(3, 3600, 3)])
    expected = [(1, at(0), "bus", 1, None), (1, at(3600), "car", 2, "bus")]
    assert_rows_equal(read_current(spark, job.notices.path), expected)


def test_drops_retries_and_evicts_ids_after_window(spark, stream, output):
    def run_batch(rows):
        return stream.run(RetryFilter(spark, output, 60), rows).select("detection_oid")

    run_batch([delivery(1, 0, 1), delivery(2, 1, 1), delivery(3, 2, 2)])
    assert_rows_equal(
        run_batch([delivery(4, 59, 1), delivery(5, 1000, 3)]), [(1,), (2,), (3,)]
    )
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 1

    late_rows = [delivery(7, 5, 4), delivery(8, 6, 4), delivery(9, 940, 5)]
    assert_rows_equal(
        run_batch([delivery(6, 1001, 1), *late_rows]),
        [(1,), (1,), (2,), (3,), (4,), (5,)],
    )


def test_dedup_state_size_is_bounded_by_window(spark, stream, output):
    for start in (0, 500):
        rows = [delivery(n, n, n) for n in range(start, start + 500)]
        assert stream.run(RetryFilter(spark, output, 10), rows).count() == start + 500
        assert stream.query.lastProgress.stateOperators[0].numRowsTotal <= 20


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_dedup_output_counts_stay_within_retry_window_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    output_rows = rows_of(queries.stream_dedup(spark, folder))
    feed_df = Tables(spark, folder).feed()
    assert output_rows <= rows_of(feed_df.select(*DETECTION_COLUMNS))

    arrivals_by_id = defaultdict(list)
    arrivals_df = feed_df.select("detection_oid", F.unix_micros("arrived_at"))
    for detection_id, micros in rows_of(arrivals_df):
        arrivals_by_id[detection_id].append(micros)
    output_counts = Counter(row[2] for row in output_rows.elements())
    for detection_id, micros in arrivals_by_id.items():
        assert (
            1
            <= output_counts[detection_id]
            <= 1 + (max(micros) - min(micros)) // 600_000_000
        )


def test_routes_each_delivery_to_on_time_or_quarantine_output(
    spark, stream, output, caplog
):
    delays = {1: 600, 2: 601, 3: -600, 4: -601, 5: -(10**8)}
    rows = [
        delivery(delivery_id, 0.9, delivery_id, time=-delay)
        for delivery_id, delay in delays.items()
    ]
    job = LateDataRoutingJob(spark, output, f"{output}-aside")
    with caplog.at_level(logging.INFO, "camtally"):
        quarantined_df = stream.run(job, [*rows, delivery(6, 0, 6, time=None)])
    assert_rows_equal(job.on_time.read().select("delivery_id"), [(1,), (3,)])
    assert_rows_equal(
        quarantined_df.select("delivery_id", "reason", "delay_seconds"),
        [
            (2, "late", 601),
            (4, "future", -601),
            (5, "future", -(10**8)),
            (6, "undated", None),
        ],
    )
    assert "Batch 0: 4 deliveries set aside" in caplog.text


def message(offset, detection_id, location=1, item="car"):
    """Build a synthetic event log message."""
    fields = dict(
        zip(DETECTION_COLUMNS, (location, 7, detection_id, item, START_SECOND))
    )
    return (0, offset, at(offset), json.dumps(fields))


def test_dashboard_quarantines_invalid_messages_and_serves_first_valid_per_id(
    spark, stream, listed, output
):
    job = DashboardJob(spark, listed, output)
    invalid_messages = [(0, 0, at(0), None), (0, 1, at(1), None), message(2, 1, item=5)]
    stream.run(job, [*invalid_messages, message(3, 2, location=9)], MESSAGES)
    serving_df = stream.run(
        job, [message(4, 1), message(5, 1, item="bus"), message(6, 2)], MESSAGES
    )
    assert_rows_equal(serving_df, [(1, 7, 1, "car", START_SECOND, "place 1", at(4))])
    reasons = ["not_object", "not_object", "wrong_type"]
    assert_rows_equal(
        job.quarantine.read(),
        [(*row, reason) for row, reason in zip(invalid_messages, reasons)],
    )

    state_df = spark.read.format("statestore").load(f"{stream.progress}/checkpoint")
    assert_rows_equal(state_df.select("key.*"), [(1,), (2,)])
    assert "string" not in state_df.schema.simpleString()


def test_running_stream_picks_up_location_updates(
    spark, stream, listed, output, tmp_path
):
    updates_path = save(tmp_path / "updates", LOCATION_UPDATES, [])
    job = PointInTimeEnrichmentJob(spark, listed, updates_path, output)
    schema = feed(spark, []).schema
    source_path = save(
        stream.source, schema, [delivery(1, 0, 1), delivery(2, 0, 2, location=3)]
    )
    query = job.start(
        spark.readStream.schema(schema).parquet(source_path), stream.progress
    )
    try:
        query.processAllAvailable()
        changes = [(1, 1, "renamed", False, at(10)), (2, 2, None, True, at(10))]
        save(
            Path(updates_path),
            LOCATION_UPDATES,
            [*changes, (3, 3, "added", False, at(10))],
        )
        next_batch = [delivery(n, 10, n, location=n - 2) for n in (3, 4, 5)]
        staging_path = save(
            tmp_path / "draft", schema, [*next_batch, delivery(6, 9, 6, location=2)]
        )
        Path(staging_path, "part-0.parquet").rename(stream.source / "part-1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.read().select("detection_oid", "geographical_location"),
        [(1, "place 1"), (3, "renamed"), (5, "added"), (6, "place 2")],
    )


def test_latency_is_measured_for_every_served_detection(spark, odd_folder):
    batches = queries.stream_visibility_latency(spark, odd_folder, periods=2).collect()
    expected_count = run_sql(STREAM_ARCHIVE_JOINED, odd_folder).num_rows
    assert sum(batch.detection_count for batch in batches) == expected_count
    assert [batch.batch_number for batch in sorted(batches)] == [0, 1]
    assert all(
        0 < b.mean_latency_seconds < b.max_latency_seconds - 0.1 < 300 for b in batches
    )


@pytest.mark.parametrize(("goal", "within"), [(0.0, 0), (3600.0, 2)])
def test_reports_whether_latency_target_is_met(
    spark, stream, listed, output, goal, within
):
    rows = [(*delivery(n, 0, n), datetime.now(UTC)) for n in (1, 2)]
    schema = build_schema(FEED, {PUBLISHED_AT: TimestampType()})
    report_df = stream.run(TimedServingJob(spark, listed, output, goal), rows, schema)
    assert_rows_equal(
        report_df.select("within_goal_count", "meets_goal"), [(within, within == 2)]
    )


def test_compaction_limits_serving_table_file_count(spark, odd_folder, output):
    serving_df = queries.stream_serving_compaction(spark, odd_folder, output)
    expected_sql = f"SELECT * EXCLUDE (event_date) FROM ({STREAM_ARCHIVE_JOINED})"
    assert_matches_sql(serving_df.drop("file_name"), expected_sql, odd_folder)
    assert_matches_sql(read_current(spark, output), expected_sql, odd_folder)
    files = {name for (name,) in serving_df.select("file_name").collect()}
    assert len(files) <= 4 and max(files).startswith("v7-")
    assert rows_of(
        queries.stream_serving_compaction(spark, odd_folder, output)
    ) == rows_of(serving_df)
