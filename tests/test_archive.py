"""Tests for the archive's partition layout and maintenance jobs."""

import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from camtally.archive import queries
from camtally.archive.maintenance import (
    backfill,
    compact,
    expire,
    replay_ranking_from_archive,
)
from camtally.archive.reports import get_row_positions
from camtally.archive.store import GROUP_PER_LOCATION, Archive
from camtally.model import DETECTION_COLUMNS, FEED
from camtally.sources.files import Files
from camtally.sources.tables import Tables
from tests.build import LARGEST, at, delivery, feed, list_parquet_files, locations
from tests.compare import assert_rows_equal, get_physical_plan, rows_of

SECONDS_PER_DAY = 86_400
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (24, 25, 26))
ROWS = [
    delivery(1, 0, 1, time=0, confidence=0.5),
    delivery(2, SECONDS_PER_DAY, 2, time=SECONDS_PER_DAY - 1, location=2, item=""),
    delivery(3, SECONDS_PER_DAY + 1, 3, time=SECONDS_PER_DAY, location=None, item=None),
    delivery(4, SECONDS_PER_DAY + 2, 3, time=SECONDS_PER_DAY, location=2),
    delivery(5, 2 * SECONDS_PER_DAY, 5, time=2 * SECONDS_PER_DAY),
    delivery(6, 2 * SECONDS_PER_DAY, 6, time=None),
]
DATED_ROWS = [
    (*row, day)
    for row, day in zip(ROWS, [MONDAY, MONDAY, TUESDAY, TUESDAY, WEDNESDAY, None])
]


@pytest.fixture
def root(tmp_path):
    return tmp_path / "archive [raw]"


@pytest.fixture
def archive(spark, root):
    """Return an archive populated with two loads from a previous run."""
    previous_run = Archive(spark, str(root), location_groups=4)
    previous_run.append(feed(spark, ROWS[::2]), "odd")
    previous_run.append(feed(spark, ROWS[1::2]), "even")
    return Archive(spark, str(root))


def stop(*_arguments, **_options):
    raise InterruptedError


def test_append_round_trips_rows_and_is_idempotent_per_load(spark, archive, root):
    archive.append(feed(spark, ROWS), "odd")
    assert_rows_equal(archive.read(FEED), DATED_ROWS)
    assert len(list(root.glob("event_date=*"))) == 4
    assert len(list(root.glob("event_date=2025-03-24/location_group=*"))) == 2


def test_read_prunes_partitions_by_date_and_location(archive):
    df = archive.read(FEED, TUESDAY, WEDNESDAY, location=2)
    assert_rows_equal(df, [DATED_ROWS[3]])
    assert not any("2025-03-24" in path for path in df.inputFiles())
    assert "location_group" in get_physical_plan(df).split("PartitionFilters")[1]


def test_supports_one_partition_per_location(spark, root):
    max_location_row = delivery(7, 0, 7, location=LARGEST)
    Archive(spark, str(root), GROUP_PER_LOCATION).append(
        feed(spark, [*ROWS, max_location_row]), "all"
    )
    archive = Archive(spark, str(root))
    compact(archive)
    assert (root / f"event_date=2025-03-24/location_group={LARGEST}").is_dir()
    assert_rows_equal(archive.read(FEED), [*DATED_ROWS, (*max_location_row, MONDAY)])
    assert_rows_equal(
        archive.read(FEED, location=LARGEST), [(*max_location_row, MONDAY)]
    )


def test_schema_evolution_does_not_rewrite_existing_files(spark, root):
    archive = Archive(spark, str(root))
    archive.append(feed(spark, ROWS[:1]).select(*DETECTION_COLUMNS), "older")
    original_contents = {path: path.read_bytes() for path in list_parquet_files(root)}
    archive.append(feed(spark, ROWS[:1]), "newer")
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )
    compact(archive)
    assert_rows_equal(
        archive.read(FEED).select("detection_oid", "confidence"), [(1, None), (1, 0.5)]
    )


def test_backfill_adds_missing_rows_exactly_once_after_interruption(
    spark, root, monkeypatch
):
    archive = Archive(spark, str(root))
    archive.append(feed(spark, [ROWS[0], ROWS[1], ROWS[2], ROWS[4]]), "before-outage")
    monday_files = list_parquet_files(root / "event_date=2025-03-24")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Archive, "publish", stop)
        backfill(archive, feed(spark, ROWS), at(SECONDS_PER_DAY))

    report_df = backfill(archive, feed(spark, ROWS), at(SECONDS_PER_DAY))
    expected = [
        (MONDAY, 2, 0, 2),
        (TUESDAY, 1, 1, 2),
        (WEDNESDAY, 1, 0, 1),
        (None, 0, 1, 1),
    ]
    assert_rows_equal(report_df, expected)
    rerun_report_df = backfill(archive, feed(spark, ROWS), at(SECONDS_PER_DAY))
    assert_rows_equal(rerun_report_df.select("rows_added"), [(0,)] * 4)
    assert_rows_equal(archive.read(FEED), DATED_ROWS)
    assert list_parquet_files(root / "event_date=2025-03-24") == monday_files


def test_expire_retires_old_partitions_without_deleting_files_from_other_runs(
    archive, root
):
    files_before = list_parquet_files(root)
    retained = [(TUESDAY, False, 2, 2), (WEDNESDAY, False, 1, 1), (None, False, 1, 1)]
    assert_rows_equal(expire(archive, 1, WEDNESDAY), [(MONDAY, True, 2, 0), *retained])
    assert_rows_equal(expire(archive, 1, WEDNESDAY), retained)
    assert list_parquet_files(root) == files_before
    retired_partitions = {folder.split("/")[-3] for folder in archive.retired_folders()}
    assert retired_partitions == {"event_date=2025-03-24"}


def test_expire_deletes_files_written_by_current_run(spark, root):
    archive = Archive(spark, str(root))
    archive.append(feed(spark, ROWS), "all")
    retained_files = list_parquet_files(root) - list_parquet_files(
        root / "event_date=2025-03-24"
    )
    expire(archive, 1, WEDNESDAY)
    assert list_parquet_files(root) == retained_files


def test_interrupted_compaction_preserves_data_and_can_be_retried(archive, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Archive, "publish", stop)
        compact(archive)
    assert_rows_equal(archive.read(FEED), DATED_ROWS)
    assert set(compact(archive)) == {MONDAY, TUESDAY, WEDNESDAY, None}
    assert compact(archive) == []
    assert_rows_equal(archive.read(FEED), DATED_ROWS)


def test_compaction_is_not_published_on_row_count_mismatch(archive, monkeypatch):
    original_stage = Archive.stage
    monkeypatch.setattr(
        Archive,
        "stage",
        lambda self, df, name: original_stage(self, df.filter("delivery_id > 1"), name),
    )
    with pytest.raises(RuntimeError, match="rows per date"):
        compact(archive)
    assert_rows_equal(archive.read(FEED), DATED_ROWS)


def test_target_file_size_determines_file_count(spark, tmp_path):
    def count_files_after_compaction(target_bytes):
        archive = Archive(spark, str(tmp_path / str(target_bytes)))
        for load_id in range(3):
            rows = [delivery(n, 0, n, time=n) for n in range(load_id, 3000, 3)]
            archive.append(feed(spark, rows), f"load-{load_id}")
        compact(archive, target_bytes)
        return get_row_positions(archive).select("file_name").distinct().count()

    assert count_files_after_compaction(10**9) == 1
    assert count_files_after_compaction(10_000) >= 4


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_compaction_writes_each_delivery_once_to_sorted_single_date_files(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    positions_df = queries.archive_compaction(spark, folder, target_file_bytes=50_000)
    sort_keys = ["geographical_location_oid", "timestamp_detected", "delivery_id"]
    assert rows_of(positions_df.select(sort_keys)) == rows_of(
        Tables(spark, folder).feed().select(sort_keys)
    )

    rows_by_file = defaultdict(list)
    for row in positions_df.orderBy(*map(F.asc_nulls_last, sort_keys)).collect():
        rows_by_file[row.file_name].append(row)
    for rows in rows_by_file.values():
        assert [row.file_position for row in rows] == list(range(len(rows)))
        assert len({row.event_date for row in rows}) == 1


def test_replay_is_idempotent_and_does_not_modify_archive(
    spark, archive, root, tmp_path
):
    files_before = list_parquet_files(root)
    locations_df = locations(spark, [1, 2])
    for _ in range(2):
        ranking_df = replay_ranking_from_archive(
            archive, locations_df, MONDAY, TUESDAY, str(tmp_path / "ranking")
        )
        assert_rows_equal(
            ranking_df, [(1, 1, "car", 1), (2, 1, "", 1), (2, 2, "car", 1)]
        )
    with pytest.raises(ValueError, match="overlaps"):
        replay_ranking_from_archive(archive, locations_df, MONDAY, TUESDAY, str(root))
    assert list_parquet_files(root) == files_before


def test_read_does_not_list_directories(archive, monkeypatch):
    monkeypatch.setattr(Files, "matches", stop)
    assert_rows_equal(archive.read(FEED), DATED_ROWS)
