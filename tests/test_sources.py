"""Tests for versioned tables, the shared checkpoint directory and the synthetic data generator."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from camtally.model import DETECTIONS, LOCATIONS, build_schema
from camtally.sources import versions
from camtally.sources.files import Files
from camtally.sources.synthetic import (
    ITEM_NAMES,
    generate_detections,
    generate_locations,
)
from camtally.sources.tables import check_columns, read_stream
from camtally.sources.versions import (
    AppendTable,
    SmallFiles,
    SnapshotTable,
    read_current,
)
from camtally.sources.workspace import (
    materialize,
    scratch_folder,
    get_checkpoint_folder,
)
from tests.build import list_parquet_files, table
from tests.compare import assert_rows_equal, rows_of

ID_SCHEMA = build_schema({"id": LongType()})


def ids(spark, *values):
    return table(spark, ID_SCHEMA, [(value,) for value in values])


def test_append_is_idempotent_per_version(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path / "log [1]"), ID_SCHEMA)
    assert_rows_equal(log.read(), [])
    log.append(ids(spark, 1), 0, "first")
    log.append(ids(spark, 2), 0, "again")
    assert log.manifest().label == "first"
    log.append(ids(spark, 3), 10)
    assert_rows_equal(log.read(), [(1,), (3,)])
    assert log.last_version() == 10


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), ID_SCHEMA, SmallFiles(count=2, rows=100))
    log.append(spark.range(100, numPartitions=1), 0)
    [large_file], pre_compaction_df = log.manifest().files, log.read()
    for version in range(1, 8):
        log.append(ids(spark, 99 + version), version)
        assert large_file in log.manifest().files and len(log.read().inputFiles()) <= 3
    assert_rows_equal(log.read(), [(n,) for n in range(107)])
    assert pre_compaction_df.count() == 100


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    log = AppendTable(spark, str(tmp_path), ID_SCHEMA, SmallFiles(count=1))
    log.append(ids(spark, 1), 0)
    original_commit = AppendTable._commit

    def fail_on_compaction_commit(self, manifest):
        if len(manifest.files) == 1:
            raise InterruptedError
        original_commit(self, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "_commit", fail_on_compaction_commit)
        log.append(ids(spark, 2), 1)
    assert_rows_equal(log.read(), [(1,), (2,)])
    log.append(ids(spark, 2), 1)
    assert_rows_equal(log.read(), [(1,), (2,)])
    assert len(log.manifest().files) == 1


def test_append_and_read_do_not_list_previous_versions(spark, tmp_path, monkeypatch):
    log = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    original_matches = Files.matches
    patterns = []
    log.append(ids(spark, 1), 9_999)
    monkeypatch.setattr(
        Files,
        "matches",
        lambda *args: patterns.append(args[1]) or original_matches(*args),
    )
    log.append(ids(spark, 2), 10_000)
    assert_rows_equal(read_current(spark, str(tmp_path)), [(1,), (2,)])
    assert [pattern.startswith(f"{tmp_path}/v10000-") for pattern in patterns] == [True]


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    snapshots.replace(ids(spark, 1), 0)
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        snapshots.replace(failing_df, 1)
    assert_rows_equal(snapshots.read(), [(1,)])
    snapshots.replace(ids(spark, 2), 1)
    assert_rows_equal(snapshots.read(), [(2,)])
    assert_rows_equal(snapshots.read(before=1), [(1,)])


def test_uncommitted_files_are_neither_read_nor_deleted(spark, tmp_path, monkeypatch):
    def fail_commit(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "replace_text", fail_commit)
        AppendTable(spark, str(tmp_path), ID_SCHEMA).append(ids(spark, 1), 0)
    uncommitted_files = list_parquet_files(tmp_path)

    monkeypatch.setattr(versions, "READER_GRACE_SECONDS", 0)
    new_writer = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    new_writer.append(ids(spark, 2), 0)
    assert_rows_equal(new_writer.read(), [(2,)])
    assert uncommitted_files and uncommitted_files < list_parquet_files(tmp_path)


def test_manifest_can_be_replaced_on_non_local_file_system(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.tests.link./tables"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    path = "viewfs://tests/tables/manifest.json"
    fs = Files(spark, path)
    for text in ("old", "new"):
        fs.replace_text(path, text)
        assert fs.read_text(path) == text


def test_read_current_requires_only_table_path(spark, tmp_path):
    log_path = str(tmp_path / "log [1]")
    snapshot_path = str(tmp_path / "snapshots")
    for version, values in enumerate([(1,), (2,), ()]):
        AppendTable(spark, log_path, ID_SCHEMA).append(ids(spark, *values), version)
        SnapshotTable(spark, snapshot_path, ID_SCHEMA).replace(
            ids(spark, version), version
        )
    assert_rows_equal(read_current(spark, log_path), [(1,), (2,)])
    assert_rows_equal(read_current(spark, snapshot_path), [(2,)])
    with pytest.raises(FileNotFoundError, match="no completed version"):
        read_current(spark, str(tmp_path))


def test_writer_deletes_only_its_own_expired_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "READER_GRACE_SECONDS", 0)
    SnapshotTable(spark, str(tmp_path), ID_SCHEMA).replace(ids(spark, 0), 0)
    new_writer = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    for version in range(6):
        new_writer.replace(ids(spark, version), version)
    assert_rows_equal(new_writer.read(before=5), [(4,)])
    assert {path.name[:2] for path in tmp_path.glob("v*")} == {"v0", "v3", "v4", "v5"}


def test_scratch_data_is_materialized_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch_folder(spark, "test") as scratch_path:
        assert scratch_path.startswith(get_checkpoint_folder(spark))
        assert_rows_equal(
            materialize(ids(spark, 1, 2), "rows", scratch_path), [(1,), (2,)]
        )
        assert Path(scratch_path.removeprefix("file:")).exists()
    assert not Path(scratch_path.removeprefix("file:")).exists()


def test_read_stream_rejects_missing_source_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="misspelt"):
        read_stream(spark, str(tmp_path / "misspelt"), ID_SCHEMA)


def make_fake_cluster_session(conf):
    """Return a stub SparkSession for a YARN cluster with the given configuration."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_synthetic_data_matches_schema_and_generator_parameters(spark):
    locations_df = check_columns(generate_locations(spark, 2), LOCATIONS, "locations")
    assert_rows_equal(locations_df, [(1, "Location-1"), (2, "Location-2")])

    detections_df = generate_detections(
        spark, 3000, locations=7, cameras=5, duplicate_rate=0.2
    )
    row_counts = rows_of(check_columns(detections_df, DETECTIONS, "detections"))
    *valid_rows, orphan_row = sorted(row_counts, key=lambda row: row[2])
    location_ids, camera_ids, detection_ids, item_names, _ = zip(*valid_rows)
    assert detection_ids == tuple(range(1, 3001))
    assert (set(location_ids), set(camera_ids)) == (set(range(1, 8)), set(range(1, 6)))
    assert set(item_names) == set(ITEM_NAMES)
    assert orphan_row[0] > 7
    count_histogram = Counter(row_counts.values())
    assert set(count_histogram) == {1, 2, 3}
    assert (count_histogram[2] + count_histogram[3]) / 3000 == pytest.approx(
        0.2, abs=0.03
    )


def test_synthetic_data_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        rows_of(generate_detections(spark, 50, seed=seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
