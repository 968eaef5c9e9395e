"""Test incremental batch loads into the detection, ranking and location stores."""

import pytest

from camtally.model import LOCATION_UPDATES
from camtally.plans.locations.directory import LocationStore
from camtally.plans.ranking.incremental import DetectionStore, IncrementalRanking
from camtally.plans.ranking.stored_counts import StoredCounts
from camtally.sources.versions import SnapshotTable, read_current
from tests.build import at, detections, list_parquet_files, locations, table
from tests.compare import assert_rows_equal

FIRST_BATCH = [
    (1, 7, 1, "van", 50),
    (1, 7, 2, "van", 50),
    (1, 7, 3, "fox", 50),
    (2, 7, 4, "owl", None),
]
SECOND_BATCH = [
    (1, 7, 1, "fox", 40),
    (2, 7, 2, "owl", 60),
    (1, 7, 3, "fox", 50),
    (1, 7, 5, "fox", 70),
]
THIRD_BATCH = [(2, 7, 1, "elk", 30), (2, 7, 4, "elk", 99)]
EXPECTED_AFTER_SECOND_BATCH = [
    (1, 1, "fox", 3, 2),
    (1, 2, "van", 1, 1),
    (2, 1, "owl", 1, 1),
]


def test_merge_keeps_earliest_record_without_rewriting_existing_files(spark, tmp_path):
    store = DetectionStore(spark, str(tmp_path))
    store.merge(detections(spark, FIRST_BATCH), "first")
    initial_files = list_parquet_files(tmp_path)
    store.merge(detections(spark, SECOND_BATCH), "second")
    unchanged_rows = [(*row, "kept") for row in FIRST_BATCH[1:]]
    assert_rows_equal(
        store.read(),
        [
            (*SECOND_BATCH[0], "replaced"),
            (*SECOND_BATCH[3], "inserted"),
            *unchanged_rows,
        ],
    )

    store.merge(detections(spark, THIRD_BATCH), "third")
    store.merge(
        detections(spark, FIRST_BATCH + SECOND_BATCH + THIRD_BATCH), "all again"
    )
    earliest_rows = [*THIRD_BATCH, FIRST_BATCH[1], FIRST_BATCH[2], SECOND_BATCH[3]]
    assert_rows_equal(store.read(), [(*row, "kept") for row in earliest_rows])
    assert initial_files < list_parquet_files(tmp_path)


def test_compacts_old_batches_and_skips_them_on_replay(spark, tmp_path):
    store = DetectionStore(spark, str(tmp_path))
    for batch_id in range(5):
        rows = [(1, 7, 0, "van", -batch_id), (1, 7, batch_id + 1, "fox", 0)]
        store.merge(detections(spark, rows), str(batch_id))
    store.merge(detections(spark, [(1, 7, 0, "ignored", -99)]), "1")
    fox_rows = [
        (1, 7, n, "fox", 0, "inserted" if n == 5 else "kept") for n in range(1, 6)
    ]
    assert_rows_equal(store.read(), [(1, 7, 0, "van", -4, "replaced"), *fox_rows])
    snapshot = read_current(spark, str(tmp_path))
    assert snapshot.count() == 6
    assert len({path.split("/")[-2] for path in snapshot.inputFiles()}) == 2


def apply(spark, path, rows, batch_id, listed=(1, 2)):
    ranking = IncrementalRanking(spark, str(path))
    ranking.apply(detections(spark, rows), locations(spark, listed), batch_id)
    return ranking.read()


def test_replaced_record_updates_counts_and_batch_replay_is_idempotent(spark, tmp_path):
    apply(spark, tmp_path, FIRST_BATCH, "first")
    assert_rows_equal(
        apply(spark, tmp_path, SECOND_BATCH, "second"), EXPECTED_AFTER_SECOND_BATCH
    )
    assert_rows_equal(
        apply(spark, tmp_path, SECOND_BATCH, "second"), EXPECTED_AFTER_SECOND_BATCH
    )


@pytest.mark.parametrize("step", [(StoredCounts, "add"), (StoredCounts, "ranking")])
def test_interrupted_batch_resumes_on_retry(spark, tmp_path, monkeypatch, step):
    initial_ranking = [
        tuple(row) for row in apply(spark, tmp_path, FIRST_BATCH, "first").collect()
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, stop)
        apply(spark, tmp_path, SECOND_BATCH, "second")
    assert_rows_equal(IncrementalRanking(spark, str(tmp_path)).read(), initial_ranking)
    assert_rows_equal(
        apply(spark, tmp_path, SECOND_BATCH, "second"), EXPECTED_AFTER_SECOND_BATCH
    )


def stop(*_arguments):
    raise InterruptedError


def test_late_arriving_location_is_ranked_with_historical_detections(spark, tmp_path):
    apply(spark, tmp_path, FIRST_BATCH, "first", listed=[1])
    assert_rows_equal(
        apply(spark, tmp_path, [], "nothing new", listed=[2]), [(2, 1, "owl", 1, None)]
    )


def test_location_merge_handles_out_of_order_updates_and_interruption(
    spark, tmp_path, monkeypatch
):
    newer_updates = [
        (5, 1, None, True, at(20)),
        (6, 2, None, False, at(20)),
        (7, 9, "x", True, at(20)),
    ]
    older_updates = [(8, 1, "too late", False, at(10)), (9, 4, "new", False, at(10))]
    store = LocationStore(spark, str(tmp_path))
    store.start_from(locations(spark, [1, 2, 3, None]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "replace", stop)
        store.merge(table(spark, LOCATION_UPDATES, newer_updates))
    assert store.read().count() == 3

    for updates in (newer_updates, older_updates, newer_updates + older_updates):
        store.start_from(locations(spark, [77]))
        store.merge(table(spark, LOCATION_UPDATES, updates))
    assert_rows_equal(store.read(), [(2, None, 6), (3, "place 3", None), (4, "new", 9)])
