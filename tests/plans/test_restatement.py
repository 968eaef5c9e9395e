import pytest

from camtally import read_current
from camtally.model import LOCATIONS
from camtally.plans.locations.restatement import (
    EnrichedDetectionStore,
    compare_location_names,
)
from camtally.session import overridden
from camtally.sources.files import Files
from tests.build import detections, locations, table
from tests.compare import assert_rows_equal, rows_of

# Detection 5 has a duplicate at newly added location 4, but its earliest record has unknown location 9.
ROWS = [
    *((n, 7, n, "car", 0) for n in (1, 2, 3, 4)),
    (4, 7, 5, "car", 1),
    (9, 7, 5, "car", 0),
]
UPDATED_LOCATIONS = [(1, "place 1"), (2, None), (4, "new")]


def stop(*_arguments):
    raise InterruptedError


def test_restating_existing_table_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    detections_df = detections(spark, ROWS)
    updated_locations_df = table(spark, LOCATIONS, UPDATED_LOCATIONS)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        EnrichedDetectionStore(spark, path).start_from(
            detections_df, locations(spark, [1, 2, 3])
        )
    store = EnrichedDetectionStore(spark, path)
    before_df = store.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "replace_text", stop)
        store.restate(detections_df, updated_locations_df)
    assert rows_of(read_current(spark, path)) == rows_of(before_df)

    store.restate(detections_df, updated_locations_df)
    after_df = read_current(spark, path)
    assert_rows_equal(
        compare_location_names(before_df, after_df),
        [
            (*ROWS[0], "place 1", "place 1", "unchanged"),
            (*ROWS[1], "place 2", None, "renamed"),
            (*ROWS[2], "place 3", None, "withdrawn"),
            (*ROWS[3], None, "new", "admitted"),
        ],
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    store.restate(detections_df, updated_locations_df)
    assert sorted(store.read().inputFiles()) == sorted(after_df.inputFiles())
