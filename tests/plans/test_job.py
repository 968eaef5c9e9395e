"""End-to-end tests for the main job, from Parquet input to Parquet output."""

import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from camtally import run_job
from camtally.functions.values import required
from camtally.model import DETECTIONS, LOCATIONS
from camtally.plans.ranking.job import preview
from camtally.sources.tables import SchemaError
from tests.build import places, save, table
from tests.compare import assert_rows_equal
from tests.plans.test_top_items import EXPECTED_RANKING, SIGHTINGS

EXPECTED_COLUMNS = [
    ("geographical_location_oid", "bigint"),
    ("item_rank", "int"),
    ("item_name", "string"),
]


@pytest.fixture
def inputs(tmp_path):
    detections_path = save(tmp_path / "in" / "detections", DETECTIONS, SIGHTINGS)
    return detections_path, save(
        tmp_path / "in" / "locations", LOCATIONS, places([1, 2])
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "ranking")


def test_writes_ranking_and_overwrites_previous_output(spark, inputs, output):
    assert_rows_equal(run_job(spark, *inputs, output, 3), EXPECTED_RANKING)
    run_job(spark, *inputs, output, 1)
    output_df = spark.read.parquet(output)
    assert output_df.dtypes == EXPECTED_COLUMNS
    assert_rows_equal(output_df, [(1, 1, "tram"), (2, 1, "van")])


def test_output_path_is_not_treated_as_glob(spark, inputs, tmp_path):
    assert_rows_equal(
        run_job(spark, *inputs, str(tmp_path / "top [3] {new}"), 3), EXPECTED_RANKING
    )


def test_empty_input_writes_empty_table_with_expected_schema(
    spark, inputs, output, tmp_path
):
    run_job(spark, save(tmp_path / "none", DETECTIONS, []), inputs[1], output, 3)
    output_df = spark.read.parquet(output)
    assert (output_df.dtypes, output_df.count()) == (EXPECTED_COLUMNS, 0)


def test_logs_partition_counts_and_write_completion(spark, inputs, output, caplog):
    with caplog.at_level(logging.INFO, "camtally"):
        run_job(spark, *inputs, output, 3)
    assert all(f"{path} in 1 partitions" in caplog.text for path in inputs)
    assert f"Finished writing up to 3 items per location to {output}" in caplog.text


def test_rejects_n_below_one_before_reading_input(spark, output):
    with pytest.raises(ValueError, match="at least 1"):
        run_job(spark, "absent", "absent too", output, 0)


@pytest.mark.parametrize(
    "spelling",
    [
        "{}/detections",
        "file:{}/locations/",
        "{}/x/../detections",
        "{}",
        "{}/locations/a",
    ],
)
def test_rejects_output_path_overlapping_input(spark, inputs, tmp_path, spelling):
    with pytest.raises(ValueError, match="overlaps"):
        run_job(spark, *inputs, spelling.format(tmp_path / "in"), 3)
    assert spark.read.parquet(inputs[0]).count() == len(SIGHTINGS)


def test_detects_path_overlap_through_symlink_or_glob(spark, inputs, tmp_path):
    (tmp_path / "link").symlink_to(inputs[0])
    with pytest.raises(ValueError, match="overlaps"):
        run_job(spark, *inputs, str(tmp_path / "link"), 3)
    with pytest.raises(ValueError, match="overlaps"):
        run_job(spark, f"{tmp_path}/in/det*", inputs[1], inputs[0], 3)


def test_schema_error_lists_all_invalid_columns_and_preserves_output(
    spark, inputs, output, tmp_path
):
    run_job(spark, *inputs, output, 3)
    invalid_path = save(
        tmp_path / "faulty", StructType.fromDDL("geographical_location_oid string"), []
    )
    error_pattern = r"is string, not bigint; column geo\w+ \(string\) is miss"
    with pytest.raises(SchemaError, match=error_pattern):
        run_job(spark, inputs[0], invalid_path, output, 3)
    assert_rows_equal(spark.read.parquet(output), EXPECTED_RANKING)


def test_null_in_required_column_raises(spark):
    with pytest.raises(PySparkException, match="column name must not hold null"):
        table(spark, "name string", [("van",), (None,)]).select(
            required("name")
        ).collect()


def test_preview_is_sorted(spark, inputs, output):
    preview_df = preview(run_job(spark, *inputs, output, 3).repartition(3), 4)
    assert [tuple(row) for row in preview_df.collect()] == EXPECTED_RANKING[:4]
