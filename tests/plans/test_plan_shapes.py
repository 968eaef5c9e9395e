"""Tests for the physical plan properties that let the jobs scale to large, skewed inputs."""

import re

import pytest

from camtally import top_items
from camtally.catalog import discover_queries
from camtally.sources.tables import Tables
from tests.compare import get_physical_plan

QUERIES = discover_queries()


def get_final_plan(df):
    """Execute the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_ranking_reduces_rows_before_all_three_shuffles(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    plan = get_physical_plan(top_items(tables.detections(), tables.locations()))
    shuffle = "Exchange hashpartitioning"
    operators = re.findall(
        rf"{shuffle}|\d+, Partial|partial_count|LeftSemi|Python", plan
    )
    count_operators = ["LeftSemi", "partial_count", shuffle]
    assert operators[::-1] == [
        "1, Partial",
        shuffle,
        *count_operators,
        "10, Partial",
        shuffle,
    ]


@pytest.mark.parametrize(
    "name", ["top_items_report", "top_items_overall", "staff_top_items"]
)
def test_reused_counts_scan_detections_once(spark, odd_folder, name):
    plan = get_final_plan(QUERIES[name].run(spark, odd_folder))
    assert len(re.findall(r"FileScan parquet \[[^\]]*detection_oid", plan)) == 1


def test_period_query_prunes_rollup_partitions(spark, odd_folder):
    plan = get_physical_plan(QUERIES["top_items_in_period"].run(spark, odd_folder))
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2025-03-10[^\]]*<= 2025-03-14", plan
    )


def test_audit_query_prunes_unused_columns(spark, odd_folder):
    plan = get_physical_plan(QUERIES["camera_duplicate_rates"].run(spark, odd_folder))
    assert "ReadSchema: struct<video_camera_oid:bigint,detection_oid:bigint>" in plan
