import random

import pytest
from pyspark.sql import functions as F

from camtally.operators.ordering import sort_and_number
from camtally.sources.sinks import replace_table
from tests.build import LARGEST, SMALLEST, table
from tests.compare import assert_rows_equal

SCHEMA = "key long, id long"


def generate_skewed_rows():
    rng = random.Random(2)
    return [(rng.choice([7, 7, 7, 7, SMALLEST, LARGEST, None]), n) for n in range(900)]


@pytest.mark.parametrize("partitions", [None, 1, 9])
def test_rows_are_numbered_in_order_with_nulls_last(spark, partitions):
    rows = generate_skewed_rows()
    numbered = sort_and_number(
        table(spark, SCHEMA, rows), ["key", "id"], "place", partitions
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert_rows_equal(
        numbered, [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_output_files_are_globally_sorted_and_balanced(spark, tmp_path):
    numbered = sort_and_number(
        table(spark, SCHEMA, generate_skewed_rows()), ["key", "id"], "place", 6
    )
    output_df = replace_table(numbered, str(tmp_path / "sorted"))
    row_numbers = output_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).select("place")
    assert [row_number for (row_number,) in row_numbers.collect()] == list(
        range(1, 901)
    )
    rows_per_file = [
        count for _, count in output_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert len(rows_per_file) == 6
    assert max(rows_per_file) < 300


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(sort_and_number(table(spark, SCHEMA, []), ["key"], "place"), [])
