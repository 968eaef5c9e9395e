import pytest
from pyspark.sql import functions as F

from camtally.operators.dedup import keep_highest, keep_lowest
from tests.build import table
from tests.compare import assert_rows_equal, assert_same_rows

SCHEMA = "key string, time long, note string"


def test_keeps_entire_lowest_row_per_key(spark):
    rows = [
        ("a", 5, "first"),
        ("a", 2, "second"),
        ("a", 9, "a third"),
        ("b", 1, "only"),
    ]
    deduplicated = keep_lowest(table(spark, SCHEMA, rows), "key", "time")
    assert_rows_equal(deduplicated, [("a", 2, "second"), ("b", 1, "only")])


def test_secondary_order_columns_break_ties(spark):
    df = table(
        spark, SCHEMA, [("a", 1, "z"), ("a", 1, "m"), ("a", 1, "m"), ("a", 2, "a")]
    )
    assert_rows_equal(keep_lowest(df, "key", ["time", "note"]), [("a", 1, "m")])


@pytest.mark.parametrize("keep", [keep_lowest, keep_highest])
def test_groups_null_keys_and_orders_nulls_last(spark, keep):
    rows = [(None, None, "x"), (None, 3, "y"), ("b", None, "z")]
    assert_rows_equal(keep(table(spark, SCHEMA, rows), "key", "time"), rows[1:])


def test_key_and_order_can_be_expressions(spark):
    df = table(spark, SCHEMA, [("A", -9, "x"), ("a", 2, "x"), ("a", 3, "y")])
    deduplicated = keep_lowest(df, [F.lower("key"), "note"], F.abs("time"))
    assert_rows_equal(deduplicated, [("a", 2, "x"), ("a", 3, "y")])


def test_deduplication_is_idempotent(spark):
    df = table(spark, SCHEMA, [(str(n % 7), n * 5 % 11, str(n)) for n in range(60)])
    deduplicated = keep_lowest(df.repartition(5), "key", ["time", "note"])
    assert deduplicated.count() == 7
    assert_same_rows(keep_lowest(deduplicated, "key", ["time", "note"]), deduplicated)


def test_empty_input_returns_no_rows(spark):
    deduplicated = keep_lowest(table(spark, SCHEMA, []), "key", "time")
    assert deduplicated.columns == ["key", "time", "note"]
    assert_rows_equal(deduplicated, [])


def test_rejects_empty_order_by(spark):
    with pytest.raises(ValueError, match="order_by"):
        keep_lowest(table(spark, SCHEMA, []), "key", [])
