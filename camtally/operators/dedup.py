"""Deduplication that keeps one complete row per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtally.arguments import Columns, as_list


def keep_lowest(rows: DataFrame, key: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values. Nulls sort last.

    ``key`` and ``order_by`` accept column names or expressions, and null is a valid key. Ties are
    broken arbitrarily, so order by enough columns to make the result deterministic.

    Each task deduplicates locally before the shuffle, so at most one row per key and task is
    shuffled, regardless of the number of duplicates.
    """
    return _keep_first(
        rows, key, [F.asc_nulls_last(column) for column in as_list(order_by)]
    )


def keep_highest(rows: DataFrame, key: Columns, order_by: Columns) -> DataFrame:
    """Like ``keep_lowest``, but keep the highest ``order_by`` values. Nulls still sort last."""
    return _keep_first(
        rows, key, [F.desc_nulls_last(column) for column in as_list(order_by)]
    )


def _keep_first(rows: DataFrame, key: Columns, sort_order: list[Column]) -> DataFrame:
    if not sort_order:
        raise ValueError("order_by needs at least one column")
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(*sort_order)
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
