"""Input profiling and row accounting for a ranking run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.model import ITEM, ITEM_COUNT, LOCATION, MAX_LENGTHS
from camtally.plans.copies import unique_detections
from camtally.plans.locations.matching import IS_KNOWN, flag_known_locations
from camtally.plans.ranking.core import DEFAULT_TOP_N, count_items, rank_items
from camtally.sources.workspace import materialize


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows, nulls, exact distinct values and strings over the maximum length per column.

    Each column is scanned separately, so each byte of a columnar file is still read only once.
    """
    profiles = (_profile_column(df, name) for name in df.columns)
    return reduce(DataFrame.union, profiles).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def profile_partitions(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, byte count and partition id of each file split in a scan.

    A file with a single large row group appears as one split containing all its rows.
    """
    return (
        df.groupBy(
            F.lit(table_name).alias("table_name"),
            F.spark_partition_id().alias("partition_id"),
            F.input_file_name().alias("file_name"),
            F.input_file_block_start().alias("first_byte"),
            F.input_file_block_length().alias("byte_count"),
        )
    ).agg(F.count("*").alias("row_count"))


def account_for_rows(
    detections: DataFrame, locations: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Break down the input rows of each location id by their outcome in a ranking run."""
    counts = materialize(count_items(unique_detections(detections)), "item-counts")
    item_count = F.col(ITEM_COUNT)
    null_item_count = F.when(F.col(ITEM).isNull(), item_count)
    stage_counts = [
        detections.groupBy(LOCATION).agg(F.count("*").alias("input")),
        counts.select(
            LOCATION, item_count.alias("kept"), null_item_count.alias("nameless")
        ),
        rank_items(counts.dropna(subset=ITEM), n).select(
            LOCATION, item_count.alias("listed")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_counts
    )
    count_cols = ["input", "kept", "nameless", "listed"]
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    totals = combined.groupBy(LOCATION).agg(*sums)

    input_count, unique_count, null_item_count, ranked_count = map(F.col, count_cols)
    is_known = F.col(IS_KNOWN).cast("int")
    return flag_known_locations(totals, locations).select(
        LOCATION,
        input_count.alias("input_rows"),
        (input_count - unique_count).alias("duplicate_rows"),
        ((1 - is_known) * unique_count).alias("unknown_location_rows"),
        (is_known * null_item_count).alias("no_item_rows"),
        (is_known * ranked_count).alias("ranked_rows"),
        (is_known * (unique_count - null_item_count - ranked_count)).alias(
            "below_cut_rows"
        ),
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, row_count = F.col("value"), F.col("count")
    is_too_long = (
        F.length(value) > MAX_LENGTHS[column] if column in MAX_LENGTHS else F.lit(False)
    )
    return (
        df.groupBy(F.col(column).alias("value"))
        .count()
        .agg(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.zeroifnull(F.sum(F.when(is_too_long, row_count))).alias("too_long_count"),
        )
    )
