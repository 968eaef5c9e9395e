"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import Columns, as_list, require_positive

DEFAULT_SALT_BUCKETS = 12


def salt(salt_cols: Columns, n_buckets: int) -> Column:
    """Return a salt from 0 to ``n_buckets - 1``, hash-based so it is stable across task retries."""
    return F.pmod(F.xxhash64(*as_list(salt_cols)), F.lit(n_buckets)).cast("int")


def find_hot_keys(df: DataFrame, key: Columns, min_share: float) -> DataFrame:
    """Return the keys that account for more than ``min_share`` of all rows, with their ``share``.

    There are fewer than ``1 / min_share`` of them, so the result is safe to collect.
    """
    if not 0 < min_share < 1:
        raise ValueError(f"min_share must lie between 0 and 1, not {min_share!r}")
    counts = df.groupBy(*as_list(key)).agg(F.count("*").alias("_rows"))
    share = F.try_divide("_rows", counts.agg(F.sum("_rows")).scalar())
    return (
        counts.withColumn("share", share)
        .filter(F.col("share") > min_share)
        .drop("_rows")
    )


def salted_count(
    df: DataFrame,
    key: Sequence[str],
    is_hot: Column,
    salt_cols: Columns,
    splits: int = DEFAULT_SALT_BUCKETS,
    count_col: str = "count",
) -> DataFrame:
    """Count rows per key in two stages, salting the ``is_hot`` rows into ``splits`` buckets.

    The counts do not depend on which rows are marked hot or on the number of buckets.
    """
    require_positive("splits", splits)
    salt_bucket = F.when(is_hot, salt(salt_cols, splits)).otherwise(0).alias("_part")
    partial_counts = df.groupBy(*key, salt_bucket).agg(F.count("*").alias(count_col))
    return partial_counts.groupBy(*key).agg(F.sum(count_col).alias(count_col))
