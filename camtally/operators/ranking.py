"""Top-N ranking per key, ordered by score descending and then member ascending."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, Columns, as_list, require_positive
from camtally.operators.joins import lookup_join
from camtally.session import overridden, get_shuffle_partitions
from camtally.sources.workspace import materialize

_LARGEST_RANK = 2**31 - 1
# For n up to this threshold, Spark limits each task to n rows per key before the shuffle.
_CUT_UP_TO = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    rows: DataFrame,
    key: Columns,
    member: ColumnOrName,
    score: ColumnOrName,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 without gaps or ties.

    Rows are not deduplicated: each occurrence of a member gets its own rank. Null scores and
    members sort last. An empty ``key`` ranks the whole table. No task ever holds all rows of a key.
    If ``n`` exceeds Spark's threshold of 1000, a partial top-N is eagerly materialized.
    """
    require_positive("n", n)
    n = min(n, _LARGEST_RANK)
    key = as_list(key)
    sort_order = [F.desc_nulls_last(score), F.asc_nulls_last(member)]
    if not key:
        rows = rows.orderBy(*sort_order).limit(n)
    elif n > int(rows.sparkSession.conf.get(_CUT_UP_TO)):
        rows = _top_n_per_split(rows, key, sort_order, n)
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def top_n_lists(
    rows: DataFrame,
    key: str | Sequence[str],
    member: str,
    score: str,
    n: int,
    list_col: str = "ranked",
) -> DataFrame:
    """Return one row per key with its top ``n`` (member, score) pairs as an ordered array."""
    top_df = top_n(rows, key, member, score, n, "_rank")
    entry = F.struct("_rank", F.struct(member, score).alias("pair"))
    sorted_pairs = F.sort_array(F.collect_list(entry)).getField("pair")
    return top_df.groupBy(*as_list(key)).agg(sorted_pairs.alias(list_col))


def flatten_lists(
    df: DataFrame,
    key: str | Sequence[str],
    list_col: str,
    member: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Explode arrays of structs into rows of key, 1-based position and the ``member`` field.

    Array order is preserved. Empty and null arrays produce no rows.
    """
    key = as_list(key)
    entries = df.select(*key, F.posexplode(list_col).alias("_index", "_entry"))
    rank = (F.col("_index") + 1).alias(rank_col)
    return entries.select(*key, rank, F.col("_entry").getField(member).alias(member))


def compute_member_ranks(
    targets: DataFrame,
    scores: DataFrame,
    key: Sequence[str],
    member: str,
    score: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Compute exact ranks for a few target members per key, with no rank cutoff.

    Both inputs must have one row per key and member and no nulls, and are read more than once.
    Members without a score are omitted. A rank is the count of rows ordered at or before the
    member, which avoids sorting. The cost grows with the number of ``targets`` per key; use
    ``top_n`` to rank many.
    """
    targets = targets.select(*key, member)
    scores = scores.select(*key, member, score)
    target_scores = lookup_join(
        scores, targets, [*key, member], "left_semi"
    ).withColumnsRenamed({member: "_member", score: "_score"})
    ranks_at_or_above = (F.col(score) > F.col("_score")) | (
        (F.col(score) == F.col("_score")) & (F.col(member) <= F.col("_member"))
    )
    return (
        lookup_join(
            scores,
            target_scores,
            key,
            no_larger_than=targets.withColumn(score, F.lit(0)),
        )
        .filter(ranks_at_or_above)
        .groupBy(*key, F.col("_member").alias(member))
        .agg(F.count("*").cast("int").alias(rank_col))
    )


def _top_n_per_split(
    rows: DataFrame, key: list[ColumnOrName], sort_order: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key and split, a superset of each key's overall top ``n``.

    Each task applies the limit locally first. The number of splits is about sqrt(partitions), so
    each split and the final merge receive about ``n * sqrt(partitions)`` rows per key.
    """
    n_splits = math.isqrt(get_shuffle_partitions(rows.sparkSession)) + 1
    row_number = F.row_number().over(
        Window.partitionBy(*key, "_split").orderBy(*sort_order)
    )
    ranked_df = rows.withColumn("_split", F.spark_partition_id() % n_splits).withColumn(
        "_place", row_number
    )
    with overridden(rows.sparkSession, {_CUT_UP_TO: str(n)}):
        return materialize(
            ranked_df.filter(F.col("_place") <= n).drop("_split", "_place"), "best"
        )
