"""Skew-resistant window operations over integer positions, such as timestamps or offsets.

A plain window would sort all rows of a key in one task. These operators split the positions into
blocks, so the size of each sorted group is bounded regardless of key skew.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, as_column, require_positive
from camtally.operators.joins import broadcast_if_small, lookup_join
from camtally.sources.workspace import materialize

_BLOCK_BITS = 14
_WORD_BITS = 6
# Gap detection uses three nested block sizes, so no block sorts more than 2**21 spans.
_GAP_LEVEL_BITS = (22, 43, None)


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    position: str,
    reach: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lagged ``value_col`` per key, or null if no row is within ``reach`` positions back.

    ``df`` must have one row per key and position, and no null positions. Rows near the end of a
    block are replicated into the next block so the lag works across block boundaries.
    """
    require_positive("reach", reach)
    block_bits = max(_BLOCK_BITS, reach.bit_length() + 3)
    block_id = F.shiftright(position, block_bits)
    near_end = (
        F.col(position).bitwiseAND((1 << block_bits) - 1) >= (1 << block_bits) - reach
    )
    block_ids = F.when(near_end, F.array(block_id, block_id + 1)).otherwise(
        F.array(block_id)
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(position)
    within_lookback = F.col(position) - F.lag(position).over(block_window) <= reach
    return (
        df.withColumn("_block", F.explode(block_ids))
        .withColumn(
            output_col, F.when(within_lookback, F.lag(value_col).over(block_window))
        )
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )


def running_sums(
    df: DataFrame, key: Sequence[str], position: str, sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, under each name in ``sums``.

    ``df`` must have one row per key and position, and no nulls. Each block is summed independently
    and then offset by the total of the preceding blocks.
    """
    values_df = df.withColumns({name: as_column(value) for name, value in sums.items()})
    return _accumulate(
        values_df,
        key,
        position,
        list(sums),
        F.sum,
        lambda block_sum, offset: block_sum + F.zeroifnull(offset),
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], position: str, value_col: str
) -> DataFrame:
    """Add the key's latest ``value_col`` from ``history`` at or before each row's position.

    Ties at one position resolve to the highest value, and null values are ignored. Rows with a
    null key or position, or with no prior value, get null.
    """
    join_keys = [*key, position]
    history_points = history.select(*join_keys, value_col, F.lit(False).alias("_asked"))
    query_points = df.select(*join_keys, F.lit(True).alias("_asked"))
    points = (
        history_points.unionByName(query_points, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
    )
    last_non_null = partial(F.last, ignorenulls=True)
    filled_df = _accumulate(
        points, key, position, [value_col], last_non_null, F.coalesce, F.col("_asked")
    )
    return lookup_join(
        df,
        materialize(filled_df.select(*join_keys, value_col), "as-of-values"),
        join_keys,
        "left",
    )


def find_missing_ranges(df: DataFrame, key: Sequence[str], position: str) -> DataFrame:
    """Find the ranges of missing integers between each key's minimum and maximum position.

    Returns the key with ``first_missing`` and ``last_missing``, both inclusive. Each task packs
    its positions into 64-bit bitmaps before the shuffle.
    """
    long_position = F.col(position).cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), long_position.bitwiseAND(63).cast("int")
    )
    bitmaps = (
        df.filter(long_position.isNotNull())
        .groupBy(
            *key,
            F.shiftleft(F.shiftright(long_position, _WORD_BITS), _WORD_BITS).alias(
                "_base"
            )
        )
        .agg(F.bit_or(bit).alias("_bits"))
    )
    bits = F.col("_bits")
    run_starts = _set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    )
    run_ends = _set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    )
    full_span = F.struct(
        F.col("_base").alias("_first"), (F.col("_base") + 63).alias("_last")
    )
    runs = F.arrays_zip(run_starts.alias("_first"), run_ends.alias("_last"))
    spans = bitmaps.select(
        *key, F.inline(F.when(bits == -1, F.array(full_span)).otherwise(runs))
    )

    gap_candidates = []
    for level_bits in _GAP_LEVEL_BITS:
        block = [] if level_bits is None else [F.shiftright("_first", level_bits)]
        previous_end = F.lag("_last").over(
            Window.partitionBy(*key, *block).orderBy("_first")
        )
        gap_candidates.append(
            spans.select(*key, previous_end.alias("_before"), "_first")
        )
        spans = spans.groupBy(*key, *block).agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last")
        )
    first_missing = F.col("_before") + 1
    gaps = reduce(DataFrame.unionByName, gap_candidates).filter(
        first_missing < F.col("_first")
    )
    return gaps.select(
        *key,
        first_missing.alias("first_missing"),
        (F.col("_first") - 1).alias("last_missing")
    )


def _accumulate(
    df: DataFrame,
    key: Sequence[str],
    position: str,
    value_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    output_filter: Column | None = None,
) -> DataFrame:
    """Replace each of ``value_cols`` with its running aggregate per key, including the current row.

    ``combine`` merges the aggregate within the row's block with that of all preceding blocks.
    All rows are aggregated, but only those matching ``output_filter`` are returned.
    """
    output_filter = F.lit(True) if output_filter is None else output_filter
    block_window = Window.partitionBy(*key, "_block").orderBy(position)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocks = df.withColumn("_block", F.shiftright(position, _BLOCK_BITS)).withColumns(
        {
            **{name: aggregate(name).over(running_window) for name in value_cols},
            "_closes": F.lead(position).over(block_window).isNull(),
            "_has_kept": F.bool_or(output_filter).over(running_window),
        }
    )
    blocks = materialize(blocks.filter(output_filter | F.col("_closes")), "blocks")

    prefix_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = F.struct(
        *(aggregate(name).over(prefix_window).alias(name) for name in value_cols)
    )
    prefix_df = (
        blocks.filter("_closes").withColumn("_before", prefix_aggs).filter("_has_kept")
    )
    prefix_df = materialize(prefix_df.select(*key, "_block", "_before"), "carried")
    joined_df = blocks.filter(output_filter).join(
        broadcast_if_small(prefix_df), [*key, "_block"]
    )
    totals = {name: combine(F.col(name), F.col("_before")[name]) for name in value_cols}
    return joined_df.withColumns(totals).select(*df.columns)


def _set_bit_positions(bits: Column) -> Column:
    """Return the indexes of the set bits, offset by ``_base``, in ascending order."""
    indexes = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda index: F.getbit(bits, index) == 1
    )
    return F.transform(indexes, lambda index: F.col("_base") + index)
