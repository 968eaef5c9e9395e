"""Global sorting and row numbering across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.sources.workspace import checkpoint_rows

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def sort_and_number(
    df: DataFrame,
    order_by: Sequence[str],
    row_number_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Sort ascending with nulls last, and prepend a column with the 1-based global row number.

    The output partitions are sorted, consecutive and non-overlapping. Range partitioning uses all
    sort columns, so a skewed value in the first column spans several partitions. Rows are
    numbered within each partition and offset by the sizes of the preceding partitions.
    """
    sort_order = [F.asc_nulls_last(name) for name in order_by]
    if partitions is None:
        partitioned_df = df.repartitionByRange(*sort_order)
    else:
        require_positive("partitions", partitions)
        partitioned_df = df.repartitionByRange(partitions, *sort_order)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_order)
    # Range boundaries are sampled, so checkpoint to keep them and the row numbers stable.
    numbered_df = checkpoint_rows(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )

    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    row_number = F.get(F.lit(offsets), partition_id) + F.col("_id").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return numbered_df.select(row_number.alias(row_number_col), *df.columns)
