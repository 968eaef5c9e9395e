"""Count deltas for streams where a late copy with an earlier timestamp replaces the current one.

Retracting a count requires the previous copy. A built-in aggregation tracks each id's best copy
overall and the best copy from its first batch. The latter is the previous copy unless the id has
already been replaced, so only the few replaced ids need a separate table. No Python runs on the
executors, and the approach does not depend on the cardinality or distribution of ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from camtally.model import (
    ARRIVED_AT,
    DELIVERY,
    DELTA,
    DETECTED_AT,
    DETECTION,
    FEED,
    ITEM,
    LOCATION,
    build_schema,
)
from camtally.operators.joins import lookup_join
from camtally.plans.copies import DELIVERY_ORDER
from camtally.sources.versions import VERSION, KeyedTable

COPY = "copy"
CURRENT_COPY = "standing"
PREVIOUS_COPY = "former"

_COPY_COLUMNS = (*DELIVERY_ORDER, LOCATION, ITEM)
_COPY_TYPE = build_schema(
    {"undated": BooleanType()}, {name: FEED[name].dataType for name in _COPY_COLUMNS}
)
_BLOCK_SECONDS = 10


def to_sortable_copies(feed_df: DataFrame) -> DataFrame:
    """Return each delivery's detection id and a ``copy`` struct that sorts the best copy first."""
    copy_struct = F.struct(F.isnull(DETECTED_AT).alias("undated"), *_COPY_COLUMNS)
    return feed_df.select(DETECTION, copy_struct.alias(COPY))


def find_changed_ids(copies_df: DataFrame) -> DataFrame:
    """Return the ids whose current copy (``standing``) changed in this batch.

    Requires the ``update`` output mode. ``former`` is null for a new id; otherwise it is the best
    copy from the id's first batch.
    """
    state_df = (
        copies_df.withColumn("batch", F.current_timestamp())
        .groupBy(DETECTION)
        .agg(
            F.min(F.struct(COPY, "batch")).alias("best"),
            F.min(F.struct("batch", COPY)).alias("opening"),
            F.max("batch").alias("latest"),
        )
    )
    prev_copy = F.when(
        F.col("opening.batch") != F.col("latest"), F.col("opening")[COPY]
    )
    row = F.struct(
        DETECTION,
        F.col("best")[COPY].alias(CURRENT_COPY),
        prev_copy.alias(PREVIOUS_COPY),
    )
    # Spark 4.1 cannot cache a micro-batch with a known sort order. A generator hides the ordering.
    return state_df.filter("best.batch = latest").select(F.inline(F.array(row)))


class ReplacementStore:
    """Store the current copy of each id that was replaced after its first batch."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            {DETECTION: LongType(), CURRENT_COPY: _COPY_TYPE, VERSION: LongType()}
        )
        self.table = KeyedTable(spark, path, schema)

    def settle(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a ``find_changed_ids`` batch and return it with corrected ``former`` copies."""
        replaced_df = changed_df.filter(F.isnotnull(PREVIOUS_COPY))
        if replaced_df.isEmpty():
            return changed_df
        self.table.add(replaced_df, batch_id)
        prev_df = self.table.rows_of(replaced_df, before=batch_id)
        prev_df = prev_df.select(DETECTION, F.col(CURRENT_COPY).alias("earlier"))
        joined_df = lookup_join(
            changed_df, prev_df, DETECTION, "left", no_larger_than=replaced_df
        )
        return joined_df.select(
            DETECTION,
            CURRENT_COPY,
            F.coalesce("earlier", PREVIOUS_COPY).alias(PREVIOUS_COPY),
        )


def count_changes(changed_df: DataFrame) -> DataFrame:
    """Emit +1 per current copy and -1 per previous copy, tagged with the triggering delivery."""

    def build_delta(delta: int, copy_col: str) -> Column:
        keys = (F.col(copy_col)[name].alias(name) for name in (LOCATION, ITEM))
        return F.when(
            F.isnotnull(copy_col), F.struct(F.lit(delta).alias(DELTA), DETECTION, *keys)
        )

    deltas = F.array_compact(
        F.array(build_delta(1, CURRENT_COPY), build_delta(-1, PREVIOUS_COPY))
    )
    return changed_df.select(
        F.col(CURRENT_COPY)[DELIVERY].alias(DELIVERY), F.inline(deltas)
    )


def expand_replacements(copies_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return every copy in a batch that became current on arrival, with the copy it replaced.

    Each id's copies are split into short arrival-time buckets. Every bucket is scanned
    independently, seeded with the best preceding copy, so a hot key caused by a retry loop is
    spread across tasks.
    """
    arrived_at = F.col(COPY)[ARRIVED_AT]
    bucketed_df = copies_df.withColumn(
        "block", F.floor(F.unix_seconds(arrived_at) / _BLOCK_SECONDS)
    )

    def get_best_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.least(PREVIOUS_COPY, F.min(COPY).over(preceding_window))

    supersedes_previous = F.isnull(PREVIOUS_COPY) | (F.col(COPY) < F.col(PREVIOUS_COPY))
    bucket_seeds_df = (
        bucketed_df.groupBy(DETECTION, "block")
        .agg(F.min(COPY).alias(COPY))
        .join(changed_df.select(DETECTION, PREVIOUS_COPY), DETECTION)
        .withColumn(
            PREVIOUS_COPY,
            get_best_preceding(Window.partitionBy(DETECTION).orderBy("block")),
        )
        .filter(supersedes_previous)
    )
    bucket_window = Window.partitionBy(DETECTION, "block").orderBy(
        arrived_at, F.col(COPY)[DELIVERY]
    )
    return (
        bucketed_df.join(bucket_seeds_df.drop(COPY), [DETECTION, "block"])
        .withColumn(PREVIOUS_COPY, get_best_preceding(bucket_window))
        .filter(supersedes_previous)
        .select(DETECTION, F.col(COPY).alias(CURRENT_COPY), PREVIOUS_COPY)
    )
