"""Streaming deduplication of detections.

Only IDs go through Spark's state store, which identifies the new ones. Full rows bypass it and are
matched to the new IDs within each micro-batch, so names and payloads are never held in state.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.functions.times import MICROS_PER_SECOND
from camtally.model import (
    ARRIVAL_ORDER,
    ARRIVED_AT,
    DELIVERY,
    DETECTION,
    DETECTION_COLUMNS,
    DETECTIONS,
)
from camtally.sources.versions import AppendTable
from camtally.streaming.job import StreamJob

DEFAULT_RETRY_WINDOW = 600

_IS_MARKER = "_is_mark"


def new_ids(stream_df: DataFrame) -> DataFrame:
    """Emit each detection ID in the batch where it first appears. Requires ``update`` output mode.

    Partial aggregation reduces each ID's rows before the shuffle. An ID is new if and only if all
    its rows have the same micro-batch timestamp. State is never evicted.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(DETECTION).agg(is_new).where("_is_new").select(DETECTION)
    )


def deduplicate_ids_in_window(stream_df: DataFrame, window_seconds: int) -> DataFrame:
    """Emit detection IDs not seen within the preceding window. Older IDs are evicted from state.

    Rows behind the watermark (the latest arrival time minus the window) produce no output.
    """

    def pre_deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select([DETECTION, "_window"]).to_pandas().duplicated()
            yield batch.filter(~is_duplicate.to_numpy())

    # Deduplicate map-side first: Spark's operator shuffles every row, so a retry loop causes skew.
    window = F.floor(F.unix_seconds(ARRIVED_AT) / window_seconds).alias("_window")
    arrivals_df = stream_df.select(DETECTION, ARRIVED_AT, window)
    return (
        arrivals_df.mapInArrow(pre_deduplicate, arrivals_df.schema)
        .withWatermark(ARRIVED_AT, f"{window_seconds} seconds")
        .dropDuplicatesWithinWatermark([DETECTION])
        .select(DETECTION, ARRIVED_AT)
    )


def union_with_markers(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Union the data rows with a marker row per ID, as expected by ``get_first_marked_rows``."""
    return df.unionByName(
        ids_df.withColumn(_IS_MARKER, F.lit(True)), allowMissingColumns=True
    )


def get_first_marked_rows(
    batch_df: DataFrame,
    key_cols: Sequence[str] = (DETECTION,),
    or_where: Column | None = None,
) -> DataFrame:
    """Return the first row to arrive for each key with a marker or a row matching ``or_where``."""
    columns = batch_df.drop(_IS_MARKER).columns
    order_cols = [name for name in ARRIVAL_ORDER if name in columns]
    row = F.struct(*order_cols, *(name for name in columns if name not in order_cols))
    keep = F.col(_IS_MARKER) if or_where is None else F.col(_IS_MARKER) | or_where
    aggregated_df = batch_df.groupBy(*key_cols).agg(
        F.min(F.when(F.isnull(_IS_MARKER), row)).alias("_first"),
        F.bool_or(keep).alias("_passes"),
    )
    return aggregated_df.where("_passes").select("_first.*").select(*columns)


class FirstDeliveryJob(StreamJob):
    """Base job that keeps only each detection's first delivery, however late duplicates arrive."""

    output_mode = "update"
    needs_order = True
    # Columns the job needs in addition to the delivery ID and arrival time.
    columns: Sequence[str] = DETECTION_COLUMNS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return union_with_markers(
            stream_df.select(ARRIVED_AT, DELIVERY, *self.columns), new_ids(stream_df)
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return get_first_marked_rows(batch_df)


class RetryFilter(StreamJob):
    """Append the feed's detections to a table, deduplicating retries within a time window.

    State is bounded by the window, so later duplicates pass through. Rows behind the watermark are
    also kept: they cannot be identified as duplicates, and dropping them could lose data.
    """

    needs_order = True

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: int = DEFAULT_RETRY_WINDOW
    ):
        require_positive("window_seconds", window_seconds)
        self._window_seconds = window_seconds
        self._passed = AppendTable(spark, path, DETECTIONS)
        self.tables = [self._passed]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.select(ARRIVED_AT, DELIVERY, *DETECTION_COLUMNS)
        return union_with_markers(
            df, deduplicate_ids_in_window(stream_df, self._window_seconds)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a version labelled with the latest arrival time so far, in epoch microseconds."""
        arrival_micros = F.unix_micros(ARRIVED_AT)
        previous_max = F.lit(self._passed.manifest().label).try_cast("long")
        is_late = (
            arrival_micros <= previous_max - self._window_seconds * MICROS_PER_SECOND
        )
        [(new_max,)] = batch_df.agg(
            F.greatest(F.max(arrival_micros), previous_max)
        ).collect()
        self._passed.append(
            get_first_marked_rows(batch_df, or_where=is_late), batch_id, str(new_max)
        )

    def read(self) -> DataFrame:
        return self._passed.read()
