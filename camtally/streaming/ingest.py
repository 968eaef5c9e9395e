"""Streaming ingestion jobs that route invalid, late and misdated events to side tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from camtally.functions.times import arrival_delay
from camtally.model import (
    CONFIDENCE,
    DETECTIONS,
    FEED,
    LOG_POSITION,
    MESSAGES,
    build_schema,
)
from camtally.plans.quality.messages import REASON, decode_messages
from camtally.sources.versions import AppendTable
from camtally.streaming.job import StreamJob

logger = logging.getLogger(__name__)

DEFAULT_ALLOWED_LATENESS = 600
DELAY = "delay_seconds"

TYPED_MESSAGES = build_schema(LOG_POSITION, DETECTIONS, {CONFIDENCE: DoubleType()})
QUARANTINE = build_schema(MESSAGES, {REASON: StringType()})
SIDE_OUTPUT = build_schema(FEED, {REASON: StringType(), DELAY: LongType()})


class MessageIngestJob(StreamJob):
    """Decode the event log into a typed table and quarantine invalid messages."""

    def __init__(self, spark: SparkSession, typed_path: str, quarantine_path: str):
        self._typed = AppendTable(spark, typed_path, TYPED_MESSAGES)
        self.quarantine = AppendTable(spark, quarantine_path, QUARANTINE)
        self.tables = [self._typed, self.quarantine]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._typed.append(batch_df.filter(F.col(REASON).isNull()), batch_id)
        self.quarantine.append(batch_df.filter(F.col(REASON).isNotNull()), batch_id)

    def read(self) -> DataFrame:
        return self._typed.read()


class LateDataRoutingJob(StreamJob):
    """Split the feed into on-time deliveries and a side output of late, future and undated ones.

    Each delivery is classified by its own arrival delay. With an event-time watermark, a single
    camera whose clock runs ahead would cause all other rows to be treated as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        on_time_path: str,
        side_output_path: str,
        allowed_lateness_seconds: int = DEFAULT_ALLOWED_LATENESS,
    ):
        self._allowance = allowed_lateness_seconds
        self.on_time = AppendTable(spark, on_time_path, FEED)
        self._side = AppendTable(spark, side_output_path, SIDE_OUTPUT)
        self.tables = [self.on_time, self._side]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = F.col(DELAY)
        reason = (
            F.when(delay.isNull(), "undated")
            .when(delay > self._allowance, "late")
            .when(delay < -self._allowance, "future")
        )
        return stream_df.withColumn(DELAY, arrival_delay()).withColumn(REASON, reason)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        side_output_df = batch_df.filter(F.col(REASON).isNotNull())
        self.on_time.append(batch_df.filter(F.col(REASON).isNull()), batch_id)
        self._side.append(side_output_df, batch_id)
        logger.info(
            "Batch %d: %d deliveries set aside", batch_id, side_output_df.count()
        )

    def read(self) -> DataFrame:
        """Return the side output: full delivery rows with ``reason`` and ``delay_seconds``."""
        return self._side.read()
