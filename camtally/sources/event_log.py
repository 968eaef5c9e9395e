"""Kafka source for the raw event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtally.model import ARRIVED_AT, OFFSET, PAYLOAD, SHARD

BATCH_MESSAGES_PER_CORE = 500_000


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic from its earliest offset. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``startingTimestamp`` to replay from a given time.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return as_messages(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map batch or streaming Kafka records to the event log schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias(SHARD),
        F.col("offset").alias(OFFSET),
        F.col("timestamp").alias(ARRIVED_AT),
        F.make_valid_utf8(F.col("value").cast("string")).alias(PAYLOAD),
    )
