"""Base class for streaming jobs: startup, checkpoint recovery and micro-batch handling."""

import json
import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from camtally.session import overridden, get_unset_defaults
from camtally.sources.files import Files
from camtally.sources.versions import VersionedTable
from camtally.sources.workspace import cached

logger = logging.getLogger(__name__)

# State grows with the number of detection ids, so keep it on disk in RocksDB and upload only the
# changelog. Values set explicitly on the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Coalesce small batches into fewer tasks to avoid writing a tiny file per partition.
ROWS_PER_TASK = 250_000


class StreamJob(ABC):
    """Base class for jobs that write any stream with the required columns to output tables.

    After a restart, Spark replays the last micro-batch with the same batch id. Table writes are
    idempotent per batch id, so rows are written exactly once.
    """

    output_mode = "append"
    # Whether the result depends on batches being processed in arrival order.
    needs_order = False
    tables: Sequence[VersionedTable] = ()
    stream_id = ""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write for a transformed micro-batch. Must read the batch only once."""
        return batch_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one reduced, non-empty micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, progress_path: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint under ``progress_path``.

        ``trigger`` is passed to Spark, e.g. ``processingTime="2 seconds"`` or
        ``availableNow=True``. By default, each batch starts as soon as the previous one finishes.
        """
        spark = stream_df.sparkSession
        self.stream_id = self._claim(Files(spark, progress_path), progress_path)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{progress_path}/checkpoint")
            .foreachBatch(self.handle)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with overridden(spark, get_unset_defaults(spark, STATE_STORE_DEFAULTS)):
            return writer.start()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a micro-batch and pass it to ``write`` unless it is empty."""
        # Cache so that stateful operators run once, to completion, however the batch is consumed.
        with cached(self.reduce(batch_df)) as reduced_df:
            row_count = reduced_df.count()
            logger.info(
                "%s: batch %d has %d rows", type(self).__name__, batch_id, row_count
            )
            if row_count:
                # Spark disables AQE for stateful streams, but the batch writes can still use it.
                with overridden(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    self.write(
                        reduced_df.coalesce(math.ceil(row_count / ROWS_PER_TASK)),
                        batch_id,
                    )

    def _claim(self, fs: Files, progress_path: str) -> str:
        """Validate that the checkpoint matches this job and its tables; return the stream id."""
        metadata_path = f"{progress_path}/job.json"
        expected = {"job": type(self).__name__}
        if not fs.exists(metadata_path):
            for table in self.tables:
                if table.last_version() >= 0:
                    raise ValueError(
                        f"{table.path} was not filled from {progress_path}"
                    )
            fs.create_text(
                metadata_path, json.dumps({"id": uuid.uuid4().hex[:12], **expected})
            )
        metadata = json.loads(fs.read_text(metadata_path))
        stream_id = metadata.pop("id")
        if metadata != expected:
            raise ValueError(
                f"{progress_path} holds the progress of {metadata}, not of {expected}"
            )
        return stream_id
