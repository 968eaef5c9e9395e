"""Replay events to a streaming job in arrival order, regardless of backlog size.

Source files have no ordering guarantee, so batching by file would make results depend on backlog
size. Instead, an intake stream reads the whole backlog and range-partitions it into periods of
about equal row count. Each period is then released to the job as one micro-batch by renaming its
directory, which requires a file system with atomic renames.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from camtally.arguments import require_positive
from camtally.model import ARRIVAL_ORDER
from camtally.session import overridden, get_shuffle_partitions
from camtally.sources.files import Files, escape_glob
from camtally.sources.workspace import scratch_folder
from camtally.streaming.job import StreamJob

REPLAY_PERIODS = 3
BATCH_ROWS_PER_CORE = 2_000_000

_MIN_FILE_ROWS = 10_000
_NO_SNAPSHOTS = {"spark.sql.streaming.stateStore.minDeltasForSnapshot": str(10**8)}


def run_available_now(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    """Run a job over all available data, in any order, and return its output table."""
    with _temporary_checkpoint(stream_df.sparkSession) as checkpoint_dir:
        job.start(stream_df, checkpoint_dir, availableNow=True).awaitTermination()
    return job.read()


def replay(
    job: StreamJob,
    stream_df: DataFrame,
    periods: int = REPLAY_PERIODS,
    on_release: Callable[[DataFrame], DataFrame] | None = None,
    progress_path: str | None = None,
) -> DataFrame:
    """Run a job over all available data in arrival order and return its output table."""
    spark = stream_df.sparkSession
    # Every partition commits state on every batch, even when idle, so cap the partition count.
    num_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    with (
        nullcontext(progress_path) if progress_path else _temporary_checkpoint(spark)
    ) as checkpoint_dir:
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            run_in_arrival_order(
                job,
                stream_df,
                checkpoint_dir,
                None,
                periods,
                on_release,
                availableNow=True,
            )
    return job.read()


def run_in_arrival_order(
    job: StreamJob,
    stream_df: DataFrame,
    progress_path: str,
    batch_rows: int | None = None,
    min_periods: int = 1,
    on_release: Callable[[DataFrame], DataFrame] | None = None,
    **trigger: str | bool,
) -> None:
    """Run a job until the ``trigger`` ends, resuming from any checkpoint in ``progress_path``.

    Each backlog is split into at least ``min_periods`` micro-batches of up to about ``batch_rows``
    rows. ``on_release`` can add columns to the released rows and may use ``released_at`` to do so.
    """
    spark = stream_df.sparkSession
    batch_rows = (
        batch_rows or BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    require_positive("batch_rows", batch_rows)
    require_positive("min_periods", min_periods)
    fs = Files(spark, progress_path)
    fs.make_folder(f"{progress_path}/inbox")
    reader = spark.readStream.schema(stream_df.schema)
    released_df = reader.parquet(f"{escape_glob(progress_path)}/inbox/*")
    queries = [
        job.start(on_release(released_df) if on_release else released_df, progress_path)
    ]
    try:
        stager = _BacklogStager(fs, progress_path, queries[0], batch_rows, min_periods)
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{progress_path}/intake"
        )
        queries.append(writer.foreachBatch(stager.take).trigger(**trigger).start())
        queries[-1].awaitTermination()
    finally:
        for query in reversed(queries):
            query.stop()


def released_at() -> Column:
    """Return the time a row's period was released to the job, in epoch microseconds."""
    dir_name = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    return dir_name.cast("long")


@contextmanager
def _temporary_checkpoint(spark: SparkSession) -> Iterator[str]:
    """Yield a checkpoint directory for a single run, with state snapshots disabled.

    Spark uploads snapshots in the background, even after a query has stopped, which could recreate
    the directory after cleanup. A lost executor's state is rebuilt from the changelog instead.
    """
    with scratch_folder(spark, "progress") as checkpoint_dir, overridden(
        spark, _NO_SNAPSHOTS
    ):
        yield checkpoint_dir


class _BacklogStager:
    """Stage each backlog once as ordered periods. After a restart, release the remaining ones."""

    def __init__(
        self,
        files: Files,
        path: str,
        job: StreamingQuery,
        batch_rows: int,
        min_periods: int,
    ):
        self._files = files
        self._path = path
        self._job = job
        self._batch_rows = batch_rows
        self._min_periods = min_periods
        self._own_backlog = None

    def take(self, backlog_df: DataFrame, batch_id: int) -> None:
        staging_path = f"{self._path}/backlog/{batch_id}"
        if not self._files.exists(staging_path):
            temp_path = f"{staging_path}-{uuid.uuid4().hex}"
            self._in_periods(backlog_df).write.partitionBy("period").parquet(temp_path)
            self._files.rename(temp_path, staging_path)
            # The previous backlog's empty directory was kept until now to mark it as staged.
            if self._own_backlog:
                self._files.remove_own(self._own_backlog)
            self._own_backlog = staging_path

        if staging_path != self._own_backlog:
            self._await_job()
        period_dirs = self._files.below(staging_path, "period=*")
        for period_dir in sorted(
            period_dirs, key=lambda name: int(name.removeprefix("period="))
        ):
            inbox_path = f"{self._path}/inbox/{time.time_ns() // 1000}"
            self._files.rename(f"{staging_path}/{period_dir}", inbox_path)
            self._await_job()
            if staging_path == self._own_backlog:
                self._files.remove_own(inbox_path)

    def _await_job(self) -> None:
        self._job.processAllAvailable()
        if not self._job.isActive:
            raise InterruptedError(
                "the job was stopped before it had taken all released periods"
            )

    def _in_periods(self, backlog_df: DataFrame) -> DataFrame:
        """Range-partition by arrival order into periods, avoiding skew from outliers or ties."""
        row_count = backlog_df.count()
        num_periods = max(self._min_periods, math.ceil(row_count / self._batch_rows))
        if num_periods == 1:
            return backlog_df.withColumn("period", F.lit(0))
        num_cores = backlog_df.sparkSession.sparkContext.defaultParallelism
        files_per_period = max(
            1, min(num_cores, row_count // (num_periods * _MIN_FILE_ROWS))
        )
        sort_columns = [name for name in ARRIVAL_ORDER if name in backlog_df.columns]
        ranged_df = backlog_df.repartitionByRange(
            num_periods * files_per_period, *sort_columns
        )
        return ranged_df.withColumn(
            "period", F.floor(F.spark_partition_id() / files_per_period)
        )
