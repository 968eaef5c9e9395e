"""Durable storage for intermediate results, so they survive executor loss.

All directories are created under the shared directory set by ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from camtally.session import get_shuffle_partitions
from camtally.sources.files import Files, escape_glob

# Thread-local, because several streaming queries can run micro-batches in the same session.
_INTERMEDIATE_FOLDER: ContextVar[str | None] = ContextVar("intermediates", default=None)
_NARROW_PARTITIONS_PER_FILE = 16


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="camtally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str, inside: str | None = None) -> str:
    """Return a unique directory path."""
    parent_dir = inside or f"{get_checkpoint_folder(spark)}/camtally"
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory for a ``with`` block and delete it on exit."""
    scratch_dir = new_folder(spark, purpose)
    fs = Files(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    try:
        yield scratch_dir
    finally:
        fs.remove_own(scratch_dir)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results materialized within a ``with`` block on exit."""
    with scratch_folder(spark, "intermediates") as scratch_dir:
        token = _INTERMEDIATE_FOLDER.set(scratch_dir)
        try:
            yield
        finally:
            _INTERMEDIATE_FOLDER.reset(token)


def materialize(rows: DataFrame, purpose: str, inside: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to avoid recomputation and truncate lineage.

    The data is written to a new directory, optionally under the scratch directory ``inside``.
    """
    return _write_and_read_back(
        rows, _intermediate_path(rows.sparkSession, purpose, inside)
    )


def reduce_output_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a DataFrame that is much narrower than its input before writing it.

    Shuffle partitions are sized for the input, so one file per partition would produce tiny files.
    """
    spark = rows.sparkSession
    num_files = get_shuffle_partitions(spark) // _NARROW_PARTITIONS_PER_FILE
    return rows.coalesce(max(num_files, spark.sparkContext.defaultParallelism))


def materialize_narrow(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame after applying ``reduce_output_partitions``."""
    return materialize(reduce_output_partitions(rows), purpose)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it created."""
    path = _intermediate_path(spark, purpose)
    with discarding_intermediates(spark):
        return _write_and_read_back(build(), path)


def _intermediate_path(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> str:
    return new_folder(spark, purpose, inside or _INTERMEDIATE_FOLDER.get())


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
