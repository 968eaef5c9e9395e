"""Versioned Parquet tables with atomic commits, which stay readable if a writer fails.

A commit writes new files and then replaces the ``_table.json`` manifest of active files. Readers
never list the table's directories, and orphan files from failed attempts are neither read nor
modified. Writing an already committed version is a no-op, so job restarts are idempotent.

A table supports one writer at a time. The writer deletes files that it both wrote and superseded,
after a grace period for readers. Files from earlier runs are never deleted.
"""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from camtally.arguments import require_positive
from camtally.model import build_schema
from camtally.operators.dedup import keep_highest
from camtally.operators.joins import broadcast_if_small, filter_by_ids
from camtally.sources.files import Files, escape_glob

VERSION = "version"
FILE_NAME = "file_name"
READER_GRACE_SECONDS = 600
LAYERS_PER_FOLD = 4

_MANIFEST = "_table.json"


class DataFile(NamedTuple):
    """An active file, named by its table-relative path. ``version`` is the latest it contains."""

    name: str
    version: int
    rows: int
    is_provisional: bool = False


class Manifest(NamedTuple):
    """The last committed version, its writer-supplied label, and the active files."""

    version: int = -1
    label: str = ""
    files: Sequence[DataFile] = ()


class SmallFiles(NamedTuple):
    """Compact once more than ``count`` files each have fewer than ``rows`` rows."""

    count: int = 16
    rows: int = 100_000


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(F.lit(False))


class VersionedTable(ABC):
    """Base class that manages the data files and manifest of a table with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = Files(spark, path)
        self._own_folders_last_live: dict[str, float] = {}

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the table."""

    def manifest(self) -> Manifest:
        metadata = _stored_manifest(self._files, self.path)
        if metadata is None:
            return Manifest()
        files = [DataFile(**file) for file in metadata["files"]]
        return Manifest(metadata["version"], metadata["label"], files)

    def last_version(self) -> int:
        """Return the last committed version, or -1 if there is none."""
        return self.manifest().version

    def is_complete(self, version: int) -> bool:
        return version <= self.last_version()

    def _read(self, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return empty_table(self.spark, self.schema)
        paths = (escape_glob(f"{self.path}/{file.name}") for file in files)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _stage(self, rows: DataFrame, version: int) -> list[DataFile]:
        """Write data files that stay invisible to readers until committed."""
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        self._own_folders_last_live[folder] = time.monotonic()
        return [
            DataFile(name, version, self._files.parquet_rows(f"{self.path}/{name}"))
            for name in self._files.below(self.path, f"{folder}/*.parquet")
        ]

    def _commit(self, manifest: Manifest) -> None:
        in_use = {
            file.name.split("/")[0]
            for file in [*self.manifest().files, *manifest.files]
        }
        metadata = manifest._asdict() | {
            "kind": type(self).__name__,
            "schema": self.schema.jsonValue(),
            "files": [file._asdict() for file in manifest.files],
        }
        self._files.replace_text(f"{self.path}/{_MANIFEST}", json.dumps(metadata))
        now = time.monotonic()
        for folder, last_active_at in list(self._own_folders_last_live.items()):
            if folder in in_use:
                self._own_folders_last_live[folder] = now
            elif now - last_active_at >= READER_GRACE_SECONDS:
                self._files.remove_own(f"{self.path}/{folder}")
                del self._own_folders_last_live[folder]


class AppendTable(VersionedTable):
    """A table where each version appends rows. Small files are compacted as they accumulate."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        small_files: SmallFiles = SmallFiles(),
    ):
        super().__init__(spark, path, schema)
        for name, value in small_files._asdict().items():
            require_positive(name, value)
        self._small_files = small_files

    def append(
        self,
        rows: DataFrame,
        version: int,
        label: str = "",
        provisional: DataFrame | None = None,
    ) -> None:
        """Append ``rows`` permanently, plus ``provisional`` rows that the next append drops."""
        if not self.is_complete(version):
            files = [file for file in self.manifest().files if not file.is_provisional]
            files += self._stage(rows, version)
            if provisional is not None:
                staged = self._stage(provisional, version)
                files += [file._replace(is_provisional=True) for file in staged]
            self._commit(
                Manifest(version, label, [file for file in files if file.rows])
            )
        self._fold_small_files()

    def rewrite(
        self, stale_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the files referenced by ``stale_df`` and commit a new version.

        ``stale_df`` is any subset of ``read_with_file_names``. Other files are left unchanged.
        """
        version, label, files = self.manifest()
        names = {name for (name,) in stale_df.select(FILE_NAME).distinct().collect()}
        df = transform(self._read([file for file in files if file.name in names]))
        files = [file for file in files if file.name not in names] + self._stage(
            df, version + 1
        )
        self._commit(
            Manifest(version + 1, label, [file for file in files if file.rows])
        )

    def read(self) -> DataFrame:
        return self._read(self.manifest().files)

    def read_with_file_names(self) -> DataFrame:
        """Read the table with each row's table-relative file path in a ``file_name`` column."""
        files = self.manifest().files
        if not files:
            return empty_table(
                self.spark, build_schema(self.schema, {FILE_NAME: StringType()})
            )
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        return self._read(files).withColumn(FILE_NAME, relative_path)

    def _fold_small_files(self) -> None:
        version, label, files = self.manifest()
        max_small_files, min_rows = self._small_files
        small = [
            file for file in files if file.rows < min_rows and not file.is_provisional
        ]
        if len(small) > max_small_files:
            num_partitions = sum(file.rows for file in small) // (2 * min_rows)
            df = self._read(small)
            balanced_df = (
                df.repartition(num_partitions) if num_partitions > 1 else df.coalesce(1)
            )
            compacted = self._stage(balanced_df, version)
            self._commit(
                Manifest(version, label, [*sorted(set(files) - set(small)), *compacted])
            )


class SnapshotTable(VersionedTable):
    """A table where each version is a full snapshot. The previous snapshot stays readable."""

    def replace(self, rows: DataFrame, version: int) -> None:
        latest_version, _, files = self.manifest()
        if version > latest_version:
            retained_files = [file for file in files if file.version == latest_version]
            self._commit(
                Manifest(version, files=retained_files + self._stage(rows, version))
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one older than version ``before``."""
        files = [
            file
            for file in self.manifest().files
            if before is None or file.version < before
        ]
        latest_version = max((file.version for file in files), default=-1)
        return self._read([file for file in files if file.version == latest_version])


class LayeredTable(VersionedTable):
    """A merge-on-read table where each version writes only its changes as a delta layer.

    Size-tiered compaction merges existing layers of similar size, so the layer count and write
    amplification grow only logarithmically with the table's history.
    """

    def add(self, rows: DataFrame, version: int, label: str = "") -> None:
        if not self.is_complete(version):
            versioned_df = rows.withColumn(VERSION, F.lit(version).cast("long"))
            files = self._folded(self.manifest().files) + self._stage(
                versioned_df, version
            )
            self._commit(Manifest(version, label, files))

    def layer_sizes(self) -> Counter[int]:
        """Return each layer's row count, keyed by the latest version it contains."""
        sizes = Counter()
        for file in self.manifest().files:
            sizes[file.version] += file.rows
        return sizes

    def layers(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read the layers strictly between two versions without merging them."""
        files = [file for file in self.manifest().files if file.version > after]
        return self._read(
            [file for file in files if before is None or file.version < before]
        )

    @abstractmethod
    def merged(self, layers_df: DataFrame) -> DataFrame:
        """Merge the given layers into a single equivalent layer."""

    def _folded(self, files: Sequence[DataFile]) -> list[DataFile]:
        to_compact = Counter()
        for version, row_count in sorted(self.layer_sizes().items(), reverse=True):
            if to_compact and row_count > 2 * to_compact.total():
                break
            to_compact[version] = row_count
        if len(to_compact) < LAYERS_PER_FOLD:
            return list(files)
        merged_df = self.merged(
            self._read([file for file in files if file.version in to_compact])
        )
        retained_files = [file for file in files if file.version not in to_compact]
        return retained_files + self._stage(merged_df, max(to_compact))


class SumTable(LayeredTable):
    """A table that sums the last column, grouped by the others. Zero totals are dropped."""

    def merged(self, layers_df: DataFrame) -> DataFrame:
        *keys, amount = self.schema.names
        return (
            layers_df.groupBy(keys)
            .agg(F.sum(amount).alias(amount))
            .filter(F.col(amount) != 0)
        )

    def read(self) -> DataFrame:
        return self.merged(self.layers())


class KeyedTable(LayeredTable):
    """An upsert table keyed by its first column, the ID. The schema must include ``version``."""

    def add(self, rows: DataFrame, version: int, label: str = "") -> None:
        super().add(rows.sortWithinPartitions(self._id), version, label)

    def merged(self, layers_df: DataFrame) -> DataFrame:
        return keep_highest(layers_df, self._id, VERSION).sortWithinPartitions(self._id)

    def rows_of(self, ids: DataFrame, before: int) -> DataFrame:
        """Look up each ID's latest row before a version. Only matching rows are shuffled."""
        layers_df = self.layers(before=before)
        if not any(
            size for version, size in self.layer_sizes().items() if version < before
        ):
            return layers_df
        return self.merged(filter_by_ids(layers_df, ids, self._id))

    def read(self, may_replace: Column | str = "true") -> DataFrame:
        """Read the latest row per ID. Rows that fail ``may_replace`` are assumed to be inserts."""
        updates_df = self.layers(after=min(self.layer_sizes(), default=-1)).filter(
            may_replace
        )
        updates_df = broadcast_if_small(
            updates_df.select(self._id, VERSION).toDF("_id", "_newer")
        )
        is_superseded = (F.col(self._id) == F.col("_id")) & (
            F.col(VERSION) < F.col("_newer")
        )
        return self.layers().join(updates_df, is_superseded, "left_anti")

    @property
    def _id(self) -> str:
        return self.schema.names[0]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table's current state, using the table type and schema in its manifest."""
    metadata = _stored_manifest(Files(spark, path), path)
    if metadata is None:
        raise FileNotFoundError(f"{path} holds no completed version")
    classes = {
        cls.__name__: cls for cls in (AppendTable, SnapshotTable, SumTable, KeyedTable)
    }
    return classes[metadata["kind"]](
        spark, path, StructType.fromJson(metadata["schema"])
    ).read()


def _stored_manifest(files: Files, table_path: str) -> dict | None:
    path = f"{table_path}/{_MANIFEST}"
    return json.loads(files.read_text(path)) if files.exists(path) else None
