"""A Parquet archive partitioned by event date and, optionally, by location.

Files are stored under ``event_date=DATE/[location_group=N/]load=ID``, sorted by location and time.
Rows with a null event date go to the default partition. Locations are hashed into groups, because
partitioning by thousands of locations produces small files unless the volume is very high. At such
volumes, ``GROUP_PER_LOCATION`` gives each location ID its own partition.

Data files are immutable. A load becomes visible once it is committed, and the same commit can
retire older parts, so every change is atomic. The manifest lists the live files for external tools.
"""

import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from camtally.archive.manifest import LiveParts, Part
from camtally.arguments import require_positive
from camtally.functions.times import event_date
from camtally.model import DELIVERY, DETECTED_AT, EVENT_DATE, LOCATION, build_schema
from camtally.operators.skew import salt
from camtally.session import overridden, get_unset_defaults
from camtally.sources.files import Files, escape_glob
from camtally.sources.versions import empty_table

GROUP = "location_group"
LOAD = "load"
GROUP_PER_LOCATION = 0

_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
# Listing a few hundred known files on the driver is faster than launching a Spark job to do it.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_COLUMN_TYPES = {
    EVENT_DATE: DateType(),
    GROUP: LongType(),
    LOAD: StringType(),
}


class Archive:
    """A Parquet archive at ``root``. An existing archive keeps its original ``location_groups``."""

    def __init__(self, spark: SparkSession, root: str, location_groups: int = 1):
        if location_groups != GROUP_PER_LOCATION:
            require_positive("location_groups", location_groups)
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, root)
        self._layout = f"{self.root}/_location_groups"
        layout_exists = self._files.exists(self._layout)
        self._groups = (
            int(self._files.read_text(self._layout))
            if layout_exists
            else location_groups
        )
        self._levels = [EVENT_DATE] if self._groups == 1 else [EVENT_DATE, GROUP]
        self._live = LiveParts(spark, self.root)
        self._own_loads: set[str] = set()

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append rows, allowing new columns. Skip the load if its name is already published."""
        if not re.fullmatch(r"[\w-]+", load_name, re.ASCII):
            raise ValueError(
                f"a load name takes letters, digits, - and _ only, not {load_name!r}"
            )
        if self._live.published_load(load_name):
            self.publish_manifest()
            return
        output_df = df.withColumn(EVENT_DATE, event_date())
        if GROUP in self._levels:
            output_df = output_df.withColumn(GROUP, self._group_of(F.col(LOCATION)))
        # AQE coalescing would not reduce the file count, and would make one task write many files.
        with overridden(df.sparkSession, {_COALESCE_PARTITIONS_SETTING: "false"}):
            load_id, parts = self.stage(
                output_df.hint("rebalance", *self._levels), load_name
            )
        self.publish(load_id, parts)

    def read(
        self,
        schema: StructType,
        first_date: date | None = None,
        last_date: date | None = None,
        location: int | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns and ``event_date``. Columns absent from older files are null.

        The date range is inclusive and, if given, excludes null event dates. Partitions are pruned
        to the requested dates and location.
        """
        df = self.read_parts(self.parts(first_date, last_date), schema)
        if location is not None:
            location_id = F.lit(location).cast("long")
            df = df.filter(F.col(LOCATION) == location_id)
            if GROUP in self._levels:
                df = df.filter(F.col(GROUP) == self._group_of(location_id))
        return df.select(*schema.names, EVENT_DATE)

    def parts(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> list[Part]:
        """Return the live parts (published and not retired), optionally filtered by date range."""
        parts = self._live.parts()
        if first_date is None and last_date is None:
            return parts
        start = first_date or date.min
        end = last_date or date.max
        return [
            part
            for part in parts
            if part.event_date and start <= part.event_date <= end
        ]

    def read_parts(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read parts with their partition columns, merging file schemas if no schema is given."""
        return self._read_files([path for part in parts for path in part.files], schema)

    def publish_manifest(self) -> None:
        """Rewrite the manifest. Its contents change only if a writer stopped before updating it."""
        self._live.publish_manifest()

    def manifest(self) -> DataFrame:
        """Read the published manifest: live ``file_paths``, row count and time range per date."""
        return self._live.read_manifest()

    def file_order(self, df: DataFrame) -> list[Column]:
        """Return the sort order: partition columns first, then the sort keys within each file."""
        sort_cols = [
            name for name in (LOCATION, DETECTED_AT, DELIVERY) if name in df.columns
        ]
        return [*map(F.asc, self._levels), *map(F.asc_nulls_last, sort_cols)]

    def stage(self, df: DataFrame, load_name: str) -> tuple[str, list[Part]]:
        """Write a load without publishing it. ``df`` must already have its partition columns."""
        load_id = _new_load_id(load_name)
        if not self._files.exists(self._layout):
            self._files.create_text(self._layout, str(self._groups))
        self._own_loads.add(load_id)
        sort_order = self.file_order(df)
        sort_order.insert(len(self._levels), F.asc(LOAD))
        # The load's partitions are new, so nothing is overwritten. Dynamic partition overwrite
        # gives each write its own staging directory, which allows concurrent writers.
        writer = (
            df.withColumn(LOAD, F.lit(load_id)).sortWithinPartitions(*sort_order).write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._levels, LOAD).parquet(self.root)
        staged_files = self._data_files(load_id)
        event_time = F.col(DETECTED_AT)
        staged_df = self._read_files(
            staged_files, build_schema({DETECTED_AT: LongType()})
        )
        parts = []
        for day, *stats in (
            staged_df.groupBy(EVENT_DATE)
            .agg(F.count("*"), F.min(event_time), F.max(event_time))
            .collect()
        ):
            part_files = (
                path
                for path in staged_files
                if path.startswith(f"{EVENT_DATE}={day or _NULL_DATE_PARTITION}/")
            )
            parts.append(Part(day, load_id, tuple(part_files), *stats))
        return load_id, parts

    def publish(
        self, load_id: str, parts: Sequence[Part], retiring: Sequence[Part] = ()
    ) -> None:
        """Atomically commit a staged load's parts and retire the parts they replace.

        Retired files are deleted only if this instance wrote them. The rest are left for the
        storage owner to clean up; ``retired_folders`` lists them.
        """
        self._live.record(load_id, parts, retiring)
        owned_parts = (part for part in retiring if part.load in self._own_loads)
        for load_dir in {
            path.rsplit("/", 1)[0] for part in owned_parts for path in part.files
        }:
            self._files.remove_own(f"{self.root}/{load_dir}")

    def retire(self, parts: Sequence[Part]) -> None:
        """Remove parts from the live set without replacing them."""
        if parts:
            self.publish(_new_load_id(f"retirement-{uuid.uuid4().hex[:12]}"), [], parts)
        else:
            self.publish_manifest()

    def unlisted_files(self) -> list[str]:
        """List the data files on disk that are not live: retired, orphaned or not yet published."""
        all_files = self._data_files()
        live_files = {path for part in self.parts() for path in part.files}
        return [f"{self.root}/{path}" for path in all_files if path not in live_files]

    def retired_folders(self) -> list[str]:
        """List the directories that were published and later retired, and are safe to delete."""
        load_dirs = {path.rsplit("/", 1)[0] for path in self._data_files()}
        load_ids = {load_dir.rsplit("=", 1)[1] for load_dir in load_dirs}
        published_ids = {
            self._live.published_load(load_id.split(".")[0]) for load_id in load_ids
        }
        # Read live parts last so a concurrently published load is not mistaken for a retired one.
        load_dirs -= {
            path.rsplit("/", 1)[0] for part in self.parts() for path in part.files
        }
        retired_dirs = (
            load_dir
            for load_dir in load_dirs
            if load_dir.rsplit("=", 1)[1] in published_ids
        )
        return sorted(f"{self.root}/{load_dir}" for load_dir in retired_dirs)

    def _read_files(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        partition_types = {
            name: _PARTITION_COLUMN_TYPES[name] for name in [*self._levels, LOAD]
        }
        reader = self.spark.read.option("basePath", self.root)
        if schema is None:
            reader = reader.option("mergeSchema", True)
        elif paths:
            reader = reader.schema(build_schema(schema, partition_types))
        else:
            return empty_table(self.spark, build_schema(schema, partition_types))
        with overridden(
            self.spark, get_unset_defaults(self.spark, _DRIVER_LISTING_CONF)
        ):
            df = reader.parquet(*(escape_glob(f"{self.root}/{path}") for path in paths))
        return df.withColumn(EVENT_DATE, F.col(EVENT_DATE).cast("date"))

    def _group_of(self, location: Column) -> Column:
        return (
            location
            if self._groups == GROUP_PER_LOCATION
            else salt(location, self._groups)
        )

    def _data_files(self, load_id: str = "*") -> list[str]:
        """List the data files on disk for one load (default: all loads), relative to the root."""
        partition_globs = [*(f"{name}=*" for name in self._levels), f"{LOAD}={load_id}"]
        return self._files.below(self.root, "/".join([*partition_globs, "*.parquet"]))


def _new_load_id(load_name: str) -> str:
    """Generate a unique ID per attempt so files left by a failed attempt are never published."""
    return f"{load_name}.{uuid.uuid4().hex[:12]}"
