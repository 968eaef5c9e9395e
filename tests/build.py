"""Test helpers that build small DataFrames and Parquet files from lists of tuples."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from camtally.model import DETECTIONS, FEED, LOCATIONS

SMALLEST, LARGEST = -(2**63), 2**63 - 1

START = datetime(2025, 3, 24, tzinfo=UTC)
START_SECOND = int(START.timestamp())


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def detections(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (location id, camera id, detection id, item name, time) tuples."""
    return table(spark, DETECTIONS, rows)


def locations(spark: SparkSession, location_ids) -> DataFrame:
    return table(spark, LOCATIONS, places(location_ids))


def places(location_ids) -> list[tuple]:
    return [(location_id, f"place {location_id}") for location_id in location_ids]


def delivery(
    delivery_id,
    arrival_time,
    detection_id,
    *,
    location=1,
    item="car",
    time=0,
    confidence=None,
):
    """Build a feed row. ``arrival_time`` and ``time`` are offsets in seconds from ``START``."""
    detected_at = None if time is None else START_SECOND + time
    return (
        delivery_id,
        at(arrival_time),
        location,
        7,
        detection_id,
        item,
        detected_at,
        confidence,
    )


def feed(spark: SparkSession, rows) -> DataFrame:
    return table(spark, FEED, rows)


def save(folder: Path, schema: StructType | pa.Schema, rows) -> str:
    """Append the rows to ``folder`` as a new Parquet file and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.glob('*.parquet')))}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), folder / file_name)
    return str(folder)


def list_parquet_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def _to_arrow_table(schema: StructType | pa.Schema, rows) -> pa.Table:
    if isinstance(schema, StructType):
        schema = to_arrow_schema(schema)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
