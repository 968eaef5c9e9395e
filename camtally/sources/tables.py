"""Parquet readers with schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from camtally import model
from camtally.sources.files import Files, escape_glob

BATCH_BYTES_PER_CORE = 128 << 20


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_columns(table: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the columns in ``schema``, or raise ``SchemaError`` listing every mismatch."""
    actual_types = dict(table.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return table.select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and validate it against ``schema``."""
    return check_columns(spark.read.parquet(path), schema, path)


def read_stream(
    spark: SparkSession, path: str, schema: StructType, whole_backlog: bool = True
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream.

    File order is not guaranteed, so by default each micro-batch reads all pending files. Jobs that
    do not depend on order can disable ``whole_backlog`` to cap batch size by cluster parallelism.
    """
    fs = Files(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"the source {path} does not exist")
    parent, name = fs.canonical(path).rsplit("/", 1)
    # The file source only accepts a single file when it is given as a glob pattern.
    pattern = f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
    reader = spark.readStream.schema(schema)
    if not whole_backlog:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


class Tables:
    """Readers for the tables in a data directory, each stored as ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def detections(self) -> DataFrame:
        """Read the batch extract: one row per received detection, including duplicates."""
        return read_table(self.spark, self.path("detections"), model.DETECTIONS)

    def locations(self) -> DataFrame:
        """Read the reportable locations. IDs may be duplicated or null."""
        return read_table(self.spark, self.path("locations"), model.LOCATIONS)

    def feed(self) -> DataFrame:
        """Read the decoded event feed: one row per delivery."""
        return read_table(self.spark, self.path("detection_feed"), model.FEED)

    def feed_stream(self, whole_backlog: bool = True) -> DataFrame:
        return read_stream(
            self.spark, self.path("detection_feed"), model.FEED, whole_backlog
        )

    def message_stream(self, whole_backlog: bool = True) -> DataFrame:
        path = self.path("detection_messages")
        return read_stream(self.spark, path, model.MESSAGES, whole_backlog)

    def messages(self) -> DataFrame:
        """Read the raw event log: one JSON payload per row."""
        return read_table(self.spark, self.path("detection_messages"), model.MESSAGES)

    def reviews(self) -> DataFrame:
        """Read the manual reviews of detections."""
        return read_table(self.spark, self.path("detection_reviews"), model.REVIEWS)

    def detection_labels(self) -> DataFrame:
        """Read the detection labels. Each labelling team uses its own vocabulary."""
        return read_table(
            self.spark, self.path("detection_labels"), model.DETECTION_LABELS
        )

    def item_catalog(self) -> DataFrame:
        """Read the canonical item names."""
        return read_table(self.spark, self.path("item_catalog"), model.ITEM_CATALOG)

    def location_updates(self) -> DataFrame:
        """Read the location change events: inserts, renames and deletes."""
        return read_table(
            self.spark, self.path("location_updates"), model.LOCATION_UPDATES
        )

    def location_grants(self) -> DataFrame:
        """Read the location access grants for each staff member."""
        return read_table(
            self.spark, self.path("location_grants"), model.LOCATION_GRANTS
        )

    def other(self, name: str) -> DataFrame:
        """Read any other table in the directory without schema validation."""
        return self.spark.read.parquet(self.path(name))
