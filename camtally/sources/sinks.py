"""Output sinks for batch jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from camtally.sources.files import Files, escape_glob


def check_output_path(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is nested under an input path."""
    target = Files(spark, output).canonical(output).rstrip("/") + "/"
    for pattern in inputs:
        fs = Files(spark, pattern)
        for path in {pattern, *fs.matches(pattern)}:
            source = fs.canonical(path).rstrip("/") + "/"
            if source.startswith(target) or target.startswith(source):
                raise ValueError(f"the output {output} overlaps the input {pattern}")


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    If ``partition_by`` is set, the output is partitioned by that column. Rows are rebalanced
    first, so a small partition produces one file and a large one is split across tasks.
    """
    if partition_by is None:
        writer = df.write
    else:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return written_df.select(*df.columns)
