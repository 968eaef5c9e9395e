"""Main batch job: read detections and locations from Parquet and write the ranking to Parquet."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from camtally.arguments import require_positive
from camtally.functions.values import required
from camtally.model import DETECTIONS, ITEM_RANK, LOCATION, LOCATIONS
from camtally.operators.skew import DEFAULT_SALT_BUCKETS
from camtally.plans.ranking.core import top_items
from camtally.sources.sinks import check_output_path, replace_table
from camtally.sources.tables import read_table

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 50


def run_job(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    n: int,
    hot_locations: Collection[int] = (),
    splits: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Write the top ``n`` items per known location and return the output table.

    Existing output is overwritten, but only after the arguments and input columns are validated.
    """
    require_positive("the number of items per location", n)
    check_output_path(spark, output_path, [detections_path, locations_path])
    detections = read_table(spark, detections_path, DETECTIONS)
    locations = read_table(spark, locations_path, LOCATIONS)
    if logger.isEnabledFor(logging.INFO):
        for path, df in ((detections_path, detections), (locations_path, locations)):
            logger.info("Reading %s in %d partitions", path, df.rdd.getNumPartitions())

    ranking = top_items(detections, locations, n, hot_locations, splits)
    result = replace_table(ranking.select(*map(required, ranking.columns)), output_path)
    logger.info("Finished writing up to %d items per location to %s", n, output_path)
    return result


def preview(ranking: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of a ranking, ordered by location id and rank."""
    return ranking.orderBy(LOCATION, ITEM_RANK).limit(num_rows)
