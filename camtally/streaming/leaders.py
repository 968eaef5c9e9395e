"""Live dashboard notifications for changes in a location's most detected item."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from camtally.functions.times import hour_start
from camtally.model import (
    ARRIVED_AT,
    DELTA,
    DETECTION,
    ITEM,
    ITEM_COUNT,
    LOCATION,
    LOCATIONS,
    build_schema,
)
from camtally.plans.ranking.core import count_items, filter_rankable
from camtally.plans.ranking.stored_counts import StoredCounts
from camtally.sources.tables import read_table
from camtally.sources.versions import AppendTable, SnapshotTable
from camtally.sources.workspace import cached
from camtally.streaming.dedup import FirstDeliveryJob

HOUR = "hour_start"
PREVIOUS = "previous_item_name"
IS_LATEST = "is_latest"

NOTICES = build_schema(
    {
        LOCATION: LongType(),
        HOUR: TimestampType(),
        ITEM: StringType(),
        ITEM_COUNT: LongType(),
        PREVIOUS: StringType(),
    }
)
_LEADERS = build_schema(NOTICES, {IS_LATEST: BooleanType()})


class LeaderChangeJob(FirstDeliveryJob):
    """Emit a notification for each arrival hour that ends with a new leader at a known location.

    The leader is the item with the most unique detections so far, with ties broken by ascending
    name. Notifications are written to ``path/notices``. Those for the open hour are provisional,
    as of the latest batch, and are finalized once a later hour starts. Late rows whose hour has
    already closed count toward the open hour.
    """

    columns = (DETECTION, LOCATION, ITEM)

    def __init__(self, spark: SparkSession, locations_path: str, path: str):
        self._locations_path = locations_path
        self._counts = StoredCounts(spark, f"{path}/counts")
        self._leaders = SnapshotTable(spark, f"{path}/leaders", _LEADERS)
        self.notices = AppendTable(spark, f"{path}/notices", NOTICES)
        self.tables = [self._counts.table, self._leaders, self.notices]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_leaders_df = self._leaders.read(before=batch_id).filter(IS_LATEST)
        prev_open_hour = _get_latest_hour(prev_leaders_df)
        locations_df = read_table(
            batch_df.sparkSession, self._locations_path, LOCATIONS
        )
        hour = F.greatest(hour_start(F.unix_seconds(ARRIVED_AT)), prev_open_hour).alias(
            HOUR
        )
        with cached(
            count_items(filter_rankable(batch_df, locations_df), [LOCATION, hour])
        ) as hourly_df:
            totals_df = _compute_running_totals(
                self._counts.counts_before(batch_id, hourly_df), hourly_df
            )
            self._leaders.replace(
                _find_hourly_leaders(prev_leaders_df, totals_df), batch_id
            )
            self._counts.add(hourly_df.withColumnRenamed(ITEM_COUNT, DELTA), batch_id)

        leaders_df = self._leaders.read()
        open_hour = _get_latest_hour(leaders_df)
        changes_df = _filter_leader_changes(leaders_df).filter(
            prev_open_hour.isNull() | (F.col(HOUR) >= prev_open_hour)
        )
        finalized_df = changes_df.filter(F.col(HOUR) < open_hour)
        provisional_df = changes_df.filter(F.col(HOUR) == open_hour)
        self.notices.append(finalized_df, batch_id, provisional=provisional_df)

    def read(self) -> DataFrame:
        return self.notices.read()


def _compute_running_totals(
    prev_counts_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Return each item's running total at the end of every hour in which it increased."""
    item_window = Window.partitionBy(LOCATION, ITEM).orderBy(F.asc_nulls_first(HOUR))
    return (
        hourly_df.unionByName(prev_counts_df, allowMissingColumns=True)
        .withColumn(ITEM_COUNT, F.sum(ITEM_COUNT).over(item_window))
        .dropna(subset=HOUR)
    )


def _find_hourly_leaders(prev_leaders_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return the leading item for each location and hour.

    Totals never decrease, so the leader is the item with the highest total up to that hour.
    """
    location_window = Window.partitionBy(LOCATION).orderBy(HOUR)
    sort_key = F.struct(-F.col(ITEM_COUNT), ITEM, ITEM_COUNT)
    return (
        totals_df.unionByName(prev_leaders_df, allowMissingColumns=True)
        .groupBy(LOCATION, HOUR)
        .agg(F.min(sort_key).alias("best"), F.max(PREVIOUS).alias(PREVIOUS))
        .withColumn("leader", F.min("best").over(location_window))
        .select(
            LOCATION,
            HOUR,
            f"leader.{ITEM}",
            f"leader.{ITEM_COUNT}",
            F.coalesce(F.lag(f"leader.{ITEM}").over(location_window), PREVIOUS).alias(
                PREVIOUS
            ),
            F.lead(HOUR).over(location_window).isNull().alias(IS_LATEST),
        )
    )


def _filter_leader_changes(leaders_df: DataFrame) -> DataFrame:
    return leaders_df.filter(~F.col(ITEM).eqNullSafe(F.col(PREVIOUS))).select(
        *NOTICES.names
    )


def _get_latest_hour(leaders_df: DataFrame) -> Column:
    """Return the latest hour as a literal column, or null before the first detection."""
    [(epoch_seconds,)] = leaders_df.agg(F.unix_seconds(F.max(HOUR))).collect()
    return F.timestamp_seconds(F.lit(epoch_seconds).cast("long"))
