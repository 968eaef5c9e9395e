"""Stream capacity metrics: throughput, retries and deduplication state size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.functions.times import MICROS_PER_SECOND, hour_start
from camtally.functions.values import explode_rows
from camtally.model import ARRIVED_AT, DETECTION
from camtally.operators.joins import lookup_join
from camtally.operators.sequences import running_sums
from camtally.sources.workspace import materialize, scratch_folder

CANDIDATE_WINDOWS = (10, 60, 600, 3_600, 86_400)
DESIGNED_EVENTS_PER_SECOND = 10_000

WINDOW = "window_seconds"


def compute_hourly_throughput(
    feed: DataFrame, designed_rate: int = DESIGNED_EVENTS_PER_SECOND
) -> DataFrame:
    """Return deliveries, new detections, and the peak second and its load per arrival hour."""
    second = F.col("second")
    hour = hour_start(F.col("second")).alias("hour_start")
    arrivals = feed.select(DETECTION, F.unix_seconds(ARRIVED_AT).alias("second"))
    hourly_volume = (
        arrivals.groupBy(second)
        .count()
        .groupBy(hour)
        .agg(
            F.sum("count").alias("delivery_count"),
            F.max("count").alias("peak_per_second"),
            F.timestamp_seconds(F.max_by(second, F.struct("count", -second))).alias(
                "peak_at"
            ),
        )
    )
    first_arrivals = arrivals.groupBy(DETECTION).agg(F.min(second).alias("second"))
    new_counts = first_arrivals.groupBy(hour).agg(F.count("*").alias("new_detections"))
    return hourly_volume.join(new_counts, "hour_start", "left").select(
        "hour_start",
        "delivery_count",
        F.zeroifnull("new_detections").alias("new_detections"),
        "peak_per_second",
        "peak_at",
        (F.col("peak_per_second") / designed_rate).alias("peak_load"),
    )


def count_retries_by_window(
    feed: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Count the retries inside and outside each window, measured from the id's first arrival.

    Only ids whose arrivals span at least the shortest window can have a missed retry, so only
    those are joined back to their deliveries.
    """
    window_micros = _windows_to_micros(windows)
    arrivals = feed.select(DETECTION, F.unix_micros(ARRIVED_AT).alias("at"))
    arrival_stats = arrivals.groupBy(DETECTION).agg(
        F.min("at").alias("first_at"),
        (F.max("at") - F.min("at")).alias("span"),
        (F.count("*") - 1).alias("repeats"),
    )
    retried = materialize(arrival_stats.filter("repeats > 0"), "repeated-ids")
    late_ids = retried.filter(F.col("span") >= min(window_micros.values())).select(
        DETECTION, "first_at"
    )
    delays = lookup_join(arrivals, late_ids, DETECTION).selectExpr(
        "at - first_at AS wait"
    )

    totals = delays.unionByName(
        retried.select("span", "repeats"), allowMissingColumns=True
    ).agg(
        F.zeroifnull(F.sum("repeats")).alias("repeats"),
        F.array(
            *(F.count_if(F.col("wait") >= m) for m in window_micros.values())
        ).alias("missed"),
        F.array(
            *(F.count_if(F.col("span") >= m) for m in window_micros.values())
        ).alias("affected"),
    )
    retries, missed, affected = map(F.col, totals.columns)
    return totals.select(
        explode_rows(
            {
                WINDOW: F.lit(seconds),
                "caught_count": retries - missed[index],
                "missed_count": missed[index],
                "affected_detections": affected[index],
                "caught_share": F.try_divide(retries - missed[index], retries),
            }
            for index, seconds in enumerate(window_micros)
        )
    )


def compute_peak_state_size(
    feed: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Return the peak number of ids in state and when it first occurs, for each window length.

    An id stays in state for one window from its first arrival. State size is computed per second
    first, then at microsecond resolution only for the seconds that could contain the peak.
    """
    windows = list(_windows_to_micros(windows))
    spark = feed.sparkSession
    with scratch_folder(spark, "ids-held") as scratch_dir:
        first_arrivals = feed.groupBy(DETECTION).agg(
            F.min(ARRIVED_AT).alias(ARRIVED_AT)
        )
        arrivals = first_arrivals.select(
            F.unix_seconds(ARRIVED_AT).alias("second"),
            F.pmod(F.unix_micros(ARRIVED_AT), F.lit(MICROS_PER_SECOND)).alias("micro"),
        )
        arrivals = materialize(arrivals, "instants", scratch_dir)
        candidates = _find_candidate_peak_seconds(arrivals, windows, scratch_dir)
        peaks = _compute_exact_peaks(arrivals, candidates)
        report = (
            _build_windows_df(spark, windows)
            .join(peaks, WINDOW, "left")
            .fillna(0, ["peak_ids"])
        )
        return materialize(report, "peak-ids")


def _find_candidate_peak_seconds(
    arrivals: DataFrame, windows: list[int], scratch_dir: str
) -> DataFrame:
    """Find seconds whose opening state size plus arrivals reaches the maximum closing size."""
    age = F.col("age")
    id_count = F.col("count")
    added = F.col("aged_0")
    ages = [0, *windows]
    # One row per second, counting the ids added and the ids expiring for each window.
    per_second = (
        arrivals.groupBy("second")
        .count()
        .withColumn("age", F.explode(F.lit(ages)))
        .groupBy((F.col("second") + age).alias("second"))
        .agg(
            *(
                F.sum(F.when(age == n, id_count).otherwise(0)).alias(f"aged_{n}")
                for n in ages
            )
        )
    )
    deltas = {
        f"closing_{window}": added - F.col(f"aged_{window}") for window in windows
    }
    state_sizes = running_sums(per_second, [], "second", deltas).filter(added > 0)
    [max_sizes] = state_sizes.agg(*map(F.max, deltas)).collect()

    per_window = explode_rows(
        {
            WINDOW: F.lit(window),
            "opening": F.col(closing_col) - delta,
            "best": F.lit(max_size or 0),
        }
        for window, (closing_col, delta), max_size in zip(
            windows, deltas.items(), max_sizes
        )
    )
    candidates = state_sizes.select("second", added, per_window).filter(
        "opening + aged_0 >= best"
    )
    return materialize(candidates, "contenders", scratch_dir)


def _compute_exact_peaks(arrivals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each window's peak by replaying the arrivals and expirations in candidate seconds."""
    second, micro = F.col("second"), F.col("micro")
    signed_sources = explode_rows(
        {"source": source, "step": F.lit(sign)}
        for source, sign in ((second, 1), (second - F.col(WINDOW), -1))
    )
    source_seconds = candidates.select(WINDOW, second, "opening", signed_sources)
    deltas = (
        lookup_join(
            arrivals.withColumnRenamed("second", "source"), source_seconds, "source"
        )
        .groupBy(WINDOW, second, "opening", micro)
        .agg(F.sum("step").alias("step"))
    )
    size = F.col("opening") + F.sum("step").over(
        Window.partitionBy(WINDOW, second).orderBy(micro)
    )
    epoch_us = second * MICROS_PER_SECOND + micro
    return (
        deltas.withColumn("held", size)
        .groupBy(WINDOW)
        .agg(
            F.max("held").alias("peak_ids"),
            F.timestamp_micros(F.max_by(epoch_us, F.struct("held", -epoch_us))).alias(
                "peak_at"
            ),
        )
    )


def _build_windows_df(spark: SparkSession, windows: list[int]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(windows)).alias(WINDOW)
    )


def _windows_to_micros(windows: Sequence[int]) -> dict[int, int]:
    if not windows:
        raise ValueError("at least one window is needed")
    for seconds in windows:
        require_positive("a window", seconds)
    return {seconds: seconds * MICROS_PER_SECOND for seconds in windows}
