"""Forecast daily detection volume per location.

A forecast is the location's level times a weekday seasonality factor. The factors are fitted across
all locations, since most have too little volume to show their own weekly pattern. The level is an
exponentially weighted mean, whose decay is selected by holdout validation on the end of the
training period.
"""

import logging
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive
from camtally.functions.times import event_date
from camtally.functions.values import explode_rows
from camtally.model import LOCATION
from camtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
CANDIDATE_DECAYS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def forecast_volume(
    deduplicated_df: DataFrame,
    first_date: date,
    last_date: date,
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Fit on the training period's deduplicated detections and forecast the next ``horizon_days``.

    Returns ``forecast_date``, ``forecast_count`` and ``actual_count`` for each location with
    detections in the training period. Later detections contribute only to ``actual_count``.
    """
    require_positive("horizon_days", horizon_days)
    train_days = (last_date - first_date).days + 1
    if train_days < DAYS_PER_WEEK:
        raise ValueError("the training period must cover every weekday")
    daily_counts = (
        deduplicated_df.select(
            LOCATION, F.date_diff(event_date(), F.lit(first_date)).alias("day")
        )
        .filter(F.col("day").between(0, train_days + horizon_days - 1))
        .groupBy(LOCATION, "day")
        .count()
    )
    daily_counts = materialize(daily_counts, "daily-volume")
    train_df = daily_counts.filter(F.col("day") < train_days)
    factors = _weekday_factors(train_df, train_days)
    decay = _select_best_decay(
        train_df, factors, train_days, min(horizon_days, train_days // 2)
    )
    logger.info("Forecasting with decay %.1f and weekday factors %s", decay, factors)

    forecast_range = range(train_days, train_days + horizon_days)
    fitted_df = daily_counts.groupBy(LOCATION).agg(
        F.min("day").alias("first_day"),
        _deseasonalized_level(factors, decay, train_days).alias("level"),
        F.array(*map(_count_on_day, forecast_range)).alias("actual"),
    )
    forecast_rows = explode_rows(
        {
            "forecast_date": F.lit(first_date + timedelta(days=day)),
            "forecast_count": F.col("level") * factors[day % DAYS_PER_WEEK],
            "actual_count": F.col("actual")[index],
        }
        for index, day in enumerate(forecast_range)
    )
    return fitted_df.filter(F.col("first_day") < train_days).select(
        LOCATION, forecast_rows
    )


def _weekday_factors(train_df: DataFrame, train_days: int) -> list[float]:
    """Return each weekday's mean volume relative to the weekly mean, from the period's first day."""
    totals = dict(
        train_df.groupBy(F.col("day") % DAYS_PER_WEEK).agg(F.sum("count")).collect()
    )
    means = [
        totals.get(day, 0) / len(range(day, train_days, DAYS_PER_WEEK))
        for day in range(DAYS_PER_WEEK)
    ]
    return [mean / fmean(means) for mean in means] if totals else [1.0] * DAYS_PER_WEEK


def _select_best_decay(
    train_df: DataFrame, factors: list[float], train_days: int, holdout_days: int
) -> float:
    """Return the decay with the lowest absolute error on the period's last ``holdout_days``."""
    cutoff = train_days - holdout_days
    holdout_range = range(cutoff, train_days)
    trials = train_df.groupBy(LOCATION).agg(
        F.array(
            *(
                _deseasonalized_level(factors, decay, cutoff)
                for decay in CANDIDATE_DECAYS
            )
        ).alias("levels"),
        F.array(*map(_count_on_day, holdout_range)).alias("actual"),
    )
    error = sum(
        F.abs(F.col("level") * factors[day % DAYS_PER_WEEK] - F.col("actual")[index])
        for index, day in enumerate(holdout_range)
    )
    candidates = trials.select(
        "actual", F.posexplode("levels").alias("candidate", "level")
    )
    errors = dict(
        candidates.groupBy("candidate").agg(F.round(F.sum(error), 3)).collect()
    )
    return CANDIDATE_DECAYS[
        min(sorted(errors, reverse=True), key=errors.get, default=-1)
    ]


def _deseasonalized_level(
    factors: list[float], decay: float, train_days: int
) -> Column:
    """Aggregate the first ``train_days`` as weighted counts divided by weighted weekday factors."""
    age = train_days - 1 - F.col("day")
    weighted_count = F.sum(
        F.when(age >= 0, F.pow(decay, age) * F.col("count")).otherwise(0.0)
    )
    exposure = sum(
        decay ** (train_days - 1 - day) * factors[day % DAYS_PER_WEEK]
        for day in range(train_days)
    )
    return weighted_count / (exposure or 1.0)


def _count_on_day(day: int) -> Column:
    return F.sum(F.when(F.col("day") == day, F.col("count")).otherwise(0))
