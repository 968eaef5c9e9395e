"""Test the volume forecast on held-out days."""

from datetime import date, timedelta

import pytest

from camtally.plans.capacity.forecast import forecast_volume
from camtally.plans.capacity.queries import location_volume_forecast
from camtally.plans.sql import EVENT_DATE, IS_KNOWN, UNIQUE
from tests.build import START, START_SECOND, detections
from tests.compare import run_sql

FIRST = START.date()
LAST = START.date() + timedelta(days=13)
WEEKLY_PATTERN = [5, 5, 5, 5, 6, 2, 1]


def load_daily_counts(folder):
    sql = f"""
        SELECT geographical_location_oid, {EVENT_DATE}, count(*)
        FROM {UNIQUE} WHERE {IS_KNOWN} GROUP BY ALL
    """
    rows = (row.values() for row in run_sql(sql, folder).to_pylist())
    return {(location, day): count for location, day, count in rows}


def create_detections_from_daily_counts(spark, daily_counts_by_location):
    rows = [
        (location, 1, 0, "car", START_SECOND + day * 86_400)
        for location, daily_counts in daily_counts_by_location.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    return detections(spark, rows)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_folder):
    counts = load_daily_counts(sample_folder)
    rows = location_volume_forecast(spark, sample_folder).collect()
    forecast_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    baseline_error = sum(
        abs(counts.get((location, day - timedelta(days=7)), 0) - actual)
        for location, day, _, actual in rows
    )
    assert forecast_error <= 0.95 * baseline_error


def test_forecasts_seven_days_with_actuals_for_each_location_with_history(
    spark, odd_folder
):
    counts = load_daily_counts(odd_folder)
    training_locations = {
        location
        for location, day in counts
        if day and date(2025, 3, 3) <= day <= date(2025, 3, 16)
    }
    expected_keys = [
        (location, date(2025, 3, day))
        for location in sorted(training_locations)
        for day in range(17, 24)
    ]
    rows = sorted(location_volume_forecast(spark, odd_folder).collect())
    assert [(row[:2], row.actual_count) for row in rows] == [
        (key, counts.get(key, 0)) for key in expected_keys
    ]
    assert all(0 <= row.forecast_count < float("inf") for row in rows)


@pytest.mark.parametrize("next_week", [[], [50] * 7])
def test_forecast_continues_weekly_pattern_regardless_of_future_data(spark, next_week):
    history = {
        1: WEEKLY_PATTERN * 2,
        2: [3 * count for count in WEEKLY_PATTERN] * 2,
        3: [0] * 14,
    }
    df = create_detections_from_daily_counts(
        spark, {location: [*counts, *next_week] for location, counts in history.items()}
    )
    rows = sorted(forecast_volume(df, FIRST, LAST).collect())
    forecasts = [row.forecast_count for row in rows]
    assert forecasts == pytest.approx([*history[1][:7], *history[2][:7]])


def test_rejects_history_shorter_than_one_week(spark):
    with pytest.raises(ValueError, match="every weekday"):
        forecast_volume(
            create_detections_from_daily_counts(spark, {}),
            FIRST,
            FIRST + timedelta(days=5),
        )
