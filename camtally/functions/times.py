"""Column expressions that convert epoch seconds to UTC dates and times.

All conversions use integer arithmetic, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from camtally.arguments import ColumnOrName, as_column
from camtally.model import ARRIVED_AT, DETECTED_AT

HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The last second of 2099. Larger values come from clocks that report milliseconds or invalid data.
LAST_PLAUSIBLE_SECOND = 4_102_444_799


def plausible_seconds(seconds: ColumnOrName = DETECTED_AT) -> Column:
    """Return the epoch seconds if they fall between 1970 and 2099, otherwise null."""
    seconds = as_column(seconds)
    return F.when(seconds.between(0, LAST_PLAUSIBLE_SECOND), seconds)


def epoch_day(seconds: ColumnOrName = DETECTED_AT) -> Column:
    """Return whole days since 1970-01-01, or null if the timestamp is out of range."""
    return F.floor(plausible_seconds(seconds) / DAY).cast("int")


def event_date(seconds: ColumnOrName = DETECTED_AT) -> Column:
    """Return the UTC date, or null if the timestamp is out of range."""
    return F.date_from_unix_date(epoch_day(seconds))


def week_start(seconds: ColumnOrName = DETECTED_AT) -> Column:
    """Return the Monday of the UTC week, or null if the timestamp is out of range."""
    date = event_date(seconds)
    return F.date_sub(date, F.weekday(date))


def hour_start(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR)))


def arrival_delay() -> Column:
    """Return whole seconds from detection to arrival, or null if detection time is out of range."""
    return F.unix_seconds(ARRIVED_AT) - plausible_seconds()
