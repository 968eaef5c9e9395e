"""Lookup joins against the location table. A location is known if its id is in that table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.model import LOCATION, LOCATION_NAME
from camtally.operators.joins import lookup_join
from camtally.operators.sequences import as_of_join
from camtally.plans.locations.directory import (
    get_location_names,
    build_location_history,
)

IS_KNOWN = "is_known"

# Above this many updates for one location, joining every row to every version is too expensive.
MAX_VERSIONS_TRIED = 100


def filter_known_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose location id is in the location table."""
    return lookup_join(rows, locations.select(LOCATION), LOCATION, "left_semi")


def flag_known_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``is_known``, indicating whether each row's location id is in the location table."""
    ids = locations.select(LOCATION)
    known_ids = ids.distinct().withColumn(IS_KNOWN, F.lit(True))
    joined = lookup_join(rows, known_ids, LOCATION, "left", no_larger_than=ids)
    return joined.withColumn(IS_KNOWN, F.col(IS_KNOWN).isNotNull())


def with_location_names(
    rows: DataFrame,
    locations: DataFrame,
    strategy: str = "auto",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the location name, dropping rows with unknown locations. See ``lookup_join``."""
    names = get_location_names(locations)
    return lookup_join(rows, names, LOCATION, "inner", strategy, locations, skewed_like)


def with_names_as_of(
    rows: DataFrame, timestamp_col: str, locations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the location name as of ``timestamp_col``, dropping rows with no version valid then.

    Only versions that overlap the input's time range are joined. For a short range, such as a
    micro-batch, that is one version per location regardless of history length. If a location
    changes very often within the range, each row's version is first resolved by an as-of join.
    """
    event_ts = F.unix_micros(timestamp_col)
    [(min_ts, max_ts)] = rows.agg(F.min(event_ts), F.max(event_ts)).collect()
    versions = build_location_history(locations, updates).filter(
        _is_valid_during(F.lit(min_ts), F.lit(max_ts))
    )
    keyed, join_keys = rows, [LOCATION]
    if _max_updates_per_location(updates, min_ts, max_ts) > MAX_VERSIONS_TRIED:
        starts = versions.withColumn(
            "_at", F.greatest(F.unix_micros("valid_from"), F.lit(min_ts))
        )
        keyed = as_of_join(
            rows.withColumn("_at", event_ts), starts, join_keys, "_at", "version_number"
        )
        join_keys = [LOCATION, "version_number"]
    size_bound = updates.unionByName(locations, allowMissingColumns=True)
    joined = lookup_join(keyed, versions, join_keys, no_larger_than=size_bound)
    return joined.filter(_is_valid_during(event_ts, event_ts)).select(
        *rows.columns, LOCATION_NAME
    )


def _max_updates_per_location(
    updates: DataFrame, min_ts: int | None, max_ts: int | None
) -> int:
    """Return the highest update count of any location in a range of epoch microseconds."""
    in_range = updates.filter(
        F.unix_micros("effective_at").between(F.lit(min_ts), F.lit(max_ts))
    )
    [(max_count,)] = in_range.groupBy(LOCATION).count().agg(F.max("count")).collect()
    return max_count or 0


def _is_valid_during(min_ts: Column, max_ts: Column) -> Column:
    """Check whether a version's validity overlaps an inclusive range of epoch microseconds."""
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_to")
    return (start.isNull() | (start <= max_ts)) & (end.isNull() | (end > min_ts))
