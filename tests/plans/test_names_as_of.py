"""Tests for point-in-time location name lookups with short and long update histories."""

import pytest

from camtally.model import LOCATION_UPDATES
from camtally.plans.locations import matching
from camtally.streaming.queries import stream_location_refresh
from camtally.streaming.sql import STREAM_LOCATION_REFRESH
from tests.build import at, locations, table
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("changes", [5, 3 * matching.MAX_VERSIONS_TRIED])
def test_resolves_location_name_as_of_row_timestamp(spark, changes):
    updates = [(n, 1, f"name {n}", n % 7 == 3, at(2 * n)) for n in range(changes)]
    seconds = range(-3, 2 * changes + 3)
    rows = [
        (location_id, at(second))
        for location_id in (1, 2, 3, None)
        for second in seconds
    ]

    def lookup_as_of(location_id, timestamp):
        history = [
            update
            for update in updates
            if update[1] == location_id and update[4] <= timestamp
        ]
        name, is_removed = (
            history[-1][2:4]
            if history
            else (f"place {location_id}", location_id not in (1, 2))
        )
        return [] if is_removed else [(location_id, timestamp, name)]

    enriched_df = matching.with_names_as_of(
        table(spark, "geographical_location_oid long, moment timestamp", rows),
        "moment",
        locations(spark, [1, 2]),
        table(spark, LOCATION_UPDATES, updates),
    )
    assert_rows_equal(
        enriched_df, [entry for row in rows for entry in lookup_as_of(*row)]
    )


def test_streaming_as_of_join_matches_sql_on_edge_cases(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(matching, "MAX_VERSIONS_TRIED", -1)
    enriched_df = stream_location_refresh(spark, odd_folder)
    assert_matches_sql(enriched_df, STREAM_LOCATION_REFRESH, odd_folder)
