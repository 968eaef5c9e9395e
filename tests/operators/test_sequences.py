import random
from itertools import pairwise

import pytest

from camtally.operators.sequences import (
    as_of_join,
    find_missing_ranges,
    running_sums,
    with_previous,
)
from tests.build import LARGEST, SMALLEST, table
from tests.compare import assert_rows_equal

SCHEMA = "key long, position long, value long"
KEYS = (1, 2)


def generate_positions(seed):
    """Return sorted positions clustered around powers of two, the operators' block boundaries."""
    rng = random.Random(seed)
    boundaries = [
        0,
        *(sign * 2**bits for bits in (6, 14, 15, 22, 43, 50) for sign in (1, -1)),
    ]
    positions = {
        boundary + offset
        for boundary in boundaries
        for offset in range(-4, 5)
        if rng.random() < 0.5
    }
    return sorted({SMALLEST, SMALLEST + 2, LARGEST - 1, LARGEST, *positions})


ROWS = [
    (key, position, n)
    for key in KEYS
    for n, position in enumerate(generate_positions(key))
]


@pytest.mark.parametrize("reach", [1, 2, 20_000])
def test_with_previous_looks_back_across_block_boundaries(spark, reach):
    def get_previous_value(key, position):
        candidates = [
            value
            for k, p, value in ROWS
            if k == key and position - reach <= p < position
        ]
        return candidates[-1] if candidates else None

    actual = with_previous(
        table(spark, SCHEMA, ROWS), ["key"], "position", reach, "value", "before"
    )
    assert_rows_equal(actual, [(*row, get_previous_value(*row[:2])) for row in ROWS])


def test_running_sums_accumulate_across_block_boundaries(spark):
    def compute_running_sum(key, position):
        return sum(value for k, p, value in ROWS if k == key and p <= position)

    actual = running_sums(
        table(spark, SCHEMA, ROWS), ["key"], "position", {"total": "value"}
    )
    assert_rows_equal(actual, [(*row, compute_running_sum(*row[:2])) for row in ROWS])


def test_as_of_join_returns_latest_value_with_unbounded_lookback(spark):
    history = [
        *ROWS[3::4],
        (1, 0, 900),
        (1, 0, 901),
        (1, 1, None),
        (None, 0, 5),
        (2, None, 6),
    ]
    lookups = [
        (key, position)
        for key in (*KEYS, 3, None)
        for position in (*generate_positions(9), 1, None)
    ]

    def get_latest_value(key, position):
        if key is None or position is None:
            return None
        candidates = [
            (p, value) for k, p, value in history if k == key and None not in (p, value)
        ]
        return max(
            (entry for entry in candidates if entry[0] <= position), default=(0, None)
        )[1]

    df = table(spark, "key long, position long", lookups * 2)
    actual = as_of_join(df, table(spark, SCHEMA, history), ["key"], "position", "value")
    assert_rows_equal(actual, [(*row, get_latest_value(*row)) for row in lookups * 2])


def test_find_missing_ranges_returns_gaps_between_adjacent_positions(spark):
    positions_by_key = {
        1: generate_positions(1),
        2: [*range(-70, 200), *range(201, 256), 320],
        3: [8],
        4: [4, 5],
    }
    rows = [
        (key, position)
        for key, positions in positions_by_key.items()
        for position in (*positions, positions[0], None)
    ]
    gaps = find_missing_ranges(
        table(spark, "key long, position long", rows), ["key"], "position"
    )
    adjacent_pairs = [
        (key, *pair)
        for key, positions in positions_by_key.items()
        for pair in pairwise(positions)
    ]
    assert_rows_equal(
        gaps,
        [
            (key, low + 1, high - 1)
            for key, low, high in adjacent_pairs
            if high - low > 1
        ],
    )
