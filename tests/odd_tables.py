"""Generate small synthetic test tables with a high density of edge cases.

Values are sampled from small pools, so ties, duplicates and conflicts are common. The pools include
nulls, 64-bit boundary values and unusual strings, and each is skewed so that one value accounts for
at least a third of the rows.
"""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from camtally import model
from tests.build import LARGEST, SMALLEST, START_SECOND, at, save

SECONDS_PER_DAY = 86_400

KNOWN_LOCATION_IDS = [1, 2, 3, 0, -4, 2**53 + 1, LARGEST]
LOCATION_IDS = [*KNOWN_LOCATION_IDS, 99, SMALLEST, None]
LOCATION_NAMES = ["Quay", "quay", "", " Mill ", "Åsen", "x" * 501, None]
CAMERA_IDS = [10, 11, 12, 2**53 + 1, SMALLEST, None]
ITEMS = [
    *(
        "car",
        "Car",
        "cart",
        "cat",
        "bus",
        "dog",
        "traffic light",
        "Traffic-Light",
        "trafficlight",
    ),
    *("", " ", "null", 'say "hi"\\/\n', "café", "café", "～", "\U0001f695", "汽车"),
    *("y" * 5000, "y" * 5001, None),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    4_102_444_799,
    4_102_444_800,
    START_SECOND * 1000,
    SMALLEST,
    LARGEST,
]
CONFIDENCES = [
    0.5,
    0.0,
    0.05,
    0.15,
    0.35,
    0.7,
    0.95,
    1.0,
    -1.0,
    87.0,
    float("nan"),
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    '{"a":',
    '{"a":1} x',
    '{"a":1}{"a":2}',
]
EDGE_CASE_FIELD_VALUES = [None, "7", 7.5, True, [1], {"a": 1}, 2**63, 12]

_EVENTS_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
        "props": pa.string(),
    }
)
_LINEITEM_SCHEMA = pa.schema(
    {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_suppkey": pa.int64(),
        "l_linenumber": pa.int32(),
        "l_quantity": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    }
)
_PART_SCHEMA = pa.schema({"p_partkey": pa.int64(), "p_name": pa.string()})
_SUPPLIER_SCHEMA = pa.schema({"s_suppkey": pa.int64()})


def write_edge_case_tables(folder: Path, rows: int = 1500) -> str:
    """Write each table as two Parquet files. With ``rows=0`` the tables are empty."""
    generator = _RandomRowGenerator(rows)
    days = [datetime(2025, 1, day) for day in (1, 2, 3)] + [None]
    numbers = [1.0, 2.0, -3.5, float("nan"), None]
    part_ids = [*range(9), None]
    pick = generator.pick
    table_specs = {
        "detections": (
            model.DETECTIONS,
            rows,
            lambda _: generator.detection(range(-21, 1)),
        ),
        "locations": (model.LOCATIONS, rows // 30, generator.location),
        "detection_feed": (model.FEED, rows, generator.delivery),
        "detection_messages": (model.MESSAGES, rows // 2, generator.message),
        "detection_reviews": (model.REVIEWS, rows // 3, generator.review),
        "location_updates": (
            model.LOCATION_UPDATES,
            rows // 30,
            lambda n: _make_update_row(n % 40),
        ),
        "location_grants": (model.LOCATION_GRANTS, rows // 50, generator.grant),
        "events": (
            _EVENTS_SCHEMA,
            rows // 5,
            lambda n: (
                n % 3,
                pick(days),
                pick(CAMERA_IDS),
                pick(["a", None]),
                pick(numbers),
                "{}",
            ),
        ),
        "lineitem": (
            _LINEITEM_SCHEMA,
            rows // 2,
            lambda n: (
                n // 3,
                pick(part_ids),
                pick(CAMERA_IDS),
                1,
                pick(numbers),
                pick(days),
            ),
        ),
        "part": (
            _PART_SCHEMA,
            min(rows, 8),
            lambda n: (n, pick(["nut", "bolt", "cog", "pin", None])),
        ),
        "supplier": (_SUPPLIER_SCHEMA, min(rows, 4), lambda n: (CAMERA_IDS[n],)),
        "detection_labels": (
            model.DETECTION_LABELS,
            rows // 3,
            lambda n: generator.review(n)[1:3],
        ),
        "item_catalog": (
            model.ITEM_CATALOG,
            min(rows, 9),
            lambda _: (pick(["car", "bus", None]),),
        ),
    }
    for name, (schema, row_count, make_row) in table_specs.items():
        table_rows = [make_row(index) for index in range(row_count)]
        for file_rows in (table_rows[::2], table_rows[1::2]):
            save(folder / f"{name}.parquet", schema, file_rows)
    return str(folder)


def _make_update_row(update_id: int) -> tuple:
    """Build a location update seeded by its id, so rows with the same id are identical."""
    choice = random.Random(update_id).choice
    timestamp = at(
        choice(
            [
                -30 * SECONDS_PER_DAY,
                -2 * SECONDS_PER_DAY,
                0,
                600,
                SECONDS_PER_DAY,
                2 * SECONDS_PER_DAY + 3600,
                30 * SECONDS_PER_DAY,
            ]
        )
    )
    is_removal = choice([True, False, False])
    return (
        update_id,
        choice([1, 2, 0, 99, LARGEST]),
        choice(LOCATION_NAMES),
        is_removal,
        timestamp,
    )


class _RandomRowGenerator:
    def __init__(self, rows: int):
        self._random = random.Random(5)
        self._ids = [77, SMALLEST, LARGEST, *range(-20, rows // 2)]

    def pick(self, pool):
        """Return the first value with probability 1/3, otherwise sample uniformly from the pool."""
        return pool[0] if self._random.random() < 1 / 3 else self._random.choice(pool)

    def second(self, days: range) -> int:
        """Return seconds since the start, clustered at day, hour and retry window boundaries."""
        choice = self._random.choice
        return (
            choice(days) * SECONDS_PER_DAY
            + choice([0, 600, 3600, 40_000])
            + choice(range(-3, 4))
        )

    def detection(self, days: range) -> tuple:
        is_edge_case = self._random.random() < 0.15
        timestamp = (
            self._random.choice(EDGE_CASE_TIMESTAMPS)
            if is_edge_case
            else START_SECOND + self.second(days)
        )
        return (
            *map(self.pick, (LOCATION_IDS, CAMERA_IDS, self._ids, ITEMS)),
            timestamp,
        )

    def arrival(self) -> datetime:
        return at(self.second(range(-1, 4)) + self.pick([0, 0.25, 0.999999]))

    def location(self, _index: int) -> tuple:
        return (self.pick([*KNOWN_LOCATION_IDS, 5, None]), self.pick(LOCATION_NAMES))

    def grant(self, _index: int) -> tuple:
        return (self.pick([1, 2, 3, LARGEST]), self.pick(LOCATION_IDS))

    def delivery(self, index: int) -> tuple:
        shuffled_id = index * 7919 % 10_007
        return (
            shuffled_id,
            self.arrival(),
            *self.detection(range(-1, 4)),
            self.pick(CONFIDENCES),
        )

    def review(self, index: int) -> tuple:
        return (
            index,
            self.pick(self._ids),
            self.pick(ITEMS),
            at(self.second(range(1, 5))),
        )

    def message(self, index: int) -> tuple:
        shard = self.pick([0, 1, -2])
        offset = (index + index // 7) * (2**40 if shard == -2 else 1) - 100
        fields = dict(zip(model.DETECTION_COLUMNS, self.detection(range(5, 7))))
        if self._random.random() < 0.4:
            field_name = self._random.choice(
                [*fields, "confidence", "Item_Name", "box", ""]
            )
            fields[field_name] = self._random.choice(EDGE_CASE_FIELD_VALUES)
        shuffled_fields = dict(self._random.sample(sorted(fields.items()), len(fields)))
        payload = json.dumps(
            shuffled_fields, ensure_ascii=index % 2 == 0, indent=self.pick([None, 1])
        )
        if self._random.random() < 0.1:
            payload = self._random.choice([*MALFORMED_PAYLOADS, payload[:-1]])
        return (shard, offset, self.arrival(), payload)
