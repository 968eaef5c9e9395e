"""Tests for event log decoding. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
from collections import Counter

from camtally.model import DETECTION_COLUMNS, MESSAGES
from camtally.plans.quality.messages import decode_messages, field_drift
from camtally.sources.event_log import as_messages
from camtally.sources.tables import check_columns
from tests.build import LARGEST, SMALLEST, at, table
from tests.compare import assert_rows_equal


def payload(**raw_values):
    """Build a payload from valid defaults. Pass raw JSON to set a field, or None to omit it."""
    defaults = {
        "detection_oid": "1",
        "geographical_location_oid": "2",
        "video_camera_oid": "3",
        "timestamp_detected": "4",
        "item_name": '"car"',
    }
    fields = (
        f'"{name}":{text}' for name, text in (defaults | raw_values).items() if text
    )
    return "{" + ",".join(fields) + "}"


VALID_PAYLOAD = payload()
PAYLOADS = {
    None: [
        f" \n{VALID_PAYLOAD}\t",
        payload(detection_oid=str(SMALLEST), video_camera_oid=str(LARGEST)),
        payload(timestamp_detected="-0", item_name='""'),
        payload(item_name='"' + "\\ud83d\\ude95" * 5000 + '"'),
        payload(box='{"a":[1,{"a":1,"a":2}]}', fault='"x"', parts="1", seal="[]"),
        payload(confidence='"high"'),
    ],
    "not_object": [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '""',
            '"text"',
            "true",
            "[]",
            f"[{VALID_PAYLOAD}]",
        ),
        *(
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:-3],
            f"{VALID_PAYLOAD} x",
            f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        ),
        *(
            f"{VALID_PAYLOAD},",
            f"{VALID_PAYLOAD}]}}",
            f'{VALID_PAYLOAD}],"parts":[{VALID_PAYLOAD}',
            f"{VALID_PAYLOAD[:-1]},}}",
        ),
        *(
            VALID_PAYLOAD.replace('"', "'"),
            f"\ufeff{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD} // note",
        ),
        *(
            payload(item_name='"a\nb"'),
            payload(item_name='"a\\x"'),
            payload(box='"a\\x"'),
        ),
        *(payload(detection_oid="01"), payload(detection_oid="+1"), payload(box="NaN")),
        payload(item_name='"a\\x', box="1"),
    ],
    "missing_field": [
        "{}",
        payload(item_name=None),
        payload(item_name=None, Item_Name='"car"'),
        payload(detection_oid="null", video_camera_oid='"3"'),
    ],
    "wrong_type": [
        *(
            payload(detection_oid=text)
            for text in ('"1"', "1.0", "1e2", "true", "[1]", "{}")
        ),
        *(
            payload(video_camera_oid=str(number))
            for number in (LARGEST + 1, SMALLEST - 1, 10**50)
        ),
        *(payload(item_name=text) for text in ("5", "false", '["car"]')),
    ],
    "too_long": [payload(item_name='"' + "é" * 5001 + '"')],
}


def messages(spark, payloads):
    return table(
        spark,
        MESSAGES,
        [(0, offset, at(offset), text) for offset, text in enumerate(payloads)],
    )


def test_reports_first_validation_error_per_payload(spark):
    expected = [
        (text, reason) for reason, payloads in PAYLOADS.items() for text in payloads
    ]
    decoded_df = decode_messages(messages(spark, [text for text, _ in expected]))
    assert_rows_equal(decoded_df.select("payload", "reason"), expected)


def generate_mutated_payloads(count):
    """Yield payloads with one to three random edits, each with its parsed JSON object or None."""
    rng = random.Random(1)
    nested_payload = payload(
        item_name=r'"a\né"', confidence="0.5e-1", box='{"x":[1,true,null,"y"]}'
    )
    tokens = [*'{}[]":,\\ \t\n\x00-+.0eE/', "", "", "", "null", '""', "9" * 20]
    for _ in range(count):
        text = rng.choice([VALID_PAYLOAD, nested_payload])
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = text[:index] + rng.choice(tokens) + text[index + rng.randrange(2) :]
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        yield text, parsed if isinstance(parsed, dict) else None


def first_validation_error(parsed):
    if parsed is None:
        return "not_object"
    values = {name: parsed.get(name) for name in DETECTION_COLUMNS}
    if None in values.values():
        return "missing_field"
    is_string_name = isinstance(values.pop("item_name"), str)
    are_valid_longs = all(
        type(n) is int and SMALLEST <= n <= LARGEST for n in values.values()
    )
    return None if is_string_name and are_valid_longs else "wrong_type"


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    cases = list(generate_mutated_payloads(30_000))
    messages_df = messages(spark, [text for text, _ in cases])
    expected = [(text, first_validation_error(parsed)) for text, parsed in cases]
    assert_rows_equal(
        decode_messages(messages_df).select("payload", "reason"), expected
    )

    field_counts = Counter(name for _, parsed in cases for name in parsed or ())
    assert_rows_equal(
        field_drift(messages_df).groupBy("field_name").sum("message_count"),
        field_counts.items(),
    )


def test_values_are_decoded_exactly(spark):
    scores = {
        "0.1": 0.1,
        "87": 87.0,
        "25e-2": 0.25,
        '"0.5"': None,
        "true": None,
        "null": None,
    }
    name = r'" caf\u00e9\n\/\" "'
    payloads = [
        payload(detection_oid=str(LARGEST), item_name=name, confidence=s)
        for s in scores
    ]
    decoded_df = decode_messages(messages(spark, payloads))
    assert_rows_equal(
        decoded_df.select("detection_oid", "item_name", "confidence"),
        [(LARGEST, ' café\n/" ', score) for score in scores.values()],
    )


def test_field_drift_lists_top_level_fields_and_counts_duplicate_keys_once(spark):
    payloads = [
        '{"a":1,"a":2,"b":{"c":1,"c":2}}',
        '{"a":1.5,"A":null,"":[]}',
        '{"a":1} x',
        "{}",
    ]
    assert_rows_equal(
        field_drift(messages(spark, payloads)).drop("is_declared"),
        [
            ("a", "number", 2, at(0), at(1)),
            ("b", "object", 1, at(0), at(0)),
            ("A", "null", 1, at(1), at(1)),
            ("", "array", 1, at(1), at(1)),
        ],
    )


def test_converts_kafka_records_to_log_messages(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    values = [VALID_PAYLOAD.encode(), b"\xff", None]
    records_df = table(
        spark,
        schema,
        [(None, value, 2, offset, at(offset)) for offset, value in enumerate(values)],
    )
    assert_rows_equal(
        check_columns(as_messages(records_df), MESSAGES, "log"),
        [(2, 0, at(0), VALID_PAYLOAD), (2, 1, at(1), "\ufffd"), (2, 2, at(2), None)],
    )
