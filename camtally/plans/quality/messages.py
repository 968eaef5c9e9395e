"""Payload decoding, schema drift checks and offset gap detection for the raw event log."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from camtally.functions.text import parse_json_object, json_type
from camtally.model import (
    ARRIVED_AT,
    CONFIDENCE,
    DETECTION_COLUMNS,
    DETECTIONS,
    ITEM,
    MAX_LENGTHS,
    OFFSET,
    PAYLOAD,
    SHARD,
    build_schema,
)
from camtally.operators.sequences import find_missing_ranges
from camtally.session import overridden
from camtally.sources.workspace import materialize

REASON = "reason"

# Spark coerces any JSON value to a string, so parse the item name as a variant to keep its type.
_TYPED_FIELDS = build_schema(
    {field.name: field.dataType for field in DETECTIONS}
    | {ITEM: VariantType(), CONFIDENCE: VariantType()}
)
_FIELDS_AS_TEXT = build_schema(dict.fromkeys(DETECTION_COLUMNS, StringType()))
_ANY_FIELDS = MapType(StringType(), VariantType())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the five detection columns, ``confidence`` and ``reason`` to batch or streaming messages.

    ``reason`` is null for a valid message, and the decoded columns are only meaningful in that
    case. Otherwise it holds the first validation error:

    * ``not_object``: the payload is not exactly one well-formed JSON object;
    * ``missing_field``: a detection field is missing or null (names are case-sensitive);
    * ``wrong_type``: the item name is not a string, or another field is not a plain 64-bit integer;
    * ``too_long``: the item name exceeds its maximum length.
    """
    typed, raw = F.col("_typed"), F.col("_raw")
    decoded_cols = {name: typed[name] for name in DETECTION_COLUMNS} | {
        ITEM: _cast_if_json_type(typed[ITEM], "string", "string"),
        CONFIDENCE: _cast_if_json_type(typed[CONFIDENCE], "number", "double"),
    }
    is_malformed = _any_null(map(F.col, DETECTION_COLUMNS))
    reason = (
        F.when(~is_malformed, F.when(F.length(ITEM) > MAX_LENGTHS[ITEM], "too_long"))
        .when(raw.isNull(), "not_object")
        .when(_any_null(raw[name] for name in DETECTION_COLUMNS), "missing_field")
        .otherwise("wrong_type")
    )
    # Only malformed payloads are parsed again, to classify the error. Unlike a projection, the
    # final generator stops predicate pushdown from duplicating the parsing in downstream filters.
    return (
        messages.withColumn("_typed", parse_json_object(PAYLOAD, _TYPED_FIELDS))
        .withColumns(decoded_cols)
        .withColumn(
            "_raw", F.when(is_malformed, parse_json_object(PAYLOAD, _FIELDS_AS_TEXT))
        )
        .select(
            *messages.columns,
            F.inline(F.array(F.struct(*decoded_cols, reason.alias(REASON))))
        )
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the shard, offset, reason and payload of each message that fails schema validation."""
    rejected = decode_messages(messages).filter(F.col(REASON).isNotNull())
    return rejected.select(SHARD, OFFSET, REASON, PAYLOAD)


def field_drift(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last arrival per top-level field and JSON type.

    A duplicate key within a payload is counted once, using its first value.
    """
    fields = F.col("members")
    field_name = F.col("field_name")
    report = (
        messages.select(
            ARRIVED_AT, parse_json_object(PAYLOAD, _ANY_FIELDS).alias("members")
        )
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys(fields))))
        .groupBy(field_name, json_type(fields[field_name]).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min(ARRIVED_AT).alias("first_seen"),
            F.max(ARRIVED_AT).alias("last_seen"),
        )
        .withColumn("is_declared", field_name.isin(*DETECTION_COLUMNS))
    )
    # Without this setting, a duplicate key in a nested object would exclude the whole payload.
    with overridden(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(report, "field-drift")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each shard's first and last message."""
    gap_size = F.col("last_missing") - F.col("first_missing") + 1
    return find_missing_ranges(messages, [SHARD], OFFSET).withColumn(
        "missing_count", gap_size
    )


def _cast_if_json_type(
    value: Column, expected_json_type: str, spark_type: str
) -> Column:
    return F.when(json_type(value) == expected_json_type, value.try_cast(spark_type))


def _any_null(values: Iterable[Column]) -> Column:
    return reduce(or_, (value.isNull() for value in values))
