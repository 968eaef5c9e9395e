"""Column names and schemas of the tables that the library reads."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION = "geographical_location_oid"
LOCATION_NAME = "geographical_location"
CAMERA = "video_camera_oid"
DETECTION = "detection_oid"
ITEM = "item_name"
DETECTED_AT = "timestamp_detected"

DELIVERY = "delivery_id"
ARRIVED_AT = "arrived_at"
CONFIDENCE = "confidence"

SHARD = "log_shard"
OFFSET = "log_offset"
PAYLOAD = "payload"

TRUE_ITEM = "true_item_name"
REVIEWED_AT = "reviewed_at"
STAFF = "staff_oid"

EVENT_DATE = "event_date"
ITEM_COUNT = "item_count"
ITEM_RANK = "item_rank"
DELTA = "delta"


def build_schema(*parts: StructType | dict[str, DataType]) -> StructType:
    """Concatenate schemas and name-to-type mappings into one schema."""
    fields = []
    for part in parts:
        if isinstance(part, StructType):
            fields += part.fields
        else:
            fields += [StructField(name, data_type) for name, data_type in part.items()]
    return StructType(fields)


DETECTIONS = build_schema(
    {
        LOCATION: LongType(),
        CAMERA: LongType(),
        DETECTION: LongType(),
        ITEM: StringType(),
        DETECTED_AT: LongType(),
    }
)
LOCATIONS = build_schema({LOCATION: LongType(), LOCATION_NAME: StringType()})
FEED = build_schema(
    {DELIVERY: LongType(), ARRIVED_AT: TimestampType()},
    DETECTIONS,
    {CONFIDENCE: DoubleType()},
)
LOG_POSITION = build_schema(
    {SHARD: LongType(), OFFSET: LongType(), ARRIVED_AT: TimestampType()}
)
MESSAGES = build_schema(LOG_POSITION, {PAYLOAD: StringType()})
REVIEWS = build_schema(
    {
        "review_id": LongType(),
        DETECTION: LongType(),
        TRUE_ITEM: StringType(),
        REVIEWED_AT: TimestampType(),
    }
)
DETECTION_LABELS = build_schema({DETECTION: LongType(), ITEM: StringType()})
ITEM_CATALOG = build_schema({ITEM: StringType()})
LOCATION_UPDATES = build_schema(
    {"update_id": LongType()},
    LOCATIONS,
    {"is_removed": BooleanType(), "effective_at": TimestampType()},
)
LOCATION_GRANTS = build_schema({STAFF: LongType(), LOCATION: LongType()})
NAMED_DETECTIONS = build_schema(
    DETECTIONS, {LOCATION_NAME: StringType(), ARRIVED_AT: TimestampType()}
)
ITEM_COUNTS = build_schema(
    {LOCATION: LongType(), ITEM: StringType(), ITEM_COUNT: LongType()}
)
RANKING = build_schema(
    {
        LOCATION: LongType(),
        ITEM_RANK: IntegerType(),
        ITEM: StringType(),
        ITEM_COUNT: LongType(),
    }
)

DETECTION_COLUMNS = tuple(DETECTIONS.names)
# Arrival order is defined by whichever of these columns are present.
ARRIVAL_ORDER = (ARRIVED_AT, DELIVERY, SHARD, OFFSET)

# Declared maximum lengths of the string columns, in code points. Parquet does not enforce them.
MAX_LENGTHS = {ITEM: 5000, LOCATION_NAME: 500}
