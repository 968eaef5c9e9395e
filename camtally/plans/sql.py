"""DuckDB SQL fragments for business rules shared across queries."""

DETECTION_COLUMNS = "geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected"
IS_DATED = "timestamp_detected BETWEEN 0 AND 4102444799"
EVENT_DATE = f"""
    CASE WHEN {IS_DATED} THEN DATE '1970-01-01' + (timestamp_detected // 86400)::INT END
"""
ARRIVAL_SECOND = "floor(epoch_us(arrived_at) / 1000000)::BIGINT"


def unique_detections(table: str = "detections") -> str:
    """Return SQL that deduplicates a table or subquery, keeping each detection's earliest row."""
    return f"""(
        SELECT {DETECTION_COLUMNS} FROM {table}
        QUALIFY row_number() OVER (
            PARTITION BY detection_oid
            ORDER BY timestamp_detected, geographical_location_oid, video_camera_oid, item_name
        ) = 1
    )"""


DEDUPLICATED_DELIVERIES = """(
    SELECT * FROM detection_feed
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid ORDER BY timestamp_detected, arrived_at, delivery_id
    ) = 1
)"""

LOCATION_NAMES = """(
    SELECT geographical_location_oid, min(geographical_location) AS geographical_location
    FROM locations WHERE geographical_location_oid IS NOT NULL GROUP BY ALL
)"""

IS_KNOWN = """
    coalesce(geographical_location_oid IN (SELECT geographical_location_oid FROM locations), false)
"""


def rankable(table: str) -> str:
    """Return SQL that selects rows with a non-null item name and a known location."""
    return f"(SELECT * FROM {table} WHERE item_name IS NOT NULL AND {IS_KNOWN})"


def ranked_items(table: str, key: str = "geographical_location_oid") -> str:
    """Return SQL that counts and ranks all items per key."""
    return f"""(
        SELECT {key},
               row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, item_name)::INT
                   AS item_rank,
               item_name,
               count(*) AS item_count
        FROM {table} GROUP BY {key}, item_name
    )"""


UNIQUE = unique_detections()
RANKABLE = rankable(UNIQUE)
RANKED = ranked_items(RANKABLE)
