"""Reference DuckDB SQL for the data quality queries."""

from camtally.model import DETECTION_COLUMNS, LOCATIONS
from camtally.plans.sql import (
    ARRIVAL_SECOND,
    EVENT_DATE,
    IS_DATED,
    IS_KNOWN,
    RANKED,
    UNIQUE,
    rankable,
    ranked_items,
    unique_detections,
)

_TOO_LONG = {
    "item_name": "length(item_name) > 5000",
    "geographical_location": "length(geographical_location) > 500",
}
INPUT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           count(*) FILTER ({_TOO_LONG.get(column, "false")}) AS too_long_count
    FROM {table}
    """
    for table, columns in (
        ("detections", DETECTION_COLUMNS),
        ("locations", LOCATIONS.names),
    )
    for column in columns
)

ROW_ACCOUNTING = f"""
    WITH fates AS (
        SELECT geographical_location_oid,
               CASE WHEN row_number() OVER (
                        PARTITION BY detection_oid
                        ORDER BY timestamp_detected, geographical_location_oid, video_camera_oid,
                                 item_name
                    ) > 1 THEN 'duplicate'
                    WHEN NOT {IS_KNOWN} THEN 'unknown location'
                    WHEN item_name IS NULL THEN 'no item'
                    WHEN item_rank <= 10 THEN 'ranked'
                    ELSE 'below cut' END AS fate
        FROM detections LEFT JOIN {RANKED} USING (geographical_location_oid, item_name)
    )
    SELECT geographical_location_oid, count(*) AS input_rows,
           count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
           count(*) FILTER (fate = 'unknown location') AS unknown_location_rows,
           count(*) FILTER (fate = 'no item') AS no_item_rows,
           count(*) FILTER (fate = 'ranked') AS ranked_rows,
           count(*) FILTER (fate = 'below cut') AS below_cut_rows
    FROM fates GROUP BY ALL
"""

CAMERA_DUPLICATE_RATES = """
    SELECT video_camera_oid, sum(copies)::BIGINT AS row_count, count(*) AS detection_count,
           count(*) FILTER (copies > 1) AS repeated_count, max(copies) AS max_copies,
           repeated_count / detection_count AS duplicate_rate
    FROM (SELECT video_camera_oid, detection_oid, count(*) AS copies FROM detections GROUP BY ALL)
    GROUP BY video_camera_oid
"""

CAMERA_CLOCK_OFFSETS = f"""
    SELECT video_camera_oid, sum(deliveries)::BIGINT AS delivery_count,
           first(delay ORDER BY deliveries DESC, abs(delay), delay) AS usual_delay,
           abs(usual_delay) > 60 AS is_off
    FROM (
        SELECT video_camera_oid, {ARRIVAL_SECOND} - timestamp_detected AS delay,
               count(*) AS deliveries
        FROM detection_feed WHERE video_camera_oid IS NOT NULL AND {IS_DATED} GROUP BY ALL
    )
    GROUP BY video_camera_oid
"""

CONFLICTING_DUPLICATES = """
    SELECT detection_oid, count(*) AS copy_count, count(DISTINCT detections) AS version_count,
           count(DISTINCT [geographical_location_oid]) > 1 AS location_differs,
           count(DISTINCT [video_camera_oid]) > 1 AS camera_differs,
           count(DISTINCT [item_name]) > 1 AS item_differs,
           count(DISTINCT [timestamp_detected]) > 1 AS timestamp_differs
    FROM detections GROUP BY detection_oid HAVING version_count > 1
"""

DUPLICATE_RANK_IMPACT = f"""
    SELECT geographical_location_oid, item_name,
           raw.item_rank AS raw_rank, clean.item_rank AS clean_rank,
           raw.item_count AS raw_count, coalesce(clean.item_count, 0) AS clean_count
    FROM {ranked_items(rankable("detections"))} raw
    LEFT JOIN {RANKED} clean USING (geographical_location_oid, item_name)
    WHERE (raw_rank <= 10 OR clean_rank <= 10) AND raw_rank IS DISTINCT FROM clean_rank
"""

FEED_RECONCILIATION = f"""
    WITH matched AS (
        SELECT CASE WHEN feed.detection_oid IS NULL THEN 'batch_only'
                    WHEN batch.detection_oid IS NULL THEN 'feed_only'
                    WHEN batch IS NOT DISTINCT FROM feed THEN 'same'
                    ELSE 'different' END AS status,
               if(status = 'feed_only', feed.timestamp_detected, batch.timestamp_detected)
                   AS timestamp_detected
        FROM {UNIQUE} batch
        FULL JOIN {unique_detections("detection_feed")} feed
          ON batch.detection_oid = feed.detection_oid
    )
    SELECT {EVENT_DATE} AS event_date, status, count(*) AS detection_count
    FROM matched GROUP BY ALL
"""

# DuckDB also accepts NaN and trailing commas in JSON. The decoder's own tests cover those.
_JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END
        AS object
    FROM detection_messages
)"""
_INTEGER_FIELDS = [name for name in DETECTION_COLUMNS if name != "item_name"]
_INTEGERS = ", ".join(f"""
    CASE WHEN json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(object ->> '$.{name}' AS BIGINT) END AS {name}
    """ for name in _INTEGER_FIELDS)
_HAS_MISSING_FIELD = " OR ".join(
    f"(object ->> '$.{name}') IS NULL" for name in DETECTION_COLUMNS
)
_HAS_NULL_VALUE = " OR ".join(f"{name} IS NULL" for name in DETECTION_COLUMNS)
DECODED_MESSAGES = f"""(
    SELECT log_shard, log_offset, arrived_at, payload, {_INTEGERS},
           CASE WHEN json_type(object, '$.item_name') = 'VARCHAR'
                THEN object ->> '$.item_name' END AS item_name,
           CASE WHEN json_type(object, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (object ->> '$.confidence')::DOUBLE END AS confidence,
           CASE WHEN object IS NULL THEN 'not_object'
                WHEN {_HAS_MISSING_FIELD} THEN 'missing_field'
                WHEN {_HAS_NULL_VALUE} THEN 'wrong_type'
                WHEN length(item_name) > 5000 THEN 'too_long' END AS reason
    FROM {_JSON_OBJECTS}
)"""

MESSAGE_REJECTS = f"""
    SELECT log_shard, log_offset, reason, payload FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_DRIFT = f"""
    SELECT member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type,
           count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           member.key IN {DETECTION_COLUMNS} AS is_declared
    FROM {_JSON_OBJECTS} message, LATERAL json_each(message.object) member
    GROUP BY ALL
"""

LOG_OFFSET_GAPS = """
    SELECT log_shard, earlier + 1 AS first_missing, log_offset - 1 AS last_missing,
           log_offset - earlier - 1 AS missing_count
    FROM (
        SELECT *, lag(log_offset) OVER (PARTITION BY log_shard ORDER BY log_offset) AS earlier
        FROM detection_messages
    )
    WHERE missing_count > 0
"""

ITEM_NAME_VARIANTS = """
    WITH names AS (
        SELECT item_name,
               translate(item_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -_', 'abcdefghijklmnopqrstuvwxyz')
                   AS folded_name,
               count(*) AS row_count
        FROM detections WHERE item_name IS NOT NULL GROUP BY ALL
    )
    SELECT *,
           first(item_name) OVER (PARTITION BY folded_name ORDER BY row_count DESC, item_name)
               AS usual_name
    FROM names QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
"""
