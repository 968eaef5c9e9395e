"""DuckDB reference SQL that computes the streaming queries' final tables from the stored events."""

from camtally.plans.quality.sql import DECODED_MESSAGES
from camtally.plans.sql import (
    ARRIVAL_SECOND,
    DETECTION_COLUMNS,
    EVENT_DATE,
    IS_DATED,
    LOCATION_NAMES,
    DEDUPLICATED_DELIVERIES,
    rankable,
    ranked_items,
)

_FIRST_DELIVERIES = """(
    SELECT * FROM detection_feed
    QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY arrived_at, delivery_id) = 1
)"""

STREAM_DASHBOARD_JOB = f"""
    SELECT {DETECTION_COLUMNS}, geographical_location, arrived_at
    FROM (
        SELECT * FROM {DECODED_MESSAGES} WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY detection_oid ORDER BY arrived_at, log_shard, log_offset
        ) = 1
    )
    JOIN {LOCATION_NAMES} USING (geographical_location_oid)
"""

STREAM_MESSAGE_INGEST = f"""
    SELECT log_shard, log_offset, arrived_at, {DETECTION_COLUMNS}, confidence
    FROM {DECODED_MESSAGES} WHERE reason IS NULL
"""

STREAM_LATE_ROWS = f"""
    SELECT delivery_id, detection_oid, video_camera_oid,
           CASE WHEN delay_seconds IS NULL THEN 'undated'
                WHEN delay_seconds > 600 THEN 'late'
                WHEN delay_seconds < -600 THEN 'future' END AS reason,
           delay_seconds
    FROM (
        SELECT *, CASE WHEN {IS_DATED} THEN {ARRIVAL_SECOND} - timestamp_detected END
            AS delay_seconds
        FROM detection_feed
    )
    WHERE reason IS NOT NULL
"""

STREAM_ARCHIVE_RAW = f"SELECT *, {EVENT_DATE} AS event_date FROM detection_feed"

STREAM_ARCHIVE_JOINED = f"""
    SELECT {DETECTION_COLUMNS}, geographical_location, arrived_at, {EVENT_DATE} AS event_date
    FROM {_FIRST_DELIVERIES} JOIN {LOCATION_NAMES} USING (geographical_location_oid)
"""

STREAM_LOCATION_REFRESH = f"""
    SELECT detection_oid, arrived_at, delivery.geographical_location_oid, item_name,
           if(update_id IS NULL, listed.geographical_location, change.geographical_location)
               AS geographical_location
    FROM {_FIRST_DELIVERIES} delivery
    LEFT JOIN {LOCATION_NAMES} listed
      ON listed.geographical_location_oid = delivery.geographical_location_oid
    LEFT JOIN location_updates change
      ON change.geographical_location_oid = delivery.geographical_location_oid
     AND effective_at <= arrived_at
    QUALIFY row_number() OVER (
                PARTITION BY detection_oid ORDER BY effective_at DESC, update_id DESC
            ) = 1
        AND coalesce(NOT is_removed, listed.geographical_location_oid IS NOT NULL)
"""

STREAM_COUNT_CHANGES = """
    WITH standing_in_turn AS (
        SELECT * FROM detection_feed
        WINDOW earlier AS (
            PARTITION BY detection_oid ORDER BY arrived_at, delivery_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER earlier = 0 OR coalesce(
            timestamp_detected < min(timestamp_detected) OVER earlier,
            timestamp_detected IS NOT NULL
        )
    )
    SELECT delivery_id, 1 AS delta, detection_oid, geographical_location_oid, item_name
    FROM standing_in_turn
    UNION ALL
    SELECT lead(delivery_id) OVER (PARTITION BY detection_oid ORDER BY arrived_at, delivery_id)
               AS successor,
           -1, detection_oid, geographical_location_oid, item_name
    FROM standing_in_turn QUALIFY successor IS NOT NULL
"""

STREAM_RETRACTING_COUNTS = f"""
    SELECT geographical_location_oid, item_name, count(*) AS item_count
    FROM {DEDUPLICATED_DELIVERIES} GROUP BY ALL
"""

STREAM_TOP_ITEMS = f"""
    SELECT * FROM {ranked_items(rankable(DEDUPLICATED_DELIVERIES))} WHERE item_rank <= 10
"""

STREAM_LEADER_CHANGES = f"""
    WITH hourly AS (
        SELECT geographical_location_oid, date_trunc('hour', arrived_at) AS hour_start, item_name,
               count(*) AS arrivals
        FROM {rankable(_FIRST_DELIVERIES)} GROUP BY ALL
    ), leaders AS (
        SELECT geographical_location_oid, hours.hour_start, item_name,
               sum(arrivals)::BIGINT AS item_count
        FROM (SELECT DISTINCT geographical_location_oid, hour_start FROM hourly) hours
        JOIN hourly USING (geographical_location_oid)
        WHERE hourly.hour_start <= hours.hour_start
        GROUP BY geographical_location_oid, hours.hour_start, item_name
        QUALIFY row_number() OVER (
            PARTITION BY geographical_location_oid, hours.hour_start
            ORDER BY item_count DESC, item_name
        ) = 1
    )
    SELECT *, lag(item_name) OVER (PARTITION BY geographical_location_oid ORDER BY hour_start)
        AS previous_item_name
    FROM leaders QUALIFY item_name IS DISTINCT FROM previous_item_name
"""
