"""Reference DuckDB SQL for the ranking queries."""

from camtally.plans.sql import (
    DETECTION_COLUMNS,
    EVENT_DATE,
    IS_DATED,
    LOCATION_NAMES,
    RANKABLE,
    RANKED,
    UNIQUE,
    rankable,
    ranked_items,
    unique_detections,
)

TOP_ITEMS_JOB = f"SELECT * EXCLUDE (item_count) FROM {RANKED} WHERE item_rank <= 10"

TOP_ITEMS_PREVIEW = f"""
    SELECT * EXCLUDE (item_count) FROM {RANKED} WHERE item_rank <= 5
    ORDER BY geographical_location_oid, item_rank LIMIT 50
"""

DEDUP_EARLIEST = f"SELECT * FROM {UNIQUE}"
DETECTIONS_LOCALLY_SORTED_EXPORT = DEDUP_EARLIEST

LOCATION_ITEM_COUNTS = f"SELECT * EXCLUDE (item_rank) FROM {RANKED}"

TOP_ITEMS_LISTS = f"""
    SELECT geographical_location_oid,
           list(struct_pack(item_name, item_count) ORDER BY item_rank) AS ranked_items
    FROM {RANKED} WHERE item_rank <= 10 GROUP BY ALL
"""

TOP_ITEMS_REPORT = f"""
    SELECT geographical_location_oid, geographical_location, item_rank, item_name, item_count,
           item_count / sum(item_count) OVER (PARTITION BY geographical_location_oid) AS item_share,
           count(*) OVER (PARTITION BY geographical_location_oid, item_count) > 1 AS is_tied
    FROM {RANKED} JOIN {LOCATION_NAMES} USING (geographical_location_oid)
    QUALIFY item_rank <= 10
"""

TOP_ITEMS_OVERALL = f"""
    SELECT row_number() OVER (ORDER BY item_count DESC, item_name)::INT AS item_rank, *
    FROM (
        SELECT item_name, sum(item_count)::BIGINT AS item_count, count(*) AS location_count,
               count(*) FILTER (item_rank = 1) AS first_place_count
        FROM {RANKED} GROUP BY ALL
    )
    QUALIFY item_rank <= 100
"""

TOP_ITEMS_PER_CAMERA = f"""
    SELECT * FROM {ranked_items(RANKABLE, "geographical_location_oid, video_camera_oid")}
    WHERE item_rank <= 5 AND video_camera_oid IS NOT NULL
"""

TOP_LOCATIONS_PER_ITEM = f"""
    SELECT item_name,
           row_number() OVER (
               PARTITION BY item_name ORDER BY item_count DESC, geographical_location_oid
           )::INT AS location_rank,
           geographical_location_oid, geographical_location, item_count
    FROM {RANKED} JOIN {LOCATION_NAMES} USING (geographical_location_oid)
    QUALIFY location_rank <= 5
"""

_VISIBLE = f"""(
    SELECT * FROM {RANKABLE}
    JOIN (SELECT DISTINCT * FROM location_grants) USING (geographical_location_oid)
)"""
STAFF_TOP_ITEMS = (
    f"SELECT * FROM {ranked_items(_VISIBLE, 'staff_oid')} WHERE item_rank <= 10"
)

_DATED = f"""(
    SELECT *, {EVENT_DATE} AS event_date, date_trunc('week', event_date)::DATE AS week_start
    FROM {RANKABLE} WHERE {IS_DATED}
)"""
TOP_ITEMS_DAILY = f"""
    SELECT * FROM {ranked_items(_DATED, "event_date, geographical_location_oid")}
    WHERE item_rank <= 10
"""

WEEKLY_RANK_CHANGES = f"""
    WITH weeks AS {ranked_items(_DATED, "week_start, geographical_location_oid")}
    SELECT this.*, earlier.item_rank AS previous_rank,
           earlier.item_rank - this.item_rank AS places_gained
    FROM weeks this LEFT JOIN weeks earlier
      ON earlier.week_start = this.week_start - 7
     AND earlier.geographical_location_oid = this.geographical_location_oid
     AND earlier.item_name = this.item_name
    WHERE this.item_rank <= 10
"""

SERVING_ROLLUP = f"""
    SELECT CASE WHEN {IS_DATED} THEN to_timestamp(timestamp_detected // 3600 * 3600) END
               AS hour_start,
           geographical_location_oid, item_name,
           count(*) AS item_count, count(DISTINCT video_camera_oid) AS camera_count
    FROM {RANKABLE} GROUP BY ALL
"""

_IN_PERIOD = f"""(
    SELECT * FROM {RANKABLE}
    WHERE timestamp_detected >= epoch(TIMESTAMP '2025-03-10 06:00:00')
      AND timestamp_detected < epoch(TIMESTAMP '2025-03-14 18:00:00')
)"""
TOP_ITEMS_IN_PERIOD = f"SELECT * FROM {ranked_items(_IN_PERIOD)} WHERE item_rank <= 10"

TOP_ITEMS_WITHOUT_RESENDS = f"""
    WITH judged AS (
        SELECT *, coalesce(video_camera_oid IS NOT NULL AND timestamp_detected::HUGEINT - 2
            <= lag(timestamp_detected) OVER (
                PARTITION BY geographical_location_oid, video_camera_oid, item_name
                ORDER BY timestamp_detected, detection_oid
            ), false) AS is_resend
        FROM {RANKABLE}
    ), counts AS (
        SELECT geographical_location_oid, item_name,
               count(*) FILTER (NOT is_resend) AS event_count,
               count(*) FILTER (is_resend) AS resend_count
        FROM judged GROUP BY ALL
    )
    SELECT geographical_location_oid,
           row_number() OVER (
               PARTITION BY geographical_location_oid ORDER BY event_count DESC, item_name
           )::INT AS item_rank,
           item_name, event_count, resend_count
    FROM counts QUALIFY item_rank <= 10
"""

_MERGED_UNIQUE = unique_detections(f"""(
        SELECT {DETECTION_COLUMNS} FROM detections
        UNION ALL SELECT {DETECTION_COLUMNS} FROM detection_feed
    )""")
DETECTIONS_UPSERT = f"""
    SELECT merged.*,
           CASE WHEN earlier.detection_oid IS NULL THEN 'inserted'
                WHEN merged IS DISTINCT FROM earlier THEN 'replaced'
                ELSE 'kept' END AS outcome
    FROM {_MERGED_UNIQUE} merged
    LEFT JOIN {UNIQUE} earlier ON merged.detection_oid = earlier.detection_oid
"""

TOP_ITEMS_INCREMENTAL = f"""
    SELECT this.*, earlier.item_rank AS previous_rank
    FROM {ranked_items(rankable(_MERGED_UNIQUE))} this
    LEFT JOIN ({TOP_ITEMS_JOB}) earlier USING (geographical_location_oid, item_name)
    WHERE this.item_rank <= 10
"""

DETECTIONS_SORTED_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY geographical_location_oid, timestamp_detected, detection_oid)
               AS row_position,
           *
    FROM {UNIQUE}
"""

DEDUP_LOWEST_ANY_KEY = """
    SELECT * FROM events
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type ORDER BY ts, event_id, value, props
    ) = 1
"""

TOP_N_ANY_KEY = """
    SELECT l_suppkey AS group_key,
           row_number() OVER (PARTITION BY l_suppkey ORDER BY l_quantity DESC, l_partkey)::INT
               AS member_rank,
           l_partkey AS member, l_quantity AS score
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND NOT isnan(l_quantity)
    QUALIFY member_rank <= 20
"""

TOP_PARTS_PER_SUPPLIER = """
    WITH opening_lines AS (
        SELECT l_suppkey, p_name FROM lineitem JOIN part ON l_partkey = p_partkey
        QUALIFY row_number() OVER (
            PARTITION BY l_orderkey ORDER BY l_shipdate, l_suppkey, l_linenumber, p_name
        ) = 1
    )
    SELECT l_suppkey,
           row_number() OVER (PARTITION BY l_suppkey ORDER BY count(*) DESC, p_name)::INT
               AS item_rank,
           p_name
    FROM opening_lines
    WHERE p_name IS NOT NULL AND l_suppkey IN (SELECT s_suppkey FROM supplier)
    GROUP BY l_suppkey, p_name
    QUALIFY item_rank <= 3
"""
