"""DuckDB reference SQL for the archive queries."""

from camtally.plans.sql import EVENT_DATE, rankable, ranked_items, unique_detections

_REPLAY_SUBQUERY = f"""(
    SELECT * FROM detection_feed WHERE {EVENT_DATE} BETWEEN DATE '2025-03-24' AND DATE '2025-03-26'
)"""
ARCHIVE_REPLAY_TOP_ITEMS = f"""
    SELECT * FROM {ranked_items(rankable(unique_detections(_REPLAY_SUBQUERY)))} WHERE item_rank <= 10
"""

ARCHIVE_SCHEMA_EVOLUTION = f"""
    SELECT {EVENT_DATE} AS event_date, count(*) AS row_count,
           count(DISTINCT detection_oid) AS detection_count,
           count(*) FILTER (confidence BETWEEN 0 AND 1) AS scored_count,
           avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence
    FROM (FROM detections UNION ALL BY NAME FROM detection_feed) GROUP BY ALL
"""

ARCHIVE_RETENTION = f"""
    SELECT event_date, coalesce(event_date < DATE '2025-03-10', false) AS is_expired, rows_before,
           if(is_expired, 0, rows_before) AS rows_after
    FROM (SELECT {EVENT_DATE} AS event_date, count(*) AS rows_before FROM detections GROUP BY ALL)
"""
