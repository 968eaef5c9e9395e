"""DuckDB SQL equivalents of the exact capacity planning queries."""

from camtally.plans.ranking.sql import TOP_ITEMS_JOB
from camtally.plans.sql import UNIQUE

LOCATION_SKEW_PROFILE = """
    SELECT *, row_count / sum(row_count) OVER () AS row_share,
           row_count / median(row_count) OVER () AS times_median
    FROM (
        SELECT geographical_location_oid, count(*) AS row_count,
               count(DISTINCT item_name) AS distinct_items
        FROM detections GROUP BY ALL
    )
"""

SKEW_AWARE_COUNTS = f"""
    WITH hot AS (
        SELECT geographical_location_oid FROM detections GROUP BY ALL
        HAVING 100 * count(*) > (SELECT count(*) FROM detections)
    )
    SELECT geographical_location_oid, item_name, count(*) AS item_count,
           coalesce(geographical_location_oid IN (FROM hot), false) AS is_hot
    FROM {UNIQUE} GROUP BY geographical_location_oid, item_name
"""

TOP_ITEMS_SKEW_AWARE = TOP_ITEMS_JOB

INGEST_THROUGHPUT = """
    WITH deliveries AS (
        SELECT arrived_at,
               row_number() OVER (PARTITION BY detection_oid ORDER BY arrived_at) = 1 AS is_new
        FROM detection_feed
    ), seconds AS (
        SELECT date_trunc('second', arrived_at) AS second_start, count(*) AS deliveries,
               count(*) FILTER (is_new) AS new_ids
        FROM deliveries GROUP BY ALL
    )
    SELECT date_trunc('hour', second_start) AS hour_start,
           sum(deliveries)::BIGINT AS delivery_count, sum(new_ids)::BIGINT AS new_detections,
           max(deliveries) AS peak_per_second,
           first(second_start ORDER BY deliveries DESC, second_start) AS peak_at,
           max(deliveries) / 10000 AS peak_load
    FROM seconds GROUP BY ALL
"""

_WINDOWS = "(SELECT unnest([10, 60, 600, 3600, 86400]) AS window_seconds)"

RETRY_WINDOW_SIZING = f"""
    WITH repeats AS (
        SELECT detection_oid, epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER id) AS wait
        FROM detection_feed
        WINDOW id AS (PARTITION BY detection_oid ORDER BY arrived_at, delivery_id)
        QUALIFY row_number() OVER id > 1
    )
    SELECT window_seconds,
           (SELECT count(*) FROM repeats WHERE wait // 1000000 < window_seconds) AS caught_count,
           count(wait) AS missed_count,
           count(DISTINCT detection_oid) AS affected_detections,
           1 - count(wait) / nullif((SELECT count(*) FROM repeats), 0) AS caught_share
    FROM {_WINDOWS} LEFT JOIN repeats ON wait // 1000000 >= window_seconds
    GROUP BY window_seconds
"""

DEDUP_STORE_SIZE = " UNION ALL ".join(f"""
    SELECT {seconds} AS window_seconds, coalesce(max(held), 0) AS peak_ids,
           first(arrived_at ORDER BY held DESC, arrived_at) AS peak_at
    FROM (
        SELECT arrived_at, count(*) OVER (
            ORDER BY epoch_us(arrived_at)
            RANGE BETWEEN {seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW
        ) AS held
        FROM (SELECT min(arrived_at) AS arrived_at FROM detection_feed GROUP BY detection_oid)
    )
    """ for seconds in (10, 60, 600, 3600, 86400))
