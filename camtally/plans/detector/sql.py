"""DuckDB SQL equivalents of the detector evaluation queries."""

from camtally.plans.sql import DEDUPLICATED_DELIVERIES

REVIEWED = f"""(
    SELECT *, item_name IS NOT DISTINCT FROM true_item_name AS is_correct
    FROM {DEDUPLICATED_DELIVERIES} JOIN detection_reviews USING (detection_oid)
    WHERE item_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
)"""

DETECTOR_PRECISION_RECALL = f"""
    WITH detected AS (
        SELECT item_name, count(*) AS detections, count(*) FILTER (is_correct) AS hits
        FROM {REVIEWED} GROUP BY ALL
    ), seen AS (
        SELECT true_item_name AS item_name, count(*) AS truths
        FROM {REVIEWED} WHERE true_item_name IS NOT NULL GROUP BY true_item_name
    )
    SELECT item_name, coalesce(detections, 0) AS detected_count, coalesce(truths, 0) AS true_count,
           coalesce(hits, 0) AS correct_count,
           correct_count / detections AS item_precision, correct_count / truths AS item_recall
    FROM detected FULL JOIN seen USING (item_name)
"""

DETECTOR_CONFUSIONS = f"""
    SELECT item_name,
           row_number() OVER (PARTITION BY item_name ORDER BY count(*) DESC, true_item_name)::INT
               AS confusion_rank,
           true_item_name, count(*) AS error_count,
           count(*) / sum(count(*)) OVER (PARTITION BY item_name) AS error_share
    FROM {REVIEWED} WHERE NOT is_correct GROUP BY item_name, true_item_name
    QUALIFY confusion_rank <= 3
"""

CONFIDENCE_THRESHOLD_SWEEP = f"""
    WITH counts AS (
        SELECT threshold_percent::INT AS threshold_percent, count(confidence) AS passed_count,
               count(*) FILTER (is_correct) AS correct_count
        FROM generate_series(0, 100, 5) AS thresholds(threshold_percent)
        LEFT JOIN {REVIEWED} ON confidence BETWEEN threshold_percent / 100 AND 1
        GROUP BY ALL
    )
    SELECT *, correct_count / nullif(passed_count, 0) AS passed_precision,
           correct_count / nullif(max(correct_count) OVER (), 0) AS passed_recall
    FROM counts
"""
