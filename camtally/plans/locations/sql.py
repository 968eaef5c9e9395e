"""DuckDB SQL equivalents of the location queries."""

from camtally.plans.sql import DETECTION_COLUMNS, IS_KNOWN, LOCATION_NAMES, UNIQUE

KNOWN_LOCATIONS = """
    SELECT geographical_location_oid,
           min(geographical_location) AS geographical_location,
           count(*) AS row_count,
           count(DISTINCT geographical_location) AS name_count
    FROM locations WHERE geographical_location_oid IS NOT NULL GROUP BY ALL
"""

LOCATIONS_REFRESH = f"""
    WITH last_updates AS (
        SELECT * FROM location_updates
        QUALIFY row_number() OVER (
            PARTITION BY geographical_location_oid ORDER BY effective_at DESC, update_id DESC
        ) = 1
    )
    SELECT geographical_location_oid, geographical_location, update_id AS last_update_id
    FROM last_updates WHERE NOT is_removed
    UNION ALL
    SELECT geographical_location_oid, geographical_location, NULL
    FROM {LOCATION_NAMES} ANTI JOIN last_updates USING (geographical_location_oid)
"""

LOCATION_HISTORY = f"""
    WITH steps AS (
        SELECT geographical_location_oid, geographical_location, is_removed, effective_at
        FROM location_updates
        QUALIFY row_number() OVER (
            PARTITION BY geographical_location_oid, effective_at ORDER BY update_id DESC
        ) = 1
        UNION ALL
        SELECT *, false, NULL FROM {LOCATION_NAMES}
    )
    SELECT geographical_location_oid,
           row_number() OVER (
               PARTITION BY geographical_location_oid ORDER BY effective_at NULLS FIRST
           )::INT AS version_number,
           geographical_location,
           effective_at AS valid_from,
           (SELECT min(later.effective_at) FROM steps later
            WHERE later.geographical_location_oid = steps.geographical_location_oid
              AND (steps.effective_at IS NULL OR later.effective_at > steps.effective_at)
           ) AS valid_to
    FROM steps WHERE NOT is_removed
"""

DETECTIONS_WITH_LOCATION = f"""
    SELECT {DETECTION_COLUMNS}, geographical_location
    FROM {UNIQUE} JOIN {LOCATION_NAMES} USING (geographical_location_oid)
"""
DETECTIONS_WITH_LOCATION_SORT_MERGE = DETECTIONS_WITH_LOCATION
DETECTIONS_WITH_LOCATION_SHUFFLE_HASH = DETECTIONS_WITH_LOCATION

SERVING_RESTATEMENT = f"""
    SELECT kept.*, old.geographical_location AS previous_location, new.geographical_location,
           CASE WHEN old.geographical_location_oid IS NULL THEN 'admitted'
                WHEN new.geographical_location_oid IS NULL THEN 'withdrawn'
                WHEN previous_location IS DISTINCT FROM new.geographical_location THEN 'renamed'
                ELSE 'unchanged' END AS outcome
    FROM {UNIQUE} kept
    LEFT JOIN {LOCATION_NAMES} old
      ON old.geographical_location_oid = kept.geographical_location_oid
    LEFT JOIN ({LOCATIONS_REFRESH}) new
      ON new.geographical_location_oid = kept.geographical_location_oid
    WHERE coalesce(old.geographical_location_oid, new.geographical_location_oid) IS NOT NULL
"""

ORPHAN_DETECTIONS = f"""
    SELECT *,
           detection_oid IN (SELECT detection_oid FROM detections WHERE {IS_KNOWN})
               AS has_known_copy
    FROM {UNIQUE} WHERE NOT {IS_KNOWN}
"""

ORPHAN_LOCATION_SUGGESTIONS = f"""
    SELECT orphan.detection_oid, orphan.video_camera_oid, orphan.geographical_location_oid,
           sighting.geographical_location_oid AS suggested_location_oid,
           sighting.detection_oid AS evidence_detection_oid
    FROM (SELECT * FROM {UNIQUE} WHERE NOT {IS_KNOWN}) orphan
    LEFT JOIN (SELECT * FROM {UNIQUE} WHERE {IS_KNOWN}) sighting
      ON sighting.video_camera_oid = orphan.video_camera_oid
     AND sighting.timestamp_detected <= orphan.timestamp_detected
    QUALIFY row_number() OVER (
        PARTITION BY orphan.detection_oid
        ORDER BY sighting.timestamp_detected DESC, sighting.detection_oid DESC
    ) = 1
"""

_ACTIVITY = """
    count(detection_oid) AS detection_count,
    count(DISTINCT video_camera_oid) AS camera_count,
    count(DISTINCT item_name) AS distinct_items,
    max(timestamp_detected) AS last_detected
"""
LOCATION_COVERAGE = f"""
    SELECT geographical_location_oid, geographical_location, {_ACTIVITY}
    FROM {LOCATION_NAMES} LEFT JOIN {UNIQUE} USING (geographical_location_oid) GROUP BY ALL
    UNION ALL
    SELECT NULL, '(unknown)', {_ACTIVITY} FROM {UNIQUE} WHERE NOT {IS_KNOWN}
"""
