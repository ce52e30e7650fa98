"""DuckDB SQL equivalents of the queries in :mod:`emenda.queries.upstream`."""

from emenda.queries.common_sql import (
    VALID_LINES,
    MIRROR,
    PROPERTIES,
    LATEST_REFRESH_ROWS,
    REFRESHED_SOURCE,
    each,
    latest_feed_changes,
    latest_per_key,
    mirror_after,
)

SOURCE_REFRESH = f"SELECT * FROM {REFRESHED_SOURCE}"

STREAM_INGEST = (
    f"SELECT * EXCLUDE (run_mode) FROM {VALID_LINES} WHERE run_mode = 'append'"
)

SOURCE_APPEND = f"SELECT * FROM employee_base UNION ALL SELECT * EXCLUDE (line_id) FROM ({STREAM_INGEST})"

RUN_ROWS = """
    SELECT * FROM employee_base WHERE _etl_run_id = (
        SELECT _etl_run_id FROM employee_base WHERE _etl_run_id IS NOT NULL
        ORDER BY _etl_ts DESC NULLS LAST, _etl_run_id DESC LIMIT 1)
    ORDER BY employee_id"""

REFRESH_SUMMARY = """
    SELECT _etl_run_id, count(*) AS row_count, count(w.salary) AS bumped_rows, min(_etl_ts) AS refreshed_at
    FROM employee_base LEFT JOIN employee_write w USING (employee_id) GROUP BY ALL"""

_CHANGED_VALUE = """
    SELECT employee_id, '#' AS property, CAST(b.# AS VARCHAR) AS old_value, CAST(n.# AS VARCHAR) AS new_value,
        b.employee_id IS NULL AS new_to_source,
        CASE WHEN w.is_deleted THEN 'hidden' WHEN w.# IS NOT NULL THEN 'masked' ELSE 'shown' END AS effect
    FROM n LEFT JOIN b USING (employee_id) LEFT JOIN employee_app_changes w USING (employee_id)
    WHERE n.# IS DISTINCT FROM b.#"""

REFRESH_IMPACT = f"WITH n AS {LATEST_REFRESH_ROWS}, b AS {MIRROR} {each(_CHANGED_VALUE, PROPERTIES, ' UNION ALL ')}"

REFRESH_CHANGE_FEED = f"""
    WITH stale AS {MIRROR}, fresh AS {latest_per_key(REFRESHED_SOURCE)}
    SELECT *, 'update_preimage' AS _change_type FROM (FROM stale EXCEPT FROM fresh)
    UNION ALL
    SELECT *, if(employee_id IN (SELECT employee_id FROM stale), 'update_postimage', 'insert')
    FROM (FROM fresh EXCEPT FROM stale)"""

APPLY_CHANGE_FEED = f"""
    WITH winners AS {latest_feed_changes()}
    SELECT employee_id, {each("#")}, _etl_run_id, _etl_ts, _change_type = 'delete' AS is_deleted,
        _commit_version AS last_version
    FROM winners
    UNION ALL SELECT *, false, NULL FROM {MIRROR} ANTI JOIN winners USING (employee_id)"""

STREAM_MIRROR = f"SELECT * FROM {mirror_after()}"

BASE_COMMIT_AUDIT = """
    SELECT _commit_version, min(_commit_timestamp) AS committed_at,
        count(*) FILTER (_change_type = 'insert') AS inserts,
        count(*) FILTER (_change_type = 'update_postimage') AS updates,
        count(*) FILTER (_change_type = 'delete') AS deletes,
        count(DISTINCT _etl_run_id) FILTER (written) AS runs,
        count(*) FILTER (written AND (_etl_run_id IS NULL OR _etl_ts IS NULL)) AS unstamped,
        count(*) FILTER (written AND employee_id LIKE 'app-%') AS app_keys,
        unstamped + app_keys > 0 AS suspect
    FROM (SELECT DISTINCT *, _change_type IN ('insert', 'update_postimage') AS written FROM employee_base_feed)
    GROUP BY _commit_version"""

_ROW_IMAGE = f"struct_pack({each('#')}, _etl_run_id, _etl_ts) AS image"
_LATEST_CHANGES_PER_COMMIT = latest_per_key(
    "feed WHERE _change_type IN ('insert', 'update_postimage', 'delete')",
    key="employee_id, _commit_version",
    first="_change_type DESC,",
)

FEED_CONTINUITY_CHECK = f"""
    WITH feed AS (SELECT *, {_ROW_IMAGE} FROM employee_base_feed),
    checked AS (
        SELECT f.*, f._change_type IN ('update_preimage', 'delete') AS is_before_image,
            list(f._change_type) OVER (PARTITION BY f.employee_id, f._commit_version) AS kinds,
            CASE WHEN p.employee_id IS NULL THEN b.image WHEN p._change_type <> 'delete' THEN p.image END AS held
        FROM feed f
        ASOF LEFT JOIN {_LATEST_CHANGES_PER_COMMIT} p ON f.employee_id = p.employee_id AND f._commit_version > p._commit_version
        LEFT JOIN (SELECT employee_id, {_ROW_IMAGE} FROM {MIRROR}) b ON f.employee_id = b.employee_id)
    SELECT employee_id, _commit_version, 'unknown_row' AS problem FROM checked WHERE is_before_image AND held IS NULL
    UNION SELECT employee_id, _commit_version, 'image_mismatch' FROM checked
    WHERE is_before_image AND held IS NOT NULL AND image IS DISTINCT FROM held
    UNION SELECT employee_id, _commit_version, 'already_present' FROM checked
    WHERE _change_type = 'insert' AND held IS NOT NULL AND NOT list_contains(kinds, 'delete')
    UNION SELECT employee_id, _commit_version, 'unpaired_update' FROM checked
    WHERE list_contains(kinds, 'update_preimage') <> list_contains(kinds, 'update_postimage')"""
