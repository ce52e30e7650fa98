"""DuckDB SQL equivalents of the queries in :mod:`emenda.queries.edits` that can be expressed in SQL."""

from emenda.queries.common_sql import (
    GOLD,
    MIRROR,
    PROJECT_PROPERTIES,
    PROPERTIES,
    HIGH_RISK_COLUMN,
    durable_after_bridge,
    each,
    mirror_after,
    reconciled,
)

_PENDING = "(d.src_updated_at IS NULL OR h.updated_at > d.src_updated_at)"

SCAN_EDITS = "SELECT * FROM employee_write"

BRIDGE_MERGE = f"SELECT * FROM {durable_after_bridge('employee_write')}"

BRIDGE_CHANGE_FEED = f"""
    WITH merged AS ({BRIDGE_MERGE})
    SELECT *, 'update_preimage' AS _change_type FROM (FROM employee_app_changes EXCEPT FROM merged)
    UNION ALL
    SELECT *, if(employee_id IN (SELECT employee_id FROM employee_app_changes), 'update_postimage', 'insert')
    FROM (FROM merged EXCEPT FROM employee_app_changes)"""

BRIDGE_STATUS = f"""
    SELECT (SELECT count(*) FROM employee_app_changes) AS write_rows,
        (SELECT max(src_updated_at) FROM employee_app_changes) AS latest_source_update,
        (SELECT max(synced_at) FROM employee_app_changes) AS latest_bridge_sync,
        count(*) - count(d.employee_id) AS pending_inserts, count(d.employee_id) AS pending_updates,
        min(updated_at) AS oldest_pending
    FROM employee_write h LEFT JOIN employee_app_changes d USING (employee_id) WHERE {_PENDING}"""

EXTRACT_NEW_EDITS = """
    SELECT * FROM employee_write
    WHERE (updated_at >= (SELECT max(src_updated_at) - INTERVAL 2 MINUTE FROM employee_app_changes)) IS NOT FALSE"""

_DIFFERING_PROPERTIES = each(
    "if(o.# IS DISTINCT FROM g.#, '#', NULL)", sorted(PROPERTIES)
)

OVERLAY_GOLD_DRIFT = f"""
    SELECT employee_id,
        CASE WHEN g.employee_id IS NULL THEN 'overlay_only' WHEN o.employee_id IS NULL THEN 'gold_only'
             ELSE 'values' END AS drift,
        if(drift = 'values', concat_ws(',', {_DIFFERING_PROPERTIES}), NULL) AS properties,
        h.employee_id IS NOT NULL AND {_PENDING} AS heals
    FROM {reconciled(MIRROR, "employee_write")} o FULL JOIN {GOLD} g USING (employee_id)
    LEFT JOIN employee_write h USING (employee_id) LEFT JOIN employee_app_changes d USING (employee_id)
    WHERE properties IS DISTINCT FROM ''"""

NEW_EDIT_STATES = """
    SELECT h.* FROM employee_write_feed h LEFT JOIN employee_app_changes d USING (employee_id)
    WHERE d.src_updated_at IS NULL OR h.updated_at > d.src_updated_at
    QUALIFY row_number() OVER (PARTITION BY employee_id, updated_at ORDER BY pulled_at) = 1"""

_PREVIOUS_VALUE = "if(row_number() OVER in_order = 1, d.#, lag(s.#) OVER in_order)"

_STATE_TRANSITIONS = f"""
    SELECT s.*, {each(f"{_PREVIOUS_VALUE} AS old_#")}, {each(f"{_PREVIOUS_VALUE} IS TRUE AS old_#", ["is_deleted"])}
    FROM ({NEW_EDIT_STATES}) s LEFT JOIN employee_app_changes d USING (employee_id)
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY updated_at)"""

_PROPERTY_AUDIT = """
    SELECT employee_id, updated_at, '#' AS property, editor, CAST(old_# AS VARCHAR) AS old_value,
        CAST(# AS VARCHAR) AS new_value
    FROM successions WHERE old_# IS DISTINCT FROM #"""

EDIT_AUDIT_TRAIL = f"""
    WITH successions AS ({_STATE_TRANSITIONS})
    SELECT *,
        CASE WHEN property = 'is_deleted' THEN if(new_value = 'true', 'delete', 'restore')
             WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'revert' ELSE 'change' END AS change_type
    FROM ({each(_PROPERTY_AUDIT, (*PROPERTIES, "is_deleted"), " UNION ALL ")})"""

STREAM_HIGH_RISK_ALERTS = f"""
    SELECT employee_id, updated_at, editor, if(is_risky, 'raised', 'cleared') AS alert,
        previous_salary, new_salary AS salary
    FROM (
        SELECT employee_id, updated_at, editor,
            coalesce(old_salary, b.salary) AS previous_salary, coalesce(s.salary, b.salary) AS new_salary,
            (NOT old_is_deleted AND previous_salary > 200000) IS TRUE AS was_risky,
            (NOT is_deleted AND new_salary > 200000) IS TRUE AS is_risky
        FROM ({_STATE_TRANSITIONS}) s LEFT JOIN {MIRROR} b USING (employee_id))
    WHERE is_risky <> was_risky"""


def _durable_after(condition: str = "true") -> str:
    return f"""(
        WITH copied AS (
            SELECT h.* FROM employee_write_feed h LEFT JOIN employee_app_changes d USING (employee_id)
            WHERE {condition} AND {_PENDING}
            QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, pulled_at) = 1)
        SELECT * FROM employee_app_changes ANTI JOIN copied USING (employee_id) UNION ALL SELECT * FROM copied)"""


STREAM_BRIDGE = f"SELECT * FROM {_durable_after()}"

STREAM_GOLD = (
    f"SELECT * FROM {reconciled(mirror_after(), _durable_after(), HIGH_RISK_COLUMN)}"
)

_AS_OF_CONDITION = "<= TIMESTAMPTZ '2026-03-15 12:00:00+00'"
_SOURCE_AS_OF = mirror_after(f"_commit_timestamp {_AS_OF_CONDITION}")
_EDITS_AS_OF = _durable_after(f"pulled_at {_AS_OF_CONDITION}")

GOLD_AS_OF = (
    f"SELECT * FROM {reconciled(_SOURCE_AS_OF, _EDITS_AS_OF, HIGH_RISK_COLUMN)}"
)

GOLD_INCREMENTAL_REFRESH = f"""
    WITH stale AS {GOLD}, fresh AS ({STREAM_GOLD})
    SELECT 'delete' AS change_type, * FROM stale ANTI JOIN fresh USING (employee_id)
    UNION ALL
    SELECT if(employee_id IN (SELECT employee_id FROM stale), 'update', 'insert'), *
    FROM (FROM fresh EXCEPT FROM stale)"""

KEY_INTEGRITY_CHECK = f"""
    SELECT * FROM (
        SELECT employee_id,
            unnest([
                if(copies > 1, 'repeated_key', NULL),
                if(versions > 1, 'conflicting_rows', NULL),
                if(copies > 0 AND employee_id LIKE 'app-%', 'app_key_in_base', NULL),
                if(copies > 0 AND is_new, 'created_key_in_base', NULL),
                if(is_new AND employee_id NOT LIKE 'app-%', 'created_without_prefix', NULL),
                if(NOT is_new AND ({each("# IS NOT NULL", PROPERTIES[:3], " OR ")}), 'source_property_overridden', NULL)
            ]) AS problem,
            coalesce(copies, 0) AS base_rows
        FROM (SELECT employee_id, count(*) AS copies, count(DISTINCT ({each("#")})) AS versions
              FROM employee_base GROUP BY ALL)
        FULL JOIN employee_write USING (employee_id))
    WHERE problem IS NOT NULL"""

_OVERRIDE_COUNT = each("if(w.# IS NOT NULL, 1, 0)", separator=" + ")

EDIT_STORE_PROFILE = f"""
    SELECT store,
        CASE WHEN is_deleted THEN 'tombstone' WHEN is_new THEN 'created'
             WHEN {_OVERRIDE_COUNT} > 0 THEN 'overriding' ELSE 'empty' END AS kind,
        count(*) AS row_count, CAST(sum({_OVERRIDE_COUNT}) AS BIGINT) AS overrides,
        CAST(sum({each("if(w.# = b.#, 1, 0)", separator=" + ")}) AS BIGINT) AS redundant_overrides,
        min(updated_at) AS oldest_edit, max(updated_at) AS newest_edit
    FROM (SELECT 'hot' AS store, * FROM employee_write
          UNION ALL SELECT 'durable', * EXCLUDE (synced_at) FROM employee_app_changes) w
    LEFT JOIN {MIRROR} b USING (employee_id)
    GROUP BY ALL"""

_COMMITTED_BEFORE_EDIT = """_commit_timestamp <= (
    SELECT updated_at FROM employee_write WHERE employee_write.employee_id = employee_base_feed.employee_id)"""

_STALE = """
    SELECT employee_id, editor, updated_at, '#' AS property, CAST(w.# AS VARCHAR) AS override,
        CAST(seen.# AS VARCHAR) AS source_value_then, CAST(latest.# AS VARCHAR) AS source_value_now
    FROM employee_write w JOIN seen USING (employee_id) JOIN latest USING (employee_id)
    WHERE NOT is_deleted AND w.# IS NOT NULL AND latest.# IS DISTINCT FROM seen.# AND latest.# IS DISTINCT FROM w.#"""

STALE_OVERRIDES = f"""
    WITH seen AS {mirror_after(_COMMITTED_BEFORE_EDIT)}, latest AS {mirror_after()}
    {each(_STALE, separator=" UNION ALL ")}"""

ORPHANED_EDITS = """
    SELECT 'employee' AS object_type, employee_id AS object_id, 'missing_source' AS reason,
        CAST(NULL AS VARCHAR) AS stranded_value, is_deleted, editor, updated_at
    FROM employee_write ANTI JOIN employee_base USING (employee_id) WHERE NOT is_new
    UNION ALL SELECT 'project', project_id, 'missing_source', NULL, is_deleted, editor, updated_at
    FROM project_write ANTI JOIN project_sync USING (project_id) WHERE NOT is_new
    UNION ALL SELECT 'project', project_id, 'dropped_property', legacy_code, is_deleted, editor, updated_at
    FROM project_write WHERE legacy_code IS NOT NULL"""

DROP_ALL_EDITS = f"""
    SELECT employee_id, {each("b.#")}, b.salary > 200000 AS is_high_risk,
        CASE WHEN is_deleted THEN 'restored'
             WHEN {each("coalesce(w.#, b.#) IS DISTINCT FROM b.#", separator=" OR ")} THEN 'reset'
             ELSE 'unchanged' END AS effect
    FROM {MIRROR} b LEFT JOIN employee_app_changes w USING (employee_id)"""

PURGE_EDITS = f"""
    SELECT employee_id, updated_at,
        CASE WHEN w.is_deleted THEN 'keep_tombstone' WHEN w.is_new THEN 'keep_created'
             WHEN {_OVERRIDE_COUNT} > 0 THEN 'keep_override'
             WHEN employee_id NOT IN (SELECT employee_id FROM employee_base) THEN 'keep_no_source'
             WHEN src_updated_at >= updated_at AND NOT d.is_new AND NOT d.is_deleted
                  AND {each("d.# IS NULL", separator=" AND ")} THEN 'purged'
             ELSE 'keep_unpropagated' END AS decision
    FROM employee_write w LEFT JOIN employee_app_changes d USING (employee_id)"""

REBUILD_EDIT_STORE = f"""
    WITH rebuilt AS (
        SELECT * EXCLUDE (src_updated_at, synced_at), coalesce(src_updated_at, synced_at) AS updated_at
        FROM employee_app_changes)
    SELECT *, 'intact' AS recovery FROM (FROM rebuilt INTERSECT FROM employee_write)
    UNION ALL BY NAME
    SELECT *, if(employee_id IN (SELECT employee_id FROM employee_write), 'differs', 'extra') AS recovery
    FROM (FROM rebuilt EXCEPT FROM employee_write)
    UNION ALL BY NAME
    SELECT employee_id, 'lost' AS recovery FROM employee_write ANTI JOIN rebuilt USING (employee_id)"""

MIGRATE_EDIT_STORE = f"""
    SELECT project_id, project_name, parent_project_id, lead_employee_id, CAST(priority AS BIGINT) AS priority,
        budget AS approved_budget, spent, progress, is_billable, due_at, tags, site,
        list_sort([
            if(name = 'budget', 'approved_budget', name)
            FOR name IN [{each("'#'", PROJECT_PROPERTIES)}] IF list_contains(w.null_overrides, name)
        ]) AS null_overrides,
        is_new, is_deleted, editor, updated_at,
        (legacy_code IS NOT NULL OR list_contains(w.null_overrides, 'legacy_code')) IS TRUE AS lost_override
    FROM project_write w"""
