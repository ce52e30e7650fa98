"""DuckDB SQL equivalents of the queries in :mod:`emenda.queries.links` that can be expressed in SQL."""

from emenda.queries.common_sql import (
    GOLD,
    LINK_PROPERTIES,
    LINK_KEY,
    PROJECTS,
    REQUESTS,
    RUN_TIME,
    latest_per_key,
    reconciled,
)

_HOT = "(SELECT * EXCLUDE (synced_at, tier) FROM assignment_edits WHERE tier = 'hot')"
_DURABLE = "(SELECT * EXCLUDE (tier) FROM assignment_edits WHERE tier = 'durable')"
_SOURCE = latest_per_key("assignment_base", LINK_KEY, LINK_PROPERTIES)
_HOT_LINKS = reconciled(_SOURCE, _HOT, key=LINK_KEY, names=LINK_PROPERTIES)

LINK_GOLD = f"SELECT * FROM {reconciled(_SOURCE, _DURABLE, key=LINK_KEY, names=LINK_PROPERTIES)}"

LINK_OVERLAY = f"SELECT * FROM {_HOT_LINKS}"

LIVE_LINKS = f"{LINK_GOLD} SEMI JOIN {GOLD} USING (employee_id) SEMI JOIN {PROJECTS} USING (project_id)"

TRAVERSE_LINKS = f"""
    SELECT employee_id, first_name, status, role, start_date, project_id, project_name, priority
    FROM ({LINK_GOLD}) JOIN {GOLD} USING (employee_id) JOIN {PROJECTS} USING (project_id)"""

EMPLOYEE_WITH_DEPARTMENT = f"""
    SELECT e.*, department_name, cost_center
    FROM {GOLD} e LEFT JOIN (FROM departments WHERE NOT is_deleted) USING (department_id)"""

LINK_BRIDGE_MERGE = f"""
    WITH copied AS (
        SELECT h.*, {RUN_TIME} FROM {_HOT} h LEFT JOIN {_DURABLE} d USING ({LINK_KEY})
        WHERE d.updated_at IS NULL OR h.updated_at > d.updated_at)
    SELECT * RENAME (updated_at AS src_updated_at) FROM {_DURABLE} ANTI JOIN copied USING ({LINK_KEY})
    UNION ALL SELECT * FROM copied"""


def _state(key: str, source: str, edits: str) -> str:
    return f"""
        CASE WHEN {key} IS NULL THEN 'missing_id'
             WHEN {key} IN (SELECT {key} FROM {edits} WHERE is_deleted) THEN 'deleted'
             WHEN {key} IN (SELECT {key} FROM {source} UNION SELECT {key} FROM {edits}) THEN 'visible'
             ELSE 'unknown' END"""


CHECK_LINK_ENDPOINTS = f"""
    SELECT *, employee_state = 'visible' AND project_state = 'visible' AS accepted
    FROM (
        SELECT seq, {LINK_KEY}, {_state("employee_id", "employee_base", "employee_write")} AS employee_state,
            {_state("project_id", "project_sync", "project_write")} AS project_state
        FROM {REQUESTS} WHERE op = 'link')"""

CHECK_LINK_CARDINALITY = f"""
    SELECT project_id, p.lead_employee_id, count(*) OVER (PARTITION BY p.lead_employee_id) AS projects,
        w.lead_employee_id IS NOT NULL AS set_by_edit
    FROM {PROJECTS} p LEFT JOIN project_write w USING (project_id)
    WHERE p.lead_employee_id IS NOT NULL QUALIFY projects > 1"""

DANGLING_REFERENCES = f"""
    WITH employees AS {GOLD}, projects AS {PROJECTS}, links AS ({LINK_GOLD}),
    made (link_type, kind, target_id) AS (
        SELECT 'department', 'department', department_id FROM employees
        UNION ALL SELECT 'parent', 'project', parent_project_id FROM projects
        UNION ALL SELECT 'lead', 'employee', lead_employee_id FROM projects
        UNION ALL SELECT 'assignment_employee', 'employee', employee_id FROM links
        UNION ALL SELECT 'assignment_project', 'project', project_id FROM links),
    known (kind, target_id, is_deleted) AS (
        SELECT 'department', department_id, is_deleted FROM departments
        UNION ALL SELECT 'employee', employee_id, false FROM employees
        UNION ALL SELECT 'employee', employee_id, true FROM employee_app_changes WHERE is_deleted
        UNION ALL SELECT 'project', project_id, false FROM projects
        UNION ALL SELECT 'project', project_id, true FROM project_write WHERE is_deleted)
    SELECT link_type, target_id, if(is_deleted, 'deleted', 'missing') AS reason, count(*) AS referrers
    FROM made LEFT JOIN known USING (kind, target_id)
    WHERE target_id IS NOT NULL AND is_deleted IS NOT FALSE GROUP BY ALL"""

CASCADE_DELETE_LINKS = f"""
    WITH falling AS (
        SELECT {LINK_KEY} FROM {_HOT_LINKS}
        WHERE employee_id IN (SELECT employee_id FROM employee_write WHERE is_deleted)
           OR project_id IN (SELECT project_id FROM project_write WHERE is_deleted))
    SELECT * FROM {_HOT} ANTI JOIN falling USING ({LINK_KEY})
    UNION ALL
    SELECT {LINK_KEY}, role, start_date, is_new IS TRUE, true, 'cascade', {RUN_TIME}
    FROM falling LEFT JOIN {_HOT} USING ({LINK_KEY})"""

_ANCESTOR_PATHS = f"""
    WITH RECURSIVE projects AS {PROJECTS},
    walks AS (
        SELECT project_id, [project_id] AS path, parent_project_id AS parent FROM projects
        UNION ALL
        SELECT w.project_id, list_append(path, p.project_id), p.parent_project_id
        FROM walks w JOIN projects p ON p.project_id = w.parent WHERE NOT list_contains(path, p.project_id))"""

PROJECT_ANCESTRY = f"""{_ANCESTOR_PATHS}
    SELECT project_id, path[-1] AS top_project_id, CAST(len(path) - 1 AS INTEGER) AS depth,
        CASE WHEN path IS NULL THEN 'cycle' WHEN parent IS NULL THEN 'root' ELSE 'dangling' END AS ends_in
    FROM projects LEFT JOIN (FROM walks w ANTI JOIN projects p ON p.project_id = w.parent) USING (project_id)"""

CASCADE_DELETE_PROJECTS = f"""{_ANCESTOR_PATHS}
    SELECT project_id, parent AS deleted_ancestor_id, CAST(len(path) AS INTEGER) AS distance,
        count(employee_id) AS links_removed
    FROM walks LEFT JOIN {_HOT_LINKS} USING (project_id)
    WHERE parent IN (SELECT project_id FROM project_write WHERE is_deleted) GROUP BY ALL"""

PROJECTS_SHARING_STAFF = f"""
    WITH links AS (SELECT *, count(*) OVER (PARTITION BY project_id) AS staff FROM ({LIVE_LINKS}))
    SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_staff,
        a.staff AS staff_a, b.staff AS staff_b
    FROM links a JOIN links b USING (employee_id) WHERE a.project_id < b.project_id GROUP BY ALL"""
