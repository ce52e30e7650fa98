"""DuckDB SQL equivalents of the queries in :mod:`emenda.queries.objects`."""

from emenda.queries.common_sql import (
    GOLD,
    MIRROR,
    ORIGIN,
    LINK_KEY,
    PROJECT_PROPERTIES,
    PROJECTS,
    REQUESTS,
    HIGH_RISK_COLUMN,
    each,
    reconciled,
    trim,
)

GOLD_VIEW = f"SELECT * FROM {reconciled('employee_base', 'employee_app_changes', HIGH_RISK_COLUMN)}"

OVERLAY_VIEW = f"SELECT * FROM {reconciled(MIRROR, 'employee_write')}"

SETUP_OBJECT_LAYER = f"""
    SELECT 'employee_base' AS relation_name, 'table' AS kind, 9 AS column_count, count(*) AS row_count
    FROM employee_base
    UNION ALL SELECT 'employee_app_changes', 'table', 12, count(*) FROM employee_app_changes
    UNION ALL SELECT 'employee_gold', 'view', 8, count(*) FROM ({GOLD_VIEW})"""

_PROVENANCE = f"""
    {each("b.# AS source_#", ("salary", "status"))}, {each("w.# AS #_override", ("salary", "status"))},
    w.is_new IS TRUE AS is_new, false AS is_deleted, w.editor, w.updated_at, {ORIGIN} AS object_origin"""

OBJECT_PROVENANCE = f"SELECT * FROM {reconciled(MIRROR, 'employee_write', _PROVENANCE)}"

OBJECTS_EXIST = """
    SELECT employee_id,
        CASE WHEN is_deleted THEN 'deleted'
             WHEN NOT is_deleted OR in_source THEN 'visible'
             ELSE 'unknown' END AS state,
        state = 'visible' AS is_visible, requests
    FROM (SELECT employee_id, count(DISTINCT seq) AS requests FROM action_requests GROUP BY ALL)
    LEFT JOIN employee_write USING (employee_id)
    LEFT JOIN (SELECT DISTINCT employee_id, true AS in_source FROM employee_base) USING (employee_id)
    WHERE employee_id IS NOT NULL"""

GET_OBJECTS = f"SELECT seq, p.* FROM {REQUESTS} JOIN ({OBJECT_PROVENANCE}) p USING (employee_id) WHERE op = 'get'"


def _search_predicate(pattern: str) -> str:
    return each(
        f"lower(#) LIKE {pattern} ESCAPE '\\'",
        ("employee_id", "first_name", "department"),
        " OR ",
    )


SEARCH_OBJECTS = f"""
    SELECT employee_id, {each("#")}, object_origin FROM ({OBJECT_PROVENANCE}) WHERE {_search_predicate("'%vor_e%'")}"""

LIST_OBJECTS = f"{OBJECT_PROVENANCE} ORDER BY employee_id LIMIT 200"

CONSOLE_PAGE = f"""{OBJECT_PROVENANCE} WHERE {_search_predicate("'%lab%'")} ORDER BY employee_id LIMIT 200"""

_METRICS = """
    SELECT count(*) AS effective,
        count(*) FILTER (object_origin = 'app-edited') AS edited,
        count(*) FILTER (is_new) AS created,
        count(*) FILTER (salary > 200000) AS high_risk,
        effective - created AS synced"""

OBJECT_METRICS = f"{_METRICS} FROM ({OBJECT_PROVENANCE})"

CONSOLE_PAGE_METRICS = f"{_METRICS} FROM ({CONSOLE_PAGE})"

SEARCH_REQUEST_PAGES = f"""
    SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY employee_id) AS INTEGER) AS page_position,
        employee_id, first_name, department, count(*) OVER (PARTITION BY term) AS total_matches
    FROM (SELECT DISTINCT {trim("coalesce(search_term, '')")} AS term FROM action_requests WHERE op = 'search')
    JOIN ({OVERLAY_VIEW}) ON {_search_predicate("('%' || lower(term) || '%')")}
    QUALIFY page_position <= 200"""

PROJECT_GOLD = f"""
    SELECT *, budget - spent AS remaining_budget, spent > budget AS is_over_budget,
        CAST(len(tags) AS INTEGER) AS tag_count
    FROM {PROJECTS}"""

_CLEARED = "list_contains(null_overrides, '#')"

OVERLAY_WITH_NULLS = f"""
    SELECT project_id, {each(f"if({_CLEARED}, NULL, coalesce(w.#, b.#)) AS #", PROJECT_PROPERTIES)},
        {each(f"if({_CLEARED}, 1, 0)", PROJECT_PROPERTIES, " + ")} AS cleared_count
    FROM project_sync b FULL JOIN project_write w USING (project_id)
    WHERE is_deleted IS NOT TRUE"""

RECONCILE_WITH_POLICY = f"""
    SELECT employee_id, {each("coalesce(b.#, w.#) AS #", ("first_name", "department", "hire_date"))},
        coalesce(w.salary, b.salary) AS salary, coalesce(b.status, w.status) AS status,
        coalesce(w.department_id, b.department_id) AS department_id, {HIGH_RISK_COLUMN},
        {each("if(b.# <> w.#, 1, 0)", ("first_name", "department", "hire_date", "status"), " + ")} AS overruled_edits
    FROM {MIRROR} b FULL JOIN employee_app_changes w USING (employee_id)
    WHERE is_deleted IS NOT TRUE"""


def _key_counts_sql(name: str, source: str, edits: str, key: str) -> str:
    return f"""
        SELECT '{name}' AS object_type, CAST(coalesce(sum(copies), 0) AS BIGINT) AS source_rows,
            count(copies) AS source_keys,
            {each("count(*) FILTER (kind = '#') AS #", ("deleted", "created", "orphaned", "edited", "untouched"))},
            count(*) FILTER (kind <> 'deleted') AS visible
        FROM (
            SELECT copies,
                CASE WHEN is_deleted THEN 'deleted' WHEN is_new THEN 'created' WHEN copies IS NULL THEN 'orphaned'
                     WHEN NOT is_new THEN 'edited' ELSE 'untouched' END AS kind
            FROM (SELECT {key}, count(*) AS copies FROM {source} GROUP BY ALL) FULL JOIN {edits} USING ({key}))"""


RECONCILE_ALL_TYPES = f"""
    {_key_counts_sql("employee", "employee_base", "employee_app_changes", "employee_id")}
    UNION ALL {_key_counts_sql("project", "project_sync", "project_write", "project_id")}
    UNION ALL {_key_counts_sql("assignment", "assignment_base", "(FROM assignment_edits WHERE tier = 'durable')", LINK_KEY)}"""

GOLD_MATERIALIZE = f"""
    SELECT *, CAST(floor((DATE '2026-04-01' - hire_date) / 365.25) AS INTEGER) AS years_of_service FROM {GOLD}"""
