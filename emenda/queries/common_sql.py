"""DuckDB SQL fragments shared by the reference queries. Table names match those in the input folder."""

from collections.abc import Sequence

PROPERTIES = (
    "first_name",
    "department",
    "hire_date",
    "salary",
    "status",
    "department_id",
)
LINK_PROPERTIES = ("role", "start_date")
PROJECT_PROPERTIES = (
    "project_name",
    "parent_project_id",
    "lead_employee_id",
    "priority",
    "budget",
    "spent",
    "progress",
    "is_billable",
    "due_at",
    "tags",
    "site",
)

LINK_KEY = "employee_id, project_id"
RUN_TIME = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
ORIGIN = "CASE WHEN w.is_new THEN 'app-created' WHEN NOT w.is_new THEN 'app-edited' ELSE 'source' END"


def each(
    template: str, names: Sequence[str] = PROPERTIES, separator: str = ", "
) -> str:
    """Render ``template`` once per name, substituting the name for every ``#``, and join with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def trim(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_date(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND ({expr}) >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def latest_per_key(
    table: str,
    key: str = "employee_id",
    names: Sequence[str] = PROPERTIES,
    first: str = "",
) -> str:
    order_by = each("# DESC NULLS LAST", ("_etl_ts", *names, "_etl_run_id"))
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {first} {order_by}) = 1)"


def reconciled(
    source: str,
    edits: str,
    extra_columns: str = "",
    key: str = "employee_id",
    names: Sequence[str] = PROPERTIES,
) -> str:
    """Build SQL that overlays ``edits`` (alias ``w``) on ``source`` (alias ``b``). ``extra_columns`` may use both."""
    return f"""(
        SELECT {key}, {each("coalesce(w.#, b.#) AS #", names)}, {extra_columns}
        FROM {source} b FULL JOIN {edits} w USING ({key})
        WHERE w.is_deleted IS NOT TRUE)"""


def durable_after_bridge(hot_table: str) -> str:
    """Build SQL for the durable employee edits after a bridge run upserts new and updated rows from ``hot_table``."""
    return f"""(
        WITH copied AS (
            SELECT h.*, {RUN_TIME} FROM {hot_table} h LEFT JOIN employee_app_changes d USING (employee_id)
            WHERE d.src_updated_at IS NULL OR h.updated_at > d.src_updated_at)
        SELECT * FROM employee_app_changes ANTI JOIN copied USING (employee_id)
        UNION ALL SELECT * FROM copied)"""


HIGH_RISK_COLUMN = "coalesce(w.salary, b.salary) > 200000 AS is_high_risk"
MIRROR = latest_per_key("employee_base")
GOLD = reconciled(MIRROR, "employee_app_changes", HIGH_RISK_COLUMN)
PROJECTS = reconciled(
    "project_sync", "project_write", key="project_id", names=PROJECT_PROPERTIES
)

REQUESTS = "(SELECT DISTINCT *, coalesce(email, user_name, 'local-demo-user') AS editor FROM action_requests)"

VALID_LINES = f"""(
    SELECT DISTINCT run_mode, line_id, employee_id, first_name, department, try_cast(hire_date AS DATE) AS hire_date,
        try_cast(salary AS DECIMAL(12, 2)) AS salary, status, department_id, run_id AS _etl_run_id, batch_ts AS _etl_ts
    FROM employee_extract e
    WHERE employee_id <> ''
        AND (e.hire_date IS NULL OR {parse_date("e.hire_date")} IS NOT NULL)
        AND (e.salary IS NULL OR regexp_full_match(e.salary, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?')))"""

LATEST_REFRESH_ROWS = f"""(
    SELECT * EXCLUDE (run_mode, line_id) FROM {VALID_LINES} WHERE run_mode = 'refresh'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY _etl_ts DESC, line_id DESC) = 1)"""

REFRESHED_SOURCE = f"""(
    WITH winners AS {LATEST_REFRESH_ROWS}
    SELECT * FROM employee_base ANTI JOIN winners USING (employee_id)
    UNION ALL SELECT winners.* FROM winners LEFT JOIN employee_base USING (employee_id))"""


def latest_feed_changes(condition: str = "true") -> str:
    changes = f"""employee_base_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete') AND {condition}"""
    return latest_per_key(changes, first="_commit_version DESC, _change_type DESC,")


def mirror_after(condition: str = "true") -> str:
    """Build SQL for the deduplicated source after applying the change feed rows that match ``condition``."""
    return f"""(
        WITH winners AS {latest_feed_changes(condition)}
        SELECT * FROM {MIRROR} ANTI JOIN winners USING (employee_id)
        UNION ALL
        SELECT employee_id, {each("#")}, _etl_run_id, _etl_ts FROM winners WHERE _change_type <> 'delete')"""
