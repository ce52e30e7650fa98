"""DuckDB reference SQL for the queries in :mod:`emenda.queries.actions` that can be expressed in SQL."""

from emenda.queries.common_sql import (
    MIRROR,
    ORIGIN,
    REFRESHED_SOURCE,
    REQUESTS,
    HIGH_RISK_COLUMN,
    durable_after_bridge,
    each,
    latest_per_key,
    parse_date,
    reconciled,
    trim,
)

_WRITES = ("create", "edit", "revert", "delete")
_IS_WRITE = f"""op IN ({each("'#'", _WRITES)})"""
_FIELDS = ("firstName", "department", "hireDate", "salary", "status", "property")
_TWO_MINUTE_WINDOW = "to_timestamp(floor(epoch_us(ts) / 120000000) * 120)"

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_BODIES = rf"""
    sent AS (
        SELECT *, coalesce(try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'), false) AS is_object
        FROM {REQUESTS} WHERE {_IS_WRITE}),
    fields AS (
        SELECT seq, key, arg_max(struct_pack(kind := type, text := value ->> '$'), id) AS field
        FROM sent, json_each(if(is_object, body, '{{}}')) GROUP BY ALL)"""


def _string_field_sql(field: str) -> str:
    return f"if(sent_{field}.kind = 'VARCHAR', sent_{field}.text, NULL)"


_VALIDATED = rf"""{_BODIES},
    cleaned AS (
        SELECT *, {trim(_string_field_sql("firstName"))} AS clean_name, {trim(_string_field_sql("department"))} AS clean_department,
            {parse_date(_string_field_sql("hireDate"))} AS clean_date,
            if(sent_salary.kind = 'NULL', '', {trim("sent_salary.text")}) AS amount,
            CASE WHEN amount = '' THEN 0
                 WHEN regexp_full_match(amount, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                      AND try_cast(amount AS DECIMAL(38, 20)) BETWEEN 0 AND 9999999999.99
                 THEN try_cast(amount AS DECIMAL(12, 2)) END AS clean_salary
        FROM sent LEFT JOIN (
            SELECT seq, {each("any_value(field) FILTER (key = '#') AS sent_#", _FIELDS)} FROM fields GROUP BY seq
        ) USING (seq)),
    validated AS (
        SELECT seq, op, employee_id,
            CASE WHEN employee_id IS NULL OR op = 'create' AND employee_id NOT LIKE 'app-%' THEN 'employee_id'
                 WHEN op = 'delete' THEN NULL
                 WHEN NOT is_object THEN 'body'
                 WHEN op = 'revert' THEN if(sent_property.text IN ('salary', 'status'), NULL, 'property')
                 WHEN op = 'create' AND coalesce(length(clean_name), 0) NOT BETWEEN 1 AND 120 THEN 'firstName'
                 WHEN op = 'create' AND coalesce(length(clean_department), 0) NOT BETWEEN 1 AND 120 THEN 'department'
                 WHEN op = 'create' AND clean_date IS NULL THEN 'hireDate'
                 WHEN sent_salary IS NOT NULL AND clean_salary IS NULL THEN 'salary'
                 WHEN sent_status IS NOT NULL
                      AND coalesce(sent_status.text, '') NOT IN ('active', 'on_leave', 'terminated') THEN 'status'
                 WHEN op = 'edit' AND sent_salary IS NULL AND sent_status IS NULL THEN 'empty' END AS error,
            if(error IS NULL AND op = 'create', clean_name, NULL) AS first_name,
            if(error IS NULL AND op = 'create', clean_department, NULL) AS department,
            if(error IS NULL AND op = 'create', clean_date, NULL) AS hire_date,
            if(error IS NULL AND op IN ('create', 'edit'), clean_salary, NULL) AS salary,
            CASE WHEN error IS NULL AND op = 'create' THEN coalesce(sent_status.text, 'active')
                 WHEN error IS NULL AND op = 'edit' THEN sent_status.text END AS status,
            if(error IS NULL AND op = 'revert', sent_property.text, NULL) AS property, ts, editor
        FROM cleaned)"""

VALIDATE_ACTIONS = f"WITH {_VALIDATED} SELECT * EXCLUDE (ts, editor) FROM validated"

PROTECTED_FIELD_WRITES = f"""
    WITH {_BODIES}
    SELECT seq, key AS field_name,
        CASE key WHEN 'employeeId' THEN 'key' WHEN 'isHighRisk' THEN 'computed' ELSE 'source' END AS property_class,
        employee_id, editor, seq IN (SELECT seq FROM fields WHERE key IN ('salary', 'status')) AS has_editable_field
    FROM sent JOIN fields USING (seq)
    WHERE op = 'edit' AND key IN ('employeeId', 'firstName', 'department', 'hireDate', 'isHighRisk')"""

_LAST_WRITTEN = """
    coalesce(last_value(if(op = 'create' OR j.# IS NOT NULL OR property = '#', [j.#], NULL) IGNORE NULLS) OVER so_far,
             [w.#])[1] AS #"""


def _replay_ctes(*ops: str) -> str:
    """Build CTEs that replay ``ops``: ``judged`` has every request, ``applied`` the edit row after each accepted one.

    An object is visible from the start if it already exists, or else from its first create, until the next delete.
    """
    return f"""{_VALIDATED},
    born AS (
        SELECT v.*, w.is_new AS stored_new, w.is_deleted IS TRUE AS stored_deleted,
            w.is_new IS NOT NULL OR b.employee_id IS NOT NULL AS is_known,
            min(seq) FILTER (op = 'create' AND error IS NULL) OVER (PARTITION BY employee_id) AS first_create,
            is_known OR coalesce(seq > first_create, false) AS is_born
        FROM validated v LEFT JOIN employee_write w USING (employee_id)
        LEFT JOIN (SELECT DISTINCT employee_id FROM employee_base) b USING (employee_id)
        WHERE op IN ({each("'#'", ops)})),
    judged AS (
        SELECT *, is_born AND NOT stored_deleted
                AND count(*) FILTER (is_born AND op = 'delete' AND error IS NULL) OVER earlier = 0 AS is_visible,
            CASE WHEN error IS NOT NULL THEN 'invalid'
                 WHEN op = 'create' THEN if(is_born, 'conflict', 'created')
                 WHEN op = 'edit' THEN if(is_visible, 'ok', 'not_found')
                 WHEN op = 'delete' THEN if(is_visible, 'deleted', 'not_found')
                 WHEN stored_new OR is_born AND NOT is_known THEN 'conflict'
                 WHEN NOT stored_new THEN 'ok'
                 WHEN count(*) FILTER (is_known AND op IN ('edit', 'delete') AND error IS NULL) OVER earlier > 0
                 THEN 'ok' ELSE 'not_found' END AS outcome
        FROM born
        WINDOW earlier AS (PARTITION BY employee_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    applied AS (
        SELECT seq, op, employee_id,
            {each(_LAST_WRITTEN, ("first_name", "department", "hire_date", "salary", "status"))}, w.department_id,
            coalesce(stored_new, NOT is_known) AS is_new,
            stored_deleted OR bool_or(op = 'delete') OVER so_far AS is_deleted, j.editor, ts AS updated_at
        FROM judged j LEFT JOIN employee_write w USING (employee_id)
        WHERE outcome IN ('created', 'ok', 'deleted')
        WINDOW so_far AS (PARTITION BY employee_id ORDER BY seq)),
    hot AS (
        SELECT * FROM employee_write ANTI JOIN applied USING (employee_id)
        UNION ALL
        SELECT * EXCLUDE (seq, op) FROM applied QUALIFY seq = max(seq) OVER (PARTITION BY employee_id))"""


_REPLAY_CTES = _replay_ctes(*_WRITES)

ACTION_OUTCOMES = f"""
    WITH {_REPLAY_CTES}
    SELECT seq, op, employee_id, outcome,
        CASE outcome WHEN 'ok' THEN 200 WHEN 'created' THEN 201 WHEN 'deleted' THEN 204 WHEN 'invalid' THEN 400
                     WHEN 'not_found' THEN 404 WHEN 'conflict' THEN 409 END AS status_code
    FROM judged"""

REPLAY_ACTIONS = f"WITH {_REPLAY_CTES} SELECT * FROM hot"
CREATE_OBJECTS = f"WITH {_replay_ctes('create')} SELECT * FROM hot"
EDIT_OBJECTS = f"WITH {_replay_ctes('edit')} SELECT * FROM hot"
REVERT_PROPERTIES = f"WITH {_replay_ctes('revert')} SELECT * FROM hot"
DELETE_OBJECTS = f"WITH {_replay_ctes('delete')} SELECT * FROM hot"

ACTIONS_TO_GOLD = f"WITH {_REPLAY_CTES} SELECT * FROM {reconciled(MIRROR, durable_after_bridge('hot'), HIGH_RISK_COLUMN)}"

_CYCLE_COLUMNS = f"""
    {HIGH_RISK_COLUMN}, b.salary AS source_salary, _etl_run_id, w.salary IS NOT NULL AS salary_overridden,
    {ORIGIN} AS object_origin"""

OBJECT_LAYER_CYCLE = f"""
    WITH {_REPLAY_CTES} SELECT * FROM {reconciled(latest_per_key(REFRESHED_SOURCE), durable_after_bridge("hot"), _CYCLE_COLUMNS)}"""

STREAM_ACTIONS = f"""
    WITH {_REPLAY_CTES}
    SELECT seq, op, employee_id, editor, NOT is_deleted AS visible,
        {each("if(is_deleted, NULL, coalesce(a.#, b.#)) AS #")}
    FROM applied a LEFT JOIN {MIRROR} b USING (employee_id)"""

_PROPERTY_WRITES = f"""
    SELECT seq, '#' AS property, employee_id, editor, CAST(# AS VARCHAR) AS value, {_TWO_MINUTE_WINDOW} AS run
    FROM judged j WHERE outcome = 'ok' AND (# IS NOT NULL OR j.property = '#')"""

LOST_UPDATES = f"""
    WITH {_REPLAY_CTES}
    SELECT seq, property, employee_id, editor, value AS lost_value,
        lead(seq) OVER onward AS next_seq, lead(editor) OVER onward AS next_editor
    FROM ({each(_PROPERTY_WRITES, ("salary", "status"), " UNION ALL ")})
    WINDOW onward AS (PARTITION BY employee_id, property ORDER BY seq)
    QUALIFY next_editor <> editor AND lead(value) OVER onward IS DISTINCT FROM value AND lead(run) OVER onward = run"""

BULK_EDIT_BY_FILTER = f"""
    WITH raised AS (
        SELECT employee_id, CAST(round(salary * 1.03, 2) AS DECIMAL(12, 2)) AS new_salary
        FROM {reconciled(MIRROR, "employee_write")} WHERE status = 'active' AND salary <= 200000 AND new_salary >= 0)
    SELECT * FROM employee_write ANTI JOIN raised USING (employee_id)
    UNION ALL
    SELECT employee_id, first_name, department, hire_date, new_salary, status, department_id, is_new IS TRUE, false,
        'bulk-raise', TIMESTAMPTZ '2026-04-01 00:00:00+00'
    FROM raised LEFT JOIN employee_write USING (employee_id)"""

DETECT_CONFLICTS = f"""
    SELECT seq, employee_id, expected_updated_at, updated_at AS stored_updated_at,
        CASE WHEN expected_updated_at IS DISTINCT FROM updated_at THEN 'stale'
             WHEN seq = winner THEN 'ok' ELSE 'lost_race' END AS verdict,
        winner AS winner_seq
    FROM (
        SELECT *, min(seq) FILTER (expected_updated_at = updated_at) OVER (PARTITION BY employee_id) AS winner
        FROM {REQUESTS} LEFT JOIN employee_write USING (employee_id)
        WHERE op IN ('edit', 'revert', 'delete') AND employee_id IS NOT NULL AND expected_updated_at IS NOT NULL)"""

ATTRIBUTE_ACTIONS = f"""
    SELECT editor, {each("count(*) FILTER (op = '#') AS #s", _WRITES)}, count(DISTINCT employee_id) AS objects,
        min(ts) AS first_at, max(ts) AS last_at
    FROM {REQUESTS} WHERE {_IS_WRITE} GROUP BY editor"""

HOT_OBJECTS = f"""
    SELECT employee_id, count(*) AS estimated_requests, CAST(sum(count(*)) OVER () AS BIGINT) AS total_requests
    FROM {REQUESTS} WHERE op IN ('edit', 'revert', 'delete') AND employee_id IS NOT NULL
    GROUP BY employee_id QUALIFY estimated_requests >= 0.001 * total_requests"""

STREAM_REQUEST_RATES = f"""
    SELECT {_TWO_MINUTE_WINDOW} AS window_start, op, count(*) AS requests, count(DISTINCT employee_id) AS objects,
        count(batch_id) AS batched
    FROM {REQUESTS} WHERE {_IS_WRITE} GROUP BY ALL"""
