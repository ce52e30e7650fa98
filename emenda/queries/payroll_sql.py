"""DuckDB SQL equivalents of the queries in :mod:`emenda.queries.payroll` that have exact results."""

from emenda.queries.common_sql import GOLD, MIRROR, PROJECTS, reconciled
from emenda.queries.links_sql import LIVE_LINKS

_SOURCE_VALUES = "b.salary AS base_salary, b.department_id AS base_department_id"
_EMPLOYEES = reconciled(MIRROR, "employee_app_changes", _SOURCE_VALUES)


def _sum_amount_sql(column: str) -> str:
    return f"CAST(coalesce(sum({column}), 0) AS DECIMAL(22, 2))"


PAYROLL_ROLLUP = f"""
    SELECT
        CASE grouping(department, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'department' ELSE 'total' END AS group_level,
        department, status, count(*) AS headcount, count(*) FILTER (salary > 200000) AS high_risk,
        {_sum_amount_sql("salary")} AS total_salary, {_sum_amount_sql("base_salary")} AS source_salary,
        count(*) FILTER (coalesce(salary > 200000, false) <> coalesce(base_salary > 200000, false)) AS risk_flipped
    FROM {_EMPLOYEES} GROUP BY ROLLUP (department, status)"""

DEPARTMENT_MEMBERS = f"""
    WITH employees AS (SELECT *, department_id IS DISTINCT FROM base_department_id AS moved FROM {_EMPLOYEES})
    SELECT d.department_id, department_name, count(employee_id) AS members,
        count(*) FILTER (salary > 200000) AS high_risk, {_sum_amount_sql("salary")} AS total_salary,
        count(*) FILTER (moved) AS moved_in,
        (SELECT count(*) FROM employees WHERE moved AND base_department_id = d.department_id) AS moved_out
    FROM departments d LEFT JOIN employees USING (department_id)
    WHERE NOT is_deleted GROUP BY d.department_id, department_name"""

PROJECT_STAFFING = f"""
    SELECT project_id, count(employee_id) AS staff, count(*) FILTER (status = 'active') AS active_staff,
        count(*) FILTER (is_high_risk) AS high_risk_staff, {_sum_amount_sql("salary")} AS total_salary,
        count(DISTINCT role) AS roles, min(start_date) AS first_start
    FROM {PROJECTS} LEFT JOIN ({LIVE_LINKS}) USING (project_id) LEFT JOIN {GOLD} USING (employee_id)
    GROUP BY project_id"""
