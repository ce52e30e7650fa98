"""Reports on reconciled employees. Unlike the other operators, these are specific to the workforce model."""

from pyspark.sql import DataFrame

from emenda.model.workforce import HIGH_RISK_SALARY
from emenda.operators.audit import QUANTILE_ACCURACY
from emenda.operators.layer import Layer
from emenda.operators.reconcile import gold, overlay
from emenda.plans.keyed import aggregate, join_lookup, union_all


def payroll_rollup(employees: Layer) -> DataFrame:
    """Roll up headcount, risk, and reconciled and source payroll by department and status, by department, and overall."""
    objects = gold(employees, "source.salary AS source_salary")
    detail = aggregate(
        objects,
        ["department", "status"],
        headcount="count(*)",
        high_risk="count_if(is_high_risk)",
        total_salary=_sum_amount_sql("salary"),
        source_salary=_sum_amount_sql("source_salary"),
        risk_flipped=f"count_if((is_high_risk IS TRUE) != ((source_salary > {HIGH_RISK_SALARY}) IS TRUE))",
    )
    # Sum the detail rows instead of using ROLLUP, which omits the grand total when the input is empty.
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {data_type})"
        for name, data_type in detail.dtypes[2:]
    }
    levels = {
        "detail": detail,
        "department": aggregate(detail, ["department"], **sum_exprs),
        "total": aggregate(detail, [], **sum_exprs),
    }
    return union_all(
        [
            df.selectExpr(f"'{level}' AS group_level", "*")
            for level, df in levels.items()
        ]
    )


def salary_quantiles(employees: Layer) -> DataFrame:
    """Return the count and approximate 10th, 50th and 90th percentiles of non-null salaries per ``department_id``."""
    quantiles = f"percentile_approx(salary, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    return aggregate(
        overlay(employees).filter("salary IS NOT NULL"),
        ["department_id"],
        employees="count(*)",
        p10_salary=f"{quantiles}[0]",
        p50_salary=f"{quantiles}[1]",
        p90_salary=f"{quantiles}[2]",
    )


def department_members(employees: Layer, departments: Layer) -> DataFrame:
    """Return headcount, payroll, and transfers in and out caused by user edits for each live department."""
    flows = aggregate(
        gold(employees, "source.department_id AS home_id"),
        ["department_id", "home_id"],
        members="count(*)",
        high_risk="count_if(is_high_risk)",
        salary="sum(salary)",
    )
    moved_count = "IF(department_id <=> home_id, 0L, members)"
    unpivoted = flows.selectExpr(
        f"""stack(2, department_id, members, high_risk, salary, {moved_count}, 0L, home_id, 0L, 0L, NULL, 0L, {moved_count})
            AS (department_id, members, high_risk, salary, moved_in, moved_out)"""
    )
    count_columns = ("members", "high_risk", "moved_in", "moved_out")
    totals = aggregate(
        unpivoted,
        ["department_id"],
        **{name: f"sum({name})" for name in (*count_columns, "salary")},
    )
    report = (
        overlay(departments)
        .join(totals, "department_id", "left")
        .fillna(0, list(count_columns))
    )
    return report.selectExpr(
        "department_id",
        "department_name",
        *count_columns[:2],
        f"{_amount_sql('salary')} AS total_salary",
        *count_columns[2:],
    )


def project_staffing(
    assignments: Layer, employees: Layer, projects: Layer
) -> DataFrame:
    """Return the headcount, payroll, distinct role count and earliest start date of each live project's live staff."""
    employee_lookup = gold(employees).selectExpr(
        "employee_id", "salary", "status = 'active' AS is_active", "is_high_risk"
    )
    staffing = aggregate(
        join_lookup(overlay(assignments), employee_lookup, ["employee_id"], "inner"),
        ["project_id"],
        staff="count(*)",
        active_staff="count_if(is_active)",
        high_risk_staff="count_if(is_high_risk)",
        salary="sum(salary)",
        roles="count(DISTINCT role)",
        first_start="min(start_date)",
    )
    count_columns = ["staff", "active_staff", "high_risk_staff"]
    report = (
        projects.live_keys()
        .join(staffing, "project_id", "left")
        .fillna(0, [*count_columns, "roles"])
    )
    return report.selectExpr(
        "project_id",
        *count_columns,
        f"{_amount_sql('salary')} AS total_salary",
        "roles",
        "first_start",
    )


def _amount_sql(total: str) -> str:
    return f"CAST(coalesce({total}, 0) AS decimal(22,2))"


def _sum_amount_sql(column: str) -> str:
    return _amount_sql(f"sum({column})")
