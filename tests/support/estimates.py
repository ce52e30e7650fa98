"""Accuracy checks that compare approximate queries with exact results. Each check is named after its query."""

import math
from statistics import fmean

from emenda.queries.common_sql import GOLD, REQUESTS
from emenda.queries.edits_sql import NEW_EDIT_STATES
from emenda.queries.objects_sql import OBJECT_PROVENANCE
from tests.support.brute_force import group_rows, build_link_graph
from tests.support.tables import Tables


def _pair_with_exact(rows, exact_by_key: dict, key: str):
    assert len(rows) == len(exact_by_key) and {row[key] for row in rows} == set(
        exact_by_key
    )
    return [(row, exact_by_key[row[key]]) for row in rows]


def _assert_quantiles(values, estimates: dict):
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )


def _assert_close(estimate, exact, rel_tol):
    assert estimate >= 0 and abs(estimate - exact) <= max(2, rel_tol * exact)


def bridge_lag_quantiles(tables: Tables, rows):
    lag_sql = f"""
        SELECT CAST(pulled_at AS DATE) AS day, epoch_us(pulled_at) - epoch_us(updated_at) AS lag
        FROM ({NEW_EDIT_STATES})"""
    for row, states in _pair_with_exact(
        rows, group_rows(tables.sql(lag_sql), "day"), "pull_day"
    ):
        lags = [state["lag"] for state in states]
        assert (row["states"], row["max_lag_us"]) == (len(lags), max(lags))
        assert row["over_cadence"] == sum(lag > 120_000_000 for lag in lags)
        _assert_quantiles(
            lags,
            {0.5: row["p50_lag_us"], 0.9: row["p90_lag_us"], 0.99: row["p99_lag_us"]},
        )


def salary_quantiles(tables: Tables, rows):
    salary_rows = tables.sql(f"SELECT * FROM {GOLD} WHERE salary IS NOT NULL")
    for row, employees in _pair_with_exact(
        rows, group_rows(salary_rows, "department_id"), "department_id"
    ):
        assert row["employees"] == len(employees)
        salaries = [employee["salary"] for employee in employees]
        _assert_quantiles(
            salaries,
            {0.1: row["p10_salary"], 0.5: row["p50_salary"], 0.9: row["p90_salary"]},
        )


def daily_edit_reach(tables: Tables, rows):
    writes = tables.sql(
        f"""
        SELECT CAST(ts AS DATE) AS day, employee_id, editor FROM {REQUESTS}
        WHERE op IN ('create', 'edit', 'revert', 'delete') AND employee_id IS NOT NULL"""
    )
    for row, daily_requests in _pair_with_exact(
        rows, group_rows(writes, "day"), "request_day"
    ):
        assert row["requests"] == len(daily_requests)
        _assert_close(
            row["objects"],
            len({request["employee_id"] for request in daily_requests}),
            0.05,
        )
        _assert_close(
            row["editors"], len({request["editor"] for request in daily_requests}), 0.05
        )
        cumulative_ids = {
            request["employee_id"]
            for request in writes
            if request["day"] <= row["request_day"]
        }
        _assert_close(row["objects_to_date"], len(cumulative_ids), 0.05)


def colleague_counts(tables: Tables, rows):
    adjacency = build_link_graph(tables)
    employee_projects = {
        key: projects
        for (object_type, key), projects in adjacency.items()
        if object_type == "employee"
    }
    for row, projects in _pair_with_exact(rows, employee_projects, "employee_id"):
        assert row["projects"] == len(projects)
        _assert_close(
            row["colleagues"],
            len(set().union(*(adjacency[project] for project in projects))) - 1,
            0.1,
        )


def salary_override_review(tables: Tables, rows):
    """Evaluate predictions on the source salaries of employees with overrides, which are held out from training."""
    employees = tables.sql(OBJECT_PROVENANCE)
    overridden = {
        row["employee_id"]: row
        for row in employees
        if row["salary_override"] is not None
    }
    training = [
        row
        for row in employees
        if row["salary_override"] is None and (row["salary"] or 0) > 0
    ]
    by_department = group_rows(
        (row for row in training if row["department_id"] is not None), "department_id"
    )
    log_means = {
        key: fmean(math.log(row["salary"]) for row in members)
        for key, members in by_department.items()
    }
    predictions, errors, baseline_errors = {}, [], []
    for row, employee in _pair_with_exact(rows, overridden, "employee_id"):
        predicted = row["expected_salary"]
        assert (
            row["salary_override"] == employee["salary_override"]
            and 0 < predicted < math.inf
        )
        assert (
            predictions.setdefault(
                (employee["department_id"], employee["hire_date"]), predicted
            )
            == predicted
        )
        assert row["flagged"] == (
            not predicted / 2 <= row["salary_override"] <= predicted * 2
        )
        if (employee["source_salary"] or 0) > 0:
            baseline = log_means.get(employee["department_id"]) or fmean(
                math.log(row["salary"]) for row in training
            )
            errors.append(
                abs(math.log(predicted) - math.log(employee["source_salary"]))
            )
            baseline_errors.append(abs(baseline - math.log(employee["source_salary"])))
    assert sum(errors) <= 1.05 * sum(baseline_errors)
