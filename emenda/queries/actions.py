"""Queries that validate, evaluate, apply and aggregate user action requests on employees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emenda.jobs import actions as jobs
from emenda.jobs.cycle import requests_to_gold, run_cycle
from emenda.jobs.tables import read_durable_layer
from emenda.model.spec import Action
from emenda.model.workforce import EMPLOYEE
from emenda.operators import concurrency, outcomes, traffic, validation
from emenda.operators.layer import Layer
from emenda.operators.reconcile import ORIGIN, gold, overlay
from emenda.queries.dataset import RUN_TIME, Dataset
from emenda.streaming import requests as streams


def validate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each create, edit, revert and delete request with its first validation error or its cleaned values."""
    dataset = Dataset(spark, folder)
    input_columns = [prop.name for prop in EMPLOYEE.of_kind("source", "editable")]
    validated = jobs.validate_and_quarantine_requests(
        dataset.trial_warehouse(), EMPLOYEE, dataset.requests()
    )
    return validated.selectExpr(
        "seq", "op", "employee_id", "error", *input_columns, "property"
    )


def protected_field_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edit requests that try to write a key, an upstream-owned property or a computed property."""
    return validation.protected_field_writes(
        EMPLOYEE, Dataset(spark, folder).requests()
    )


def action_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and HTTP status of each request when the log is replayed in order."""
    dataset = Dataset(spark, folder)
    request_outcomes = outcomes.with_status_code(
        outcomes.action_outcomes(dataset.immediate(EMPLOYEE), dataset.requests())
    )
    return request_outcomes.selectExpr(
        "seq", "op", "employee_id", "outcome", "status_code"
    )


def replay_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after replaying the full request log."""
    return _hot_store_after(Dataset(spark, folder), EMPLOYEE.actions())


def create_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after applying only the create requests."""
    return _hot_store_after(Dataset(spark, folder), EMPLOYEE.actions("create"))


def edit_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after applying only the edit requests."""
    return _hot_store_after(Dataset(spark, folder), EMPLOYEE.actions("edit"))


def revert_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after applying only the revert requests."""
    return _hot_store_after(Dataset(spark, folder), EMPLOYEE.actions("revert"))


def delete_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after applying only the delete requests."""
    return _hot_store_after(Dataset(spark, folder), EMPLOYEE.actions("delete"))


def bulk_edit_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot edit store after a 3% raise for every active employee who is not high-risk."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_base", "employee_write"
    )
    jobs.bulk_edit(
        warehouse,
        EMPLOYEE,
        action_id=f"raise-{RUN_TIME.date()}",
        condition="status = 'active' AND NOT is_high_risk",
        values={"salary": "round(salary * 1.03, 2)"},
        editor="bulk-raise",
        now=RUN_TIME,
    )
    return warehouse.read("employee_write")


def actions_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold view after applying the request log and running the bridge."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(
        "employee_base", "employee_write", "employee_app_changes"
    )
    return requests_to_gold(warehouse, EMPLOYEE, dataset.requests(), RUN_TIME)


def object_layer_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees with their source and effective salaries after one request, refresh and bridge cycle."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(
        "employee_base", "employee_write", "employee_app_changes"
    )
    run_cycle(
        warehouse,
        EMPLOYEE,
        dataset.requests(),
        dataset.read("employee_extract"),
        RUN_TIME,
    )
    return gold(
        read_durable_layer(warehouse.snapshot(), EMPLOYEE),
        "source.salary AS source_salary",
        "source._etl_run_id",
        "edit.salary IS NOT NULL AS salary_overridden",
        f"{ORIGIN} AS object_origin",
    )


def detect_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each versioned request against the stored version, treating all requests as concurrent."""
    dataset = Dataset(spark, folder)
    return concurrency.detect_conflicts(
        EMPLOYEE, dataset.read("employee_write"), dataset.requests()
    )


def optimistic_lock_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Check each versioned request against the version produced by the preceding requests."""
    dataset = Dataset(spark, folder)
    return concurrency.optimistic_lock_replay(
        EMPLOYEE, dataset.read("employee_write"), dataset.requests()
    )


def lost_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The writes that another editor replaced before the bridge could copy them."""
    dataset = Dataset(spark, folder)
    return concurrency.lost_updates(dataset.immediate(EMPLOYEE), dataset.requests())


def attribute_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize write requests per editor."""
    return traffic.attribute_actions(EMPLOYEE, Dataset(spark, folder).requests())


def daily_edit_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and cumulative counts of the distinct employees and editors in write requests."""
    return traffic.daily_edit_reach(EMPLOYEE, Dataset(spark, folder).requests())


def hot_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employees targeted by at least 0.1% of all write requests."""
    return traffic.hot_objects(EMPLOYEE, Dataset(spark, folder).requests())


def stream_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log and return the employee's state after each accepted request."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base", "employee_write")
    streams.stream_actions(
        warehouse, EMPLOYEE, dataset.stream("action_requests")
    ).awaitTermination()
    return warehouse.read("employee_action_results")


def stream_live_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests and source changes together and return the user-facing overlay."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base", "employee_write")
    input_streams = dataset.stream("action_requests"), dataset.stream(
        "employee_base_feed"
    )
    streams.stream_live_overlay(warehouse, EMPLOYEE, *input_streams).awaitTermination()
    mirror = (
        warehouse.read("employee_mirror_state")
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )
    return overlay(
        Layer(EMPLOYEE, mirror, warehouse.read("employee_write"), keyed=True),
        f"{ORIGIN} AS object_origin",
    )


def stream_request_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log and return write request counts per bridge interval and operation."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse()
    streams.stream_request_rates(
        warehouse, EMPLOYEE, dataset.stream("action_requests")
    ).awaitTermination()
    return warehouse.read("employee_request_rates")


def _hot_store_after(dataset: Dataset, actions: Sequence[Action]) -> DataFrame:
    warehouse = dataset.trial_warehouse("employee_base", "employee_write")
    jobs.apply_requests(warehouse, EMPLOYEE, dataset.requests(), actions)
    return warehouse.read("employee_write")
