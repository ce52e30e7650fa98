"""Queries on reconciled objects: views, provenance, search and materialized tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from emenda.jobs import publish, setup
from emenda.jobs.actions import process_get_requests
from emenda.model.spec import Property
from emenda.model.workforce import ASSIGNMENT, EMPLOYEE, PROJECT
from emenda.operators import reconcile, search
from emenda.queries.dataset import RUN_TIME, Dataset

SEARCHED_COLUMNS = ("employee_id", "first_name", "department")

HR_SYSTEM_POLICY = dict.fromkeys(
    ("first_name", "department", "hire_date", "status"), reconcile.SOURCE_AUTHORITATIVE
)


def setup_object_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the employee tables and view twice to exercise idempotency, then list the namespace's relations."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse()
    for _ in range(2):
        setup.register_object(
            warehouse,
            EMPLOYEE,
            data.read("employee_base"),
            data.read("employee_app_changes"),
        )
    return setup.list_relations(warehouse)


def gold_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analyst-facing ``employee_gold`` view: source rows overlaid with durable edits, plus the risk flag."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_base", "employee_app_changes"
    )
    return warehouse.namespace.table(setup.register_object(warehouse, EMPLOYEE))


def overlay_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-facing ``employee_overlay`` view: one row per employee, with hot edits applied."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_base", "employee_write"
    )
    return warehouse.namespace.table(setup.register_hot_store(warehouse, EMPLOYEE))


def object_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's effective, source and override values, last editor and origin."""
    return reconcile.get_provenance(Dataset(spark, folder).immediate(EMPLOYEE))


def objects_exist(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each employee id in the request log as visible, deleted or unknown."""
    data = Dataset(spark, folder)
    return search.objects_exist(data.immediate(EMPLOYEE), data.requests())


def get_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each logged ``get`` request that matches an employee."""
    data = Dataset(spark, folder)
    return process_get_requests(
        data.trial_warehouse("employee_base", "employee_write"),
        EMPLOYEE,
        data.requests(),
    )


def search_objects(
    spark: SparkSession, folder: str, term: str = " VoR_e "
) -> DataFrame:
    """Return all employees whose id, name or department matches ``term``."""
    matches = search.search_objects(
        object_provenance(spark, folder), term, SEARCHED_COLUMNS
    )
    return matches.selectExpr(*EMPLOYEE.object_columns, "object_origin")


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the console's default page: the first employees in id order, unfiltered."""
    return search.list_objects(object_provenance(spark, folder), EMPLOYEE.keys)


def console_page(spark: SparkSession, folder: str, term: str = " LAB ") -> DataFrame:
    """Return the first page of employees matching ``term``, ordered by id and with provenance."""
    matches = search.search_objects(
        object_provenance(spark, folder), term, SEARCHED_COLUMNS
    )
    return search.list_objects(matches, EMPLOYEE.keys)


def console_page_metrics(
    spark: SparkSession, folder: str, term: str = " LAB "
) -> DataFrame:
    """Compute the console's summary metrics for :func:`console_page`."""
    return reconcile.object_metrics(EMPLOYEE, console_page(spark, folder, term))


def object_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the console's summary metrics for all employees."""
    return reconcile.object_metrics(EMPLOYEE, object_provenance(spark, folder))


def search_request_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of employees for each distinct search term in the request log."""
    data = Dataset(spark, folder)
    employees = reconcile.overlay(data.immediate(EMPLOYEE)).selectExpr(
        *SEARCHED_COLUMNS
    )
    return search.get_search_pages(
        employees,
        search.extract_search_terms(data.requests()),
        EMPLOYEE.keys,
        SEARCHED_COLUMNS,
    )


def project_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return reconciled projects with their computed properties, driven entirely by the object type spec."""
    PROJECT.check(spark)
    return reconcile.gold(Dataset(spark, folder).durable(PROJECT))


def overlay_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return reconciled projects, with explicit null overrides clearing values and links."""
    return reconcile.overlay_with_nulls(Dataset(spark, folder).immediate(PROJECT))


def reconcile_with_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile employees, treating the source as authoritative for all but salary and the department link."""
    return reconcile.reconcile_with_policy(
        Dataset(spark, folder).durable(EMPLOYEE), HR_SYSTEM_POLICY
    )


def reconcile_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize reconciled employees, projects and assignments in one run and return a report covering all keys."""
    specs = (EMPLOYEE, PROJECT, ASSIGNMENT)
    tables = [
        table for spec in specs for table in (spec.source_table, spec.durable_table)
    ]
    return publish.materialize_types(
        Dataset(spark, folder).trial_warehouse(*tables), specs
    )


def gold_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize reconciled employees with years of service, plus an employee directory without personal data."""
    tenure = Property(
        "years_of_service",
        "int",
        "computed",
        reconcile.whole_years_since("hire_date", RUN_TIME.date()),
    )
    spec = replace(EMPLOYEE, properties=(*EMPLOYEE.properties, tenure))
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_base", "employee_app_changes"
    )
    return publish.materialize_gold(
        warehouse, spec, {"directory": ("employee_id", "department", "status")}
    )
