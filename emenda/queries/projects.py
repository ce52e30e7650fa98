"""Write-path queries for the project type, covering arrays, structs, explicit nulls and a one-to-one link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emenda.jobs.actions import apply_exclusive_requests, apply_requests
from emenda.jobs.cycle import run_cycle
from emenda.jobs.tables import read_durable_layer
from emenda.model.workforce import EMPLOYEE, PROJECT
from emenda.operators.patches import normalize_names_sql
from emenda.operators.reconcile import ORIGIN, overlay_with_nulls
from emenda.queries.dataset import RUN_TIME, Dataset


def replay_project_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all project create, edit, revert, clear and delete requests, and return the resulting hot store."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("project_sync", "project_write")
    apply_requests(warehouse, PROJECT, dataset.read("project_requests"))
    return warehouse.read("project_write").withColumn(
        "null_overrides", expr(normalize_names_sql("null_overrides"))
    )


def set_project_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Apply project lead requests and return their outcomes. An employee may lead at most one project."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(
        "project_sync", "project_write", "employee_base", "employee_write"
    )
    outcomes = apply_exclusive_requests(
        warehouse,
        PROJECT,
        "lead_employee_id",
        dataset.read("project_requests"),
        EMPLOYEE,
    )
    return outcomes.withColumnRenamed("target_after", "lead_after")


def project_layer_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return reconciled projects, including explicit nulls, after requests, the upstream refresh and the bridge run."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse()
    inputs = map(dataset.read, ("project_requests", "project_extract"))
    seed_paths = {
        "source": dataset.path("project_sync"),
        "hot": dataset.path("project_write"),
    }
    run_cycle(warehouse, PROJECT, *inputs, RUN_TIME, **seed_paths, bridge_first=True)
    projects = overlay_with_nulls(
        read_durable_layer(warehouse.snapshot(), PROJECT), f"{ORIGIN} AS object_origin"
    )
    return projects.join(
        warehouse.read("project_lineage"), PROJECT.keys, "left"
    ).selectExpr(
        *PROJECT.object_columns,
        "cleared_count",
        *PROJECT.computed_sql,
        "_etl_run_id",
        "object_origin",
    )
