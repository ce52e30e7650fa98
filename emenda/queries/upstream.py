"""Queries for upstream ingestion into the source table and for the source table's change feed."""

from pyspark.sql import DataFrame, SparkSession

from emenda.jobs.feeds import apply_source_feed
from emenda.jobs.ingest import append_source, refresh_source
from emenda.model.workforce import EMPLOYEE
from emenda.operators import feeds, ingest
from emenda.queries.dataset import Dataset
from emenda.streaming import source as streams


def source_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the upstream refresh runs into the source table and return the result."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base")
    refresh_source(warehouse, EMPLOYEE, dataset.read("employee_extract"))
    return warehouse.read("employee_base")


def source_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the upstream batches of new employees to the source table and return the result."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base")
    append_source(warehouse, EMPLOYEE, dataset.read("employee_extract"))
    return warehouse.read("employee_base")


def run_rows(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Return the source rows written by one upstream run (the latest by default), ordered by id."""
    return ingest.run_rows(
        EMPLOYEE, Dataset(spark, folder).read("employee_base"), run_id
    )


def refresh_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, number of rows with a salary override, and timestamp of each upstream run."""
    dataset = Dataset(spark, folder)
    salary_overrides = dataset.read("employee_write").filter("salary IS NOT NULL")
    return ingest.refresh_summary(
        EMPLOYEE, dataset.read("employee_base"), salary_overrides
    )


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each source value the refresh would change, and whether the change would be visible to analysts."""
    dataset = Dataset(spark, folder)
    layer = dataset.durable(EMPLOYEE)
    batch = ingest.get_refresh_rows(
        EMPLOYEE,
        ingest.validate_lines(EMPLOYEE, dataset.read("employee_extract"), "refresh"),
    )
    return ingest.refresh_impact(EMPLOYEE, layer.mirror(), layer.edits, batch)


def refresh_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refresh's pre- and post-images of the deduplicated source, for downstream mirrors to consume."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base")
    refresh_source(warehouse, EMPLOYEE, dataset.read("employee_extract"), audit=True)
    return warehouse.read("employee_source_feed").drop(
        "_commit_version", "_commit_timestamp"
    )


def apply_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the deduplicated source, keeping tombstones and each row's last commit version."""
    dataset = Dataset(spark, folder)
    target = apply_source_feed(
        dataset.trial_warehouse("employee_base"),
        EMPLOYEE,
        dataset.read("employee_base_feed"),
    )
    return target.selectExpr(
        *EMPLOYEE.source_columns, "is_deleted", "_commit_version AS last_version"
    )


def base_commit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each commit to the source table, flagging those that do not look like upstream runs."""
    return feeds.audit_commits(
        EMPLOYEE, Dataset(spark, folder).read("employee_base_feed")
    )


def feed_continuity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the source table's change feed."""
    dataset = Dataset(spark, folder)
    return feeds.feed_continuity_check(
        EMPLOYEE, dataset.read("employee_base"), dataset.read("employee_base_feed")
    )


def stream_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into the deduplicated source mirror and return the result."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse("employee_base")
    streams.stream_mirror(
        warehouse, EMPLOYEE, dataset.stream("employee_base_feed")
    ).awaitTermination()
    return warehouse.namespace.table("employee_mirror")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream of upstream append rows exactly once and return the ingested rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse()
    streams.stream_ingest(
        warehouse, EMPLOYEE, dataset.stream("employee_extract")
    ).awaitTermination()
    return warehouse.read("employee_ingested")
