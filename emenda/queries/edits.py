"""Edit store queries: hot-to-durable bridge sync, history and maintenance."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from emenda.jobs import bridge as bridge_jobs
from emenda.jobs import publish
from emenda.jobs import upkeep as upkeep_jobs
from emenda.jobs.tables import read_durable_layer
from emenda.model.workforce import EMPLOYEE, PROJECT
from emenda.operators import audit, bridge, history, upkeep
from emenda.operators.reconcile import gold
from emenda.plans.keyed import union_all
from emenda.queries.dataset import RUN_TIME, Dataset
from emenda.streaming import edits as edit_streams
from emenda.streaming import gold as gold_streams

AS_OF_TIME = datetime(2026, 3, 15, 12, tzinfo=timezone.utc)

PROJECT_SCHEMA_CHANGE = upkeep.SchemaChange(
    drop=("legacy_code",),
    rename={"budget": "approved_budget"},
    widen={"priority": "bigint"},
)

_FEEDS = ("employee_base_feed", "employee_write_feed")


def scan_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full hot edit store, validated against the bridge's fixed schema."""
    return bridge.scan_edits(EMPLOYEE, Dataset(spark, folder).read("employee_write"))


def bridge_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bridge once and return the durable edit table."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_write", "employee_app_changes"
    )
    bridge_jobs.run_bridge(warehouse, EMPLOYEE, RUN_TIME)
    return warehouse.read("employee_app_changes")


def bridge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bridge once and return the pre- and post-images appended to the audit feed."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_write", "employee_app_changes"
    )
    bridge_jobs.run_bridge(warehouse, EMPLOYEE, RUN_TIME, audit=True)
    schema_template = warehouse.read("employee_app_changes").selectExpr(
        "*", "'' AS _change_type"
    )
    return warehouse.snapshot().read_or_empty(
        "employee_bridge_feed", like=schema_template
    )


def bridge_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report the durable edit table's row count and freshness, and the bridge backlog."""
    data = Dataset(spark, folder)
    return bridge.bridge_status(
        EMPLOYEE, data.read("employee_app_changes"), data.read("employee_write")
    )


def extract_new_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return hot rows changed since the latest durable edit, with a short lookback window."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_write", "employee_app_changes"
    )
    return bridge_jobs.extract_new_edits(warehouse, EMPLOYEE)


def overlay_gold_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees whose overlay and gold rows differ, and whether the bridge will resolve the drift."""
    data = Dataset(spark, folder)
    return bridge.overlay_gold_drift(
        data.immediate(EMPLOYEE), data.read("employee_app_changes")
    )


def bridge_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily quantiles of the lag between an edit and its bridge sync."""
    data = Dataset(spark, folder)
    return audit.bridge_lag_quantiles(
        EMPLOYEE, data.read("employee_write_feed"), data.read("employee_app_changes")
    )


def edit_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each override change with its editor, timestamp, and old and new values."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_app_changes")
    return publish.write_audit_trail(
        warehouse, EMPLOYEE, data.read("employee_write_feed")
    )


def gold_as_of(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the employee gold table at ``as_of``."""
    data = Dataset(spark, folder)
    return history.gold_as_of(data.durable(EMPLOYEE), *map(data.read, _FEEDS), as_of)


def gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each employee's gold row with its validity interval (SCD Type 2)."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_base", "employee_app_changes")
    return publish.write_history(warehouse, EMPLOYEE, *map(data.read, _FEEDS))


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the materialized gold table from both feeds and return the changed employees."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_base", "employee_app_changes")
    return gold_streams.refresh_gold(warehouse, EMPLOYEE, *map(data.stream, _FEEDS))


def stream_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the source and edit feeds into the materialized gold table and return it."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_base", "employee_app_changes")
    gold_streams.stream_gold(
        warehouse, EMPLOYEE, *map(data.stream, _FEEDS)
    ).awaitTermination()
    return warehouse.read("employee_live_gold")


def stream_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full edit feed into the durable edit table and return it."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_app_changes")
    edit_streams.stream_bridge(
        warehouse, EMPLOYEE, data.stream("employee_write_feed"), every=None
    ).awaitTermination()
    return warehouse.read("employee_app_changes")


def stream_high_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full edit feed and return the edits that raised or cleared an employee's high-risk flag."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("employee_base", "employee_app_changes")
    edit_feed = data.stream("employee_write_feed")
    edit_streams.stream_flag_alerts(
        warehouse, EMPLOYEE, edit_feed, "is_high_risk", ["salary"]
    ).awaitTermination()
    return warehouse.read("employee_is_high_risk_alerts")


def key_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return employee ids that violate a key or ownership constraint."""
    return upkeep.key_integrity_check(Dataset(spark, folder).immediate(EMPLOYEE))


def edit_store_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the contents of the hot and durable employee edit stores."""
    data = Dataset(spark, folder)
    return upkeep.edit_store_profile(
        data.immediate(EMPLOYEE), data.read("employee_app_changes")
    )


def stale_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return hot overrides that mask a source value changed after the edit."""
    data = Dataset(spark, folder)
    return upkeep.stale_overrides(
        data.immediate(EMPLOYEE), data.read("employee_base_feed")
    )


def orphaned_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return employee and project edits whose source row or property no longer exists."""
    data = Dataset(spark, folder)
    return union_all(
        [upkeep.orphaned_edits(data.immediate(spec)) for spec in (EMPLOYEE, PROJECT)]
    )


def drop_all_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Clear both edit stores and return the employees with the effect of the reset on each."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(
        "employee_base", "employee_write", "employee_app_changes"
    )
    upkeep_jobs.drop_all_edits(warehouse, EMPLOYEE, RUN_TIME)
    employees = gold(read_durable_layer(warehouse.snapshot(), EMPLOYEE))
    return upkeep.compute_reset_effects(
        EMPLOYEE, employees, data.read("employee_app_changes")
    )


def purge_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the hot store and return the purge decision for each row."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_base", "employee_write", "employee_app_changes"
    )
    upkeep_jobs.purge_edits(warehouse, EMPLOYEE)
    return warehouse.read("employee_purge_decisions").selectExpr(
        "employee_id", "updated_at", "decision"
    )


def rebuild_edit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hot store from its durable copy and compare each row with the one it replaces."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "employee_write", "employee_app_changes"
    )
    return upkeep_jobs.rebuild_hot_store(warehouse, EMPLOYEE).selectExpr(
        "employee_id", "rebuilt.*", "recovery"
    )


def migrate_edit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the project edit store after a schema migration, flagging rows that lost an override."""
    warehouse = Dataset(spark, folder).trial_warehouse("project_write")
    upkeep_jobs.migrate_edit_stores(warehouse, PROJECT, PROJECT_SCHEMA_CHANGE)
    lost_overrides = (
        warehouse.read("project_dropped_overrides")
        .selectExpr("project_id", "true AS lost_override")
        .distinct()
    )
    return (
        warehouse.read("project_write")
        .join(lost_overrides, "project_id", "left")
        .fillna(False, ["lost_override"])
    )
