"""End-to-end pipelines built from individual jobs. Each stage is one idempotent commit, so rerun to recover."""

from datetime import datetime

from pyspark.sql import DataFrame

from emenda.jobs.actions import apply_graph_requests, apply_requests
from emenda.jobs.bridge import run_bridge
from emenda.jobs.ingest import refresh_source
from emenda.jobs.setup import (
    register_hot_store,
    register_keyed_view,
    register_live_links,
    register_null_views,
    register_object,
)
from emenda.jobs.tables import Seed
from emenda.model.spec import ObjectType
from emenda.sources.warehouse import Snapshot, Warehouse


def requests_to_gold(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Apply requests, run the bridge, and return the ``<type>_objects`` view that exposes the result to SQL."""
    apply_requests(warehouse, spec, requests)
    run_bridge(warehouse, spec, now)
    return warehouse.namespace.table(register_keyed_view(warehouse, spec))


def graph_requests_to_gold(
    warehouse: Warehouse,
    requests: DataFrame,
    objects: ObjectType,
    links: ObjectType,
    other_endpoint: ObjectType,
    now: datetime | None = None,
) -> DataFrame:
    """Apply object and link requests together, run the bridge for both, and return the live links view."""
    apply_graph_requests(warehouse, requests, objects, links, other_endpoint)
    for spec in (objects, links):
        run_bridge(warehouse, spec, now)
    return warehouse.namespace.table(
        register_live_links(warehouse, links, (objects, other_endpoint))
    )


def run_cycle(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    extract: DataFrame,
    now: datetime | None = None,
    source: Seed = None,
    hot: Seed = None,
    durable: Seed = None,
    bridge_first: bool = False,
) -> DataFrame:
    """Create missing tables and views, apply user requests, merge the upstream refresh, and run the bridge.

    With ``bridge_first``, edits already in the hot store are synced before any request is applied. Returns the
    bridge status. Fails if the source table changes during any stage other than the refresh.
    """
    register_object(warehouse, spec, source, durable)
    register_hot_store(warehouse, spec, source, hot)
    if spec.clearable:
        register_null_views(warehouse, spec)
    initial_snapshot = warehouse.snapshot()
    if bridge_first:
        run_bridge(warehouse, spec, now)
    apply_requests(warehouse, spec, requests)
    _check_source_unchanged(warehouse, spec, initial_snapshot)

    refresh_source(warehouse, spec, extract)
    refreshed_snapshot = warehouse.snapshot()
    status = run_bridge(warehouse, spec, now)
    _check_source_unchanged(warehouse, spec, refreshed_snapshot)
    return status


def _check_source_unchanged(
    warehouse: Warehouse, spec: ObjectType, baseline: Snapshot
) -> None:
    if (
        warehouse.snapshot().tables[spec.source_table]
        != baseline.tables[spec.source_table]
    ):
        raise RuntimeError(
            f"{spec.source_table} was written by something other than the refresh"
        )
