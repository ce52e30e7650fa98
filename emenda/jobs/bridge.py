"""Jobs that sync object and link edits from the hot edit store to the durable edit table."""

from datetime import datetime

from pyspark.sql import DataFrame

from emenda.jobs.tables import required_columns
from emenda.model.spec import ObjectType
from emenda.operators import bridge
from emenda.operators.feeds import diff_snapshots
from emenda.sources.schemas import enforce_schema
from emenda.sources.warehouse import Warehouse


def run_bridge(
    warehouse: Warehouse,
    spec: ObjectType,
    now: datetime | None = None,
    hot: DataFrame | None = None,
    audit: bool = False,
) -> DataFrame:
    """Upsert newer hot rows into the durable table and return its status after the sync.

    Pass ``hot`` to use an external hot store, such as a database, instead of the warehouse's own. With ``audit``, the
    run's before and after images are appended to ``<type>_bridge_feed`` in the same commit.
    """
    with warehouse.commit() as commit:
        hot = commit.before.read(spec.hot_table) if hot is None else hot
        hot = enforce_schema(
            hot, spec.hot_columns, required_columns(spec, spec.hot_table)
        )
        if not hot.isEmpty():
            durable = commit.before.read(spec.durable_table)
            durable_write = commit.upsert(
                spec.durable_table,
                bridge.get_pending_edits(spec, durable, hot, now),
                spec.keys,
            )
            if audit:
                previous_df = durable.join(
                    durable_write.result(), spec.keys, "left_semi"
                )
                commit.append(
                    spec.table("bridge_feed"),
                    diff_snapshots(previous_df, durable_write.result(), spec.keys),
                )
    return bridge.bridge_status(spec, warehouse.read(spec.durable_table), hot)


def extract_new_edits(
    warehouse: Warehouse, spec: ObjectType, hot: DataFrame | None = None
) -> DataFrame:
    """Write recently changed hot rows to ``<type>_new_edits`` and the watermark used to ``<type>_new_edits_mark``.

    Pass the returned rows to :func:`run_bridge` to avoid processing a large hot store in full.
    """
    with warehouse.commit() as commit:
        hot = commit.before.read(spec.hot_table) if hot is None else hot
        watermark = bridge.compute_watermark(commit.before.read(spec.durable_table))
        watermark = commit.replace(spec.table("new_edits_mark"), watermark).result()
        extract_write = commit.replace(
            spec.table("new_edits"), bridge.scan_edits_since(spec, hot, watermark)
        )
    return extract_write.result()
