"""Materialized tables for downstream consumers. Rebuilds are atomic, so readers never see a partial table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from emenda.functions.times import instant
from emenda.jobs.tables import read_durable_layer
from emenda.model.spec import ObjectType
from emenda.operators.audit import edit_audit_trail
from emenda.operators.history import gold_as_of, gold_history
from emenda.operators.layer import Layer
from emenda.operators.reconcile import gold, count_keys_by_state
from emenda.plans.keyed import union_all
from emenda.sources.warehouse import Commit, Warehouse


def materialize_gold(
    warehouse: Warehouse,
    spec: ObjectType,
    subsets: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write the objects to ``<type>_reconciled`` and each named column subset to ``<type>_reconciled_<name>``."""
    with warehouse.commit() as commit:
        reconciled_df = commit.replace(
            spec.table("reconciled"), gold(read_durable_layer(commit.before, spec))
        ).result()
        for name, columns in (subsets or {}).items():
            commit.replace(
                spec.table(f"reconciled_{name}"), reconciled_df.select(*columns)
            )
    return reconciled_df


def materialize_types(warehouse: Warehouse, specs: Sequence[ObjectType]) -> DataFrame:
    """Write ``<type>_reconciled`` for several types in one commit and return each type's key counts by state.

    All specs are validated before anything is written. ``visible`` is the row count of the materialized table.
    """
    for spec in specs:
        spec.check(warehouse.spark)
    with warehouse.commit() as commit:
        layers = [read_durable_layer(commit.before, spec) for spec in specs]
        writes = [
            commit.replace(layer.spec.table("reconciled"), gold(layer))
            for layer in layers
        ]
    return union_all(
        [
            count_keys_by_state(layer).withColumn(
                "visible", write.result().selectExpr("count(*)").scalar()
            )
            for layer, write in zip(layers, writes)
        ]
    )


def write_history(
    warehouse: Warehouse, spec: ObjectType, source_feed: DataFrame, edit_feed: DataFrame
) -> DataFrame:
    """Write every version of every object to ``<type>_history``.

    The first run captures the stored tables as the baseline. Every run requires the full feeds since that baseline.
    """
    with warehouse.commit() as commit:
        history_write = commit.replace(
            spec.table("history"),
            gold_history(_get_baseline_layer(commit, spec), source_feed, edit_feed),
        )
    return history_write.result()


def objects_as_of(
    warehouse: Warehouse,
    spec: ObjectType,
    source_feed: DataFrame,
    edit_feed: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the gold objects at time ``as_of``, using the same baseline as :func:`write_history`.

    Raises ``ValueError`` if ``as_of`` precedes the baseline's last bridge run, since the values it overwrote are lost.
    """
    with warehouse.commit() as commit:
        baseline = _get_baseline_layer(commit, spec)
    if not baseline.edits.filter(f"synced_at > {instant(as_of)}").isEmpty():
        raise ValueError(f"the history of {spec.name} begins after {as_of.isoformat()}")
    return gold_as_of(baseline, source_feed, edit_feed, as_of)


def write_audit_trail(
    warehouse: Warehouse, spec: ObjectType, edit_feed: DataFrame
) -> DataFrame:
    """Record who changed each override, and when, in ``<type>_audit_trail``.

    The first run captures the durable table as the baseline. Every run requires the full feed since that baseline.
    """
    with warehouse.commit() as commit:
        baseline_edits = commit.baseline(
            spec.table("audit_first_edits"), spec.durable_table
        )
        audit_write = commit.replace(
            spec.table("audit_trail"), edit_audit_trail(spec, edit_feed, baseline_edits)
        )
    return audit_write.result()


def _get_baseline_layer(commit: Commit, spec: ObjectType) -> Layer:
    source = commit.baseline(spec.table("history_first_source"), spec.source_table)
    return Layer(
        spec,
        source,
        commit.baseline(spec.table("history_first_edits"), spec.durable_table),
    )
