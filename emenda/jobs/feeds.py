"""Jobs that apply a change data capture (CDC) feed to a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emenda.model.spec import ObjectType
from emenda.operators.feeds import (
    CHANGES_TABLE,
    IS_DELETE,
    feed_sequence_columns,
    build_initial_target,
    filter_newer_changes,
)
from emenda.sources.warehouse import Commit, Warehouse


def merge_feed(
    commit: Commit,
    table: str,
    feed: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    delete_condition: str,
) -> None:
    """Upsert changes that are newer than the existing rows in ``table``. Deletes are stored as tombstones."""
    target_df = commit.before.read(table, only=feed.selectExpr(*keys).distinct())
    commit.upsert(
        table,
        filter_newer_changes(target_df, feed, keys, sequence_by, delete_condition),
        keys,
    )


def create_mirror(warehouse: Warehouse, spec: ObjectType) -> None:
    """Initialize ``<type>_mirror_state`` from the source table if it does not exist.

    The ``<type>_mirror`` view exposes it with the source schema and excludes tombstones.
    """
    state_table = spec.table("mirror_state")
    with warehouse.commit() as commit:
        if state_table not in commit.before:
            commit.replace(
                state_table,
                build_initial_target(spec, commit.before.read(spec.source_table)),
                spec.keys,
            )
    view_sql = f"SELECT {', '.join(spec.source_columns)} FROM {warehouse.namespace.qualify(state_table)} WHERE NOT is_deleted"
    warehouse.namespace.create_view(spec.table("mirror"), view_sql)


def advance_mirror(commit: Commit, spec: ObjectType, feed: DataFrame) -> None:
    """Merge a batch of the source change feed into the mirror within the caller's commit."""
    merge_feed(
        commit,
        spec.table("mirror_state"),
        feed.filter(CHANGES_TABLE),
        spec.keys,
        feed_sequence_columns(spec),
        IS_DELETE,
    )


def apply_source_feed(
    warehouse: Warehouse, spec: ObjectType, feed: DataFrame
) -> DataFrame:
    """Apply any subset of the source change feed to the mirror and return the mirror, including tombstones."""
    create_mirror(warehouse, spec)
    with warehouse.commit() as commit:
        advance_mirror(commit, spec, feed)
    return warehouse.read(spec.table("mirror_state"))
