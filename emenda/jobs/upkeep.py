"""Edit store maintenance jobs. Any data they remove from a store is archived or reported."""

from datetime import datetime

from pyspark.sql import DataFrame

from emenda.functions.times import instant
from emenda.jobs.tables import read_hot_layer
from emenda.model.spec import ObjectType
from emenda.operators import upkeep
from emenda.operators.layer import Layer
from emenda.operators.reconcile import overlay
from emenda.plans.keyed import aggregate, have_same_rows, union_all
from emenda.sources.warehouse import Snapshot, Warehouse


def drop_all_edits(
    warehouse: Warehouse, spec: ObjectType, now: datetime | None = None
) -> DataFrame:
    """Truncate both edit stores and return the number of rows dropped from each.

    Both are truncated in one commit, since the next bridge run would otherwise repopulate the durable table. The
    timestamp is written to ``<type>_last_drop`` so the streaming bridge ignores rows fetched before the drop.
    """
    with warehouse.commit() as commit:
        stores = _read_edit_stores(commit.before, spec)
        for table, df in stores.items():
            commit.replace(table, df.limit(0), spec.keys)
        commit.replace(
            spec.table("last_drop"),
            warehouse.spark.sql(f"SELECT {instant(now)} AS dropped_at"),
        )
    counts = [
        df.selectExpr(f"'{table}' AS table_name", "count(*) AS dropped_rows")
        for table, df in stores.items()
    ]
    return union_all(counts)


def purge_edits(warehouse: Warehouse, spec: ObjectType) -> DataFrame:
    """Move no-op hot edits to ``<type>_purged_edits`` and return the store's row count before and after.

    Each row's decision is recorded in ``<type>_purge_decisions``. The commit is aborted if any object would change.
    """
    with warehouse.commit() as commit:
        layer = read_hot_layer(commit.before, spec)
        decisions_df = upkeep.purge_decisions(
            layer, commit.before.read(spec.durable_table)
        )
        decisions_df = commit.replace(
            spec.table("purge_decisions"), decisions_df
        ).result()
        purged_df = decisions_df.filter("decision = 'purged'").drop("decision")
        retained_df = decisions_df.filter("decision != 'purged'").drop("decision")
        commit.append(spec.table("purged_edits"), purged_df)
        commit.upsert(
            spec.hot_table, purged_df.selectExpr("*", "true AS _removed"), spec.keys
        )
        before_df, after_df = (
            overlay(version.only(purged_df))
            for version in (layer, Layer(spec, layer.source, retained_df))
        )
        if not have_same_rows(before_df, after_df):
            raise RuntimeError(
                f"purging {spec.hot_table} would change reconciled objects"
            )
    return aggregate(
        decisions_df,
        [],
        rows_before="count(*)",
        rows_after="count_if(decision != 'purged')",
    )


def rebuild_hot_store(
    warehouse: Warehouse, spec: ObjectType, into: str | None = None
) -> DataFrame:
    """Rebuild the hot store from the durable table, in place or ``into`` another table.

    Returns the former and rebuilt row per key. Lost or overwritten rows are archived in ``<type>_unrecovered_edits``.
    """
    with warehouse.commit() as commit:
        rebuilt_df = upkeep.rebuild_edits(spec, commit.before.read(spec.durable_table))
        comparison_df = upkeep.compare_rebuilt(
            spec, rebuilt_df, commit.before.read_or_empty(spec.hot_table, rebuilt_df)
        )
        commit.replace(into or spec.hot_table, rebuilt_df, spec.keys)
        unrecovered_df = comparison_df.filter(
            "recovery IN ('lost', 'differs')"
        ).selectExpr(*spec.keys, "former.*", "recovery")
        commit.append(spec.table("unrecovered_edits"), unrecovered_df)
    return comparison_df


def run_edit_store_maintenance(warehouse: Warehouse, spec: ObjectType) -> DataFrame:
    """Profile both edit stores, dry-run a recovery, and purge no-op edits. Return each step's results per key.

    Writes the profile to ``<type>_store_profile``, the rebuilt hot store to ``<type>_rebuilt``, and the hot store's
    row count before and after the purge to ``<type>_purges``.
    """
    with warehouse.commit() as commit:
        layer = read_hot_layer(commit.before, spec)
        durable = commit.before.read(spec.durable_table)
        commit.replace(
            spec.table("store_profile"), upkeep.edit_store_profile(layer, durable)
        )
    comparison_df = rebuild_hot_store(warehouse, spec, into=spec.table("rebuilt"))
    recovered_df = comparison_df.select(*spec.keys, "rebuilt.*", "recovery")
    row_counts_df = purge_edits(warehouse, spec)
    with warehouse.commit() as commit:
        commit.append(spec.table("purges"), row_counts_df)
    decisions_df = warehouse.read(spec.table("purge_decisions")).select(
        *spec.keys, "decision"
    )
    return (
        upkeep.profile_keys(layer, durable)
        .join(decisions_df, spec.keys, "left")
        .join(recovered_df, spec.keys)
    )


def migrate_edit_stores(
    warehouse: Warehouse, spec: ObjectType, change: upkeep.SchemaChange
) -> None:
    """Apply a schema change to the edit stores of ``spec``, archiving dropped values in ``<type>_dropped_overrides``.

    A store that no longer has the old schema has already been migrated and is skipped. Upstream is responsible for
    migrating the source table; afterwards, rerun setup with the new spec to recreate the views.
    """
    change.check(spec)
    with warehouse.commit() as commit:
        dropped_dfs = []
        for table, df in _read_edit_stores(commit.before, spec).items():
            if not spec.edit_columns.items() <= dict(df.dtypes).items():
                continue
            commit.replace(
                table,
                upkeep.migrate_edits(spec, df, change),
                list(map(change.new_name, spec.keys)),
            )
            dropped_dfs.append(
                upkeep.dropped_overrides(spec, df, change).selectExpr(
                    f"'{table}' AS table_name", "*"
                )
            )
        if dropped_dfs:
            commit.append(spec.table("dropped_overrides"), union_all(dropped_dfs))


def _read_edit_stores(snapshot: Snapshot, spec: ObjectType) -> dict[str, DataFrame]:
    return {
        table: snapshot.read(table)
        for table in (spec.hot_table, spec.durable_table)
        if table in snapshot
    }
