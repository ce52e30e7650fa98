"""Helpers for a type's three core warehouse tables: the source, the hot edit store and the durable edit table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from emenda.model.spec import ObjectType
from emenda.operators.layer import Layer
from emenda.sources.schemas import enforce_schema, read_files
from emenda.sources.stored_table import StoredTable
from emenda.sources.warehouse import Commit, Snapshot

# Initial data for a new table: a DataFrame or Parquet path to validate and copy, or None for an empty table.
Seed = DataFrame | str | None


def read_hot_layer(snapshot: Snapshot, spec: ObjectType) -> Layer:
    """Return the user-facing layer: the source table and the hot edits."""
    return Layer(spec, snapshot.read(spec.source_table), snapshot.read(spec.hot_table))


def read_durable_layer(snapshot: Snapshot, spec: ObjectType) -> Layer:
    """Return the analyst-facing layer: the source table and the edits synced by the bridge."""
    return Layer(
        spec, snapshot.read(spec.source_table), snapshot.read(spec.durable_table)
    )


def read_layer_for_keys(
    snapshot: Snapshot, spec: ObjectType, edit_table: str, keys_df: DataFrame
) -> Layer:
    """Return a layer of the source table and ``edit_table`` for the distinct keys of one micro-batch."""
    return Layer(
        spec,
        snapshot.read(spec.source_table, only=keys_df),
        snapshot.read(edit_table, only=keys_df),
    )


def declared_columns(spec: ObjectType) -> dict[str, dict[str, str]]:
    """Return the schema of each core table, keyed by table name."""
    return {
        spec.source_table: spec.source_columns,
        spec.hot_table: spec.hot_columns,
        spec.durable_table: spec.durable_columns,
    }


def required_columns(spec: ObjectType, table: str) -> list[str]:
    """Return the non-nullable columns. Link stores, unlike object stores, allow null write timestamps."""
    if table == spec.source_table:
        return spec.keys
    timestamp_col = "updated_at" if table == spec.hot_table else "synced_at"
    return [
        *spec.keys,
        "is_new",
        "is_deleted",
        *([] if spec.is_link else [timestamp_col]),
    ]


def create_missing_tables(
    commit: Commit, spec: ObjectType, seeds: Mapping[str, Seed]
) -> None:
    """Create the core tables in ``seeds`` that do not exist yet. Existing tables are left unchanged."""
    for table, seed in seeds.items():
        columns = declared_columns(spec)[table]
        if table in commit.before:
            continue
        if isinstance(seed, str):
            seed = read_files(commit.before.spark, seed, columns)
        elif seed is None:
            seed = StoredTable(columns).read(commit.before.spark)
        commit.replace(
            table,
            enforce_schema(seed, columns, required_columns(spec, table)),
            spec.keys,
        )
