"""Edit store maintenance: integrity checks, profiling, purging, orphan detection, recovery and schema migration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from emenda.functions.logic import (
    all_matching_labels,
    any_true,
    count_true,
    first_matching_label,
    build_struct,
)
from emenda.functions.text import quote
from emenda.model.spec import DeclarationError, ObjectType, Property, get_digit_limits
from emenda.operators.history import snapshot_versions, source_versions
from emenda.operators.layer import Layer
from emenda.plans.keyed import aggregate, unpivot_properties, join_lookup, union_all

# Lossless type conversions, in addition to casts to a decimal with at least as many integer and fractional digits.
TYPE_WIDENINGS = {("int", "bigint"), ("int", "double")}


def has_override_sql(spec: ObjectType, edit_alias: str) -> str:
    """Return a SQL predicate for whether the edit row overrides any property with a value or an explicit null."""
    cleared_conditions = (
        [f"array_size({edit_alias}.null_overrides) > 0"] if spec.clearable else []
    )
    return any_true(
        [
            *(f"{edit_alias}.{name} IS NOT NULL" for name in spec.values),
            *cleared_conditions,
        ]
    )


def row_kind_sql(spec: ObjectType, edit_alias: str) -> str:
    """Return SQL classifying the edit row as ``tombstone``, ``created``, ``overriding`` or ``empty``; null if absent."""
    flags = {"tombstone": f"{edit_alias}.is_deleted", "created": f"{edit_alias}.is_new"}
    return first_matching_label(
        flags
        | {
            "overriding": has_override_sql(spec, edit_alias),
            "empty": f"NOT {edit_alias}.is_new",
        }
    )


def redundant_overrides(spec: ObjectType, edit_alias: str) -> str:
    """Return SQL counting the edit row's overrides that equal the corresponding value in ``source``."""
    return count_true(f"{edit_alias}.{name} = source.{name}" for name in spec.values)


def key_integrity_check(layer: Layer) -> DataFrame:
    """Check the key and ownership constraints that the tables do not enforce. Return one row per key and violation."""
    spec, keys = layer.spec, layer.spec.keys
    values = build_struct(spec.values)
    source_stats = aggregate(
        layer.source,
        keys,
        base_rows="count(*)",
        _conflicts=f"min({values}) != max({values})",
    )
    violations = {
        "repeated_key": "base_rows > 1",
        "conflicting_rows": "_conflicts",
        "created_key_in_base": "base_rows > 0 AND is_new",
        "source_property_overridden": "NOT is_new AND "
        + any_true(f"{prop.name} IS NOT NULL" for prop in spec.of_kind("source")),
    }
    if spec.key_prefix:
        has_key_prefix = f"startswith({keys[0]}, {quote(spec.key_prefix)})"
        violations["app_key_in_base"] = f"base_rows > 0 AND {has_key_prefix}"
        violations["created_without_prefix"] = f"is_new AND NOT {has_key_prefix}"
    return source_stats.join(layer.edits, keys, "full").selectExpr(
        *keys,
        f"explode({all_matching_labels(violations)}) AS problem",
        "coalesce(base_rows, 0) AS base_rows",
    )


def edit_store_profile(layer: Layer, durable: DataFrame) -> DataFrame:
    """Return row counts, total and redundant override counts, and the edit time range per store and row kind."""
    spec = layer.spec
    all_edits = union_all(
        [
            layer.edits.selectExpr("'hot' AS _store", *spec.edit_columns, "updated_at"),
            durable.selectExpr(
                "'durable' AS _store",
                *spec.edit_columns,
                "src_updated_at AS updated_at",
            ),
        ]
    )
    row_stats = (
        all_edits.alias("edit")
        .join(layer.mirror().alias("source"), spec.keys, "left")
        .selectExpr(
            "_store AS store",
            f"{row_kind_sql(spec, 'edit')} AS kind",
            f"{count_true(f'edit.{name} IS NOT NULL' for name in spec.values)} AS overrides",
            f"{redundant_overrides(spec, 'edit')} AS redundant",
            "updated_at",
        )
    )
    return aggregate(
        row_stats,
        ["store", "kind"],
        row_count="count(*)",
        overrides="sum(overrides)",
        redundant_overrides="sum(redundant)",
        oldest_edit="min(updated_at)",
        newest_edit="max(updated_at)",
    )


def profile_keys(layer: Layer, durable: DataFrame) -> DataFrame:
    """Return ``hot_kind``, ``durable_kind`` and the hot row's ``redundant_overrides`` for each key in either store."""
    spec = layer.spec
    stores = layer.edits.alias("hot").join(durable.alias("durable"), spec.keys, "full")
    return stores.join(layer.mirror().alias("source"), spec.keys, "left").selectExpr(
        *spec.keys,
        *[
            f"{row_kind_sql(spec, store)} AS {store}_kind"
            for store in ("hot", "durable")
        ],
        f"{redundant_overrides(spec, 'hot')} AS redundant_overrides",
    )


def stale_overrides(layer: Layer, change_feed: DataFrame) -> DataFrame:
    """Return overrides whose source value has changed since the row was last edited and differs from the override.

    These overrides still take precedence even though the editor never saw ``source_value_now``. ``change_feed`` holds
    the changes after the layer's source snapshot. Keys absent upstream, either at edit time or now, are excluded.
    """
    spec, keys = layer.spec, layer.spec.keys
    edits = layer.edits.alias("edit").filter(
        f"NOT is_deleted AND {has_override_sql(spec, 'edit')}"
    )
    versions = union_all(
        [snapshot_versions(spec, layer.source), source_versions(spec, change_feed)]
    )
    source_states = aggregate(
        join_lookup(versions, edits.selectExpr(*keys, "updated_at"), keys, "inner"),
        keys,
        _then="max(IF(instant > updated_at, NULL, source))",
        _now="max(source)",
    )
    joined = source_states.filter(
        "'delete' NOT IN (_then._change_type, _now._change_type)"
    ).join(edits, keys)
    per_property = unpivot_properties(
        joined,
        [*keys, "editor", "updated_at"],
        spec.values,
        override="CAST({0} AS string)",
        source_value_then="CAST(_then.{0} AS string)",
        source_value_now="CAST(_now.{0} AS string)",
    )
    return per_property.filter(
        "override IS NOT NULL AND NOT source_value_now <=> source_value_then AND NOT source_value_now <=> override"
    )


def purge_decisions(layer: Layer, durable: DataFrame) -> DataFrame:
    """Label each hot row with a ``decision``: ``purged``, or the first reason to retain it.

    A row can be purged only if it has no overrides or flags, its key exists in the source, and its empty state has
    propagated to the durable table. Otherwise the revert that emptied it would never reach analysts.
    """
    spec, keys = layer.spec, layer.spec.keys
    empty_durable = durable.alias("durable").filter(
        f"NOT (is_new OR is_deleted OR {has_override_sql(spec, 'durable')})"
    )
    joined = (
        layer.edits.alias("hot")
        .join(
            layer.source.selectExpr(*keys)
            .distinct()
            .selectExpr("*", "true AS in_source"),
            keys,
            "left",
        )
        .join(empty_durable.selectExpr(*keys, "src_updated_at"), keys, "left")
    )
    decisions = {
        "keep_tombstone": "is_deleted",
        "keep_created": "is_new",
        "keep_override": has_override_sql(spec, "hot"),
        "keep_no_source": "in_source IS NULL",
        "purged": "src_updated_at >= updated_at",
    }
    return joined.selectExpr(
        *spec.hot_columns,
        f"{first_matching_label(decisions, 'keep_unpropagated')} AS decision",
    )


def compute_reset_effects(
    spec: ObjectType, objects: DataFrame, dropped_edits: DataFrame
) -> DataFrame:
    """Label each object after a reset with the ``effect`` of removing ``dropped_edits``."""
    previous_edits = dropped_edits.selectExpr(
        *spec.keys, f"{build_struct(['is_deleted', *spec.values])} AS edit"
    )
    has_changed = any_true(
        f"edit.{name} IS NOT NULL AND NOT edit.{name} <=> {name}"
        for name in spec.values
    )
    effect = first_matching_label(
        {"restored": "edit.is_deleted", "reset": has_changed}, "unchanged"
    )
    return objects.join(previous_edits, spec.keys, "left").selectExpr(
        *objects.columns, f"{effect} AS effect"
    )


def rebuild_edits(spec: ObjectType, durable: DataFrame) -> DataFrame:
    """Rebuild a hot store from its durable copy. Rows without an update timestamp fall back to ``synced_at``."""
    return durable.selectExpr(
        *spec.edit_columns, "coalesce(src_updated_at, synced_at) AS updated_at"
    )


def compare_rebuilt(spec: ObjectType, rebuilt: DataFrame, hot: DataFrame) -> DataFrame:
    """Return the ``rebuilt`` row, ``former`` row and ``recovery`` status for each key in either store."""
    row_struct = build_struct(
        name for name in spec.hot_columns if name not in spec.keys
    )
    joined = rebuilt.selectExpr(*spec.keys, f"{row_struct} AS rebuilt").join(
        hot.selectExpr(*spec.keys, f"{row_struct} AS former"), spec.keys, "full"
    )
    outcomes = {
        "lost": "rebuilt IS NULL",
        "extra": "former IS NULL",
        "intact": "rebuilt = former",
    }
    return joined.selectExpr(
        "*", f"{first_matching_label(outcomes, 'differs')} AS recovery"
    )


def orphaned_edits(layer: Layer) -> DataFrame:
    """Return edit rows whose source row no longer exists or that override a retired property."""
    spec, keys = layer.spec, layer.spec.keys
    unmatched_edits = layer.edits.filter("NOT is_new").join(
        layer.source.selectExpr(*keys).distinct(), keys, "left_anti"
    )
    findings = [(unmatched_edits, "missing_source", "NULL")]
    for prop in spec.of_kind("retired"):
        findings.append(
            (
                layer.edits.filter(f"{prop.name} IS NOT NULL"),
                "dropped_property",
                prop.name,
            )
        )
    return union_all(
        [
            df.selectExpr(
                f"'{spec.name}' AS object_type",
                f"concat_ws('/', {', '.join(keys)}) AS object_id",
                f"'{reason}' AS reason",
                f"CAST({value} AS string) AS stranded_value",
                "is_deleted",
                "editor",
                "updated_at",
            )
            for df, reason, value in findings
        ]
    )


@dataclass(frozen=True)
class SchemaChange:
    """Properties to drop, rename or widen, all identified by their pre-migration names."""

    drop: tuple[str, ...] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    widen: Mapping[str, str] = field(default_factory=dict)

    def check(self, spec: ObjectType) -> None:
        """Reject changes that target a computed property, drop a key, narrow a type or duplicate a column name."""
        for name in (*self.drop, *self.rename, *self.widen):
            if spec[name].kind == "computed":
                raise DeclarationError(f"{name} is computed, so no edit store holds it")
        if dropped_keys := set(self.drop) & set(spec.keys):
            raise DeclarationError(
                f"the key {', '.join(sorted(dropped_keys))} cannot be dropped"
            )
        for name, new_type in self.widen.items():
            if not _is_lossless_cast(spec[name].type, new_type):
                raise DeclarationError(
                    f"{name}: {new_type} cannot hold every {spec[name].type}"
                )
        remaining_props = [
            prop for prop in spec.properties if prop.name not in self.drop
        ]
        ObjectType(
            spec.name,
            tuple(
                Property(self.new_name(prop.name), prop.type, "key")
                for prop in remaining_props
            ),
        )

    def new_name(self, name: str) -> str:
        return self.rename.get(name, name)


def migrate_edits(
    spec: ObjectType, edits: DataFrame, change: SchemaChange
) -> DataFrame:
    """Apply a schema change to a hot or durable edit store, including the property names in ``null_overrides``."""
    change.check(spec)
    columns = []
    for name in edits.columns:
        if name == "null_overrides":
            name_pairs = sorted(
                (change.new_name(old), old)
                for old in spec.values
                if old not in change.drop
            )
            columns.append(
                f"{all_matching_labels({new: _is_cleared_sql(old) for new, old in name_pairs})} AS null_overrides"
            )
        elif name not in change.drop:
            value = (
                f"CAST({name} AS {change.widen[name]})"
                if name in change.widen
                else name
            )
            columns.append(f"{value} AS {change.new_name(name)}")
    return edits.selectExpr(*columns)


def dropped_overrides(
    spec: ObjectType, edits: DataFrame, change: SchemaChange
) -> DataFrame:
    """Return one row per override that :func:`migrate_edits` discards, with its ``property`` and JSON ``value``."""
    override_conditions = {
        name: f"{name} IS NOT NULL"
        + (f" OR {_is_cleared_sql(name)}" if spec.clearable else "")
        for name in change.drop
    }
    map_entries = ", ".join(
        f"'{name}', to_json(struct({name}))" for name in change.drop
    )
    return edits.selectExpr(
        "*", f"explode({all_matching_labels(override_conditions)}) AS property"
    ).selectExpr(
        *spec.keys,
        "property",
        f"CAST(map({map_entries}) AS map<string, string>)[property] AS value",
        "editor",
    )


def _is_cleared_sql(name: str) -> str:
    return f"array_contains(null_overrides, '{name}')"


def _is_lossless_cast(old_type: str, new_type: str) -> bool:
    old_digits = get_digit_limits(old_type)
    new_digits = get_digit_limits(new_type)
    if old_digits and new_digits and new_type.startswith("decimal"):
        return new_digits[0] >= old_digits[0] and new_digits[1] >= old_digits[1]
    return old_type == new_type or (old_type, new_type) in TYPE_WIDENINGS
