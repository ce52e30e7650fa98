"""Merge source rows and edits into a single reconciled view.

The same merge rule applies throughout: keys come from either side, tombstoned keys are excluded, and non-null edit
values take precedence. Zero and the empty string are therefore valid overrides, and a reverted property falls back
to the source value.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from emenda.functions.logic import count_true, first_matching_label
from emenda.model.spec import DeclarationError, ObjectType
from emenda.operators.layer import Layer
from emenda.plans.keyed import aggregate

EDIT_WINS = "edit-wins"
SOURCE_AUTHORITATIVE = "source-authoritative"

# An object's origin depends on whether an edit row exists, so a fully reverted object still counts as edited.
ORIGIN = first_matching_label(
    {"app-created": "edit.is_new", "app-edited": "has_edit"}, "source"
)


def winning_values(
    spec: ObjectType, edit: str = "edit", source: str = "source"
) -> list[str]:
    """Return expressions that read each stored property from ``edit``, falling back to ``source`` when null."""
    return [
        f"coalesce({edit}.{name}, {source}.{name}) AS {name}" for name in spec.values
    ]


def with_computed_properties(spec: ObjectType, objects: DataFrame) -> DataFrame:
    """Insert the type's computed properties immediately after its stored properties."""
    insert_index = 1 + max(objects.columns.index(name) for name in spec.object_columns)
    return objects.selectExpr(
        *objects.columns[:insert_index],
        *spec.computed_sql,
        *objects.columns[insert_index:],
    )


def overlay(layer: Layer, *extra: str) -> DataFrame:
    """Return one reconciled row per visible key. ``extra`` expressions may reference ``source.*`` and ``edit.*``."""
    return layer.visible().selectExpr(
        *layer.spec.keys, *winning_values(layer.spec), *extra
    )


def gold(layer: Layer, *extra: str) -> DataFrame:
    """Return :func:`overlay` with computed properties derived from the reconciled values."""
    return with_computed_properties(layer.spec, overlay(layer, *extra))


def get_provenance(layer: Layer) -> DataFrame:
    """Return each object with its origin, last editor, and the source value and override of each editable property."""
    editable = [prop.name for prop in layer.spec.of_kind("editable")]
    return overlay(
        layer,
        *[f"source.{name} AS source_{name}" for name in editable],
        *[f"edit.{name} AS {name}_override" for name in editable],
        "edit.is_new IS TRUE AS is_new",
        "false AS is_deleted",
        "edit.editor",
        "edit.updated_at",
        f"{ORIGIN} AS object_origin",
    )


def object_metrics(spec: ObjectType, objects: DataFrame) -> DataFrame:
    """Compute the console metrics for a page of objects or the full set. Requires an ``object_origin`` column.

    Each computed flag is also counted, under its name without the ``is_`` prefix. ``synced`` counts the objects that
    were not created by a user.
    """
    flags = [prop for prop in spec.of_kind("computed") if prop.type == "boolean"]
    return aggregate(
        objects,
        [],
        effective="count(*)",
        edited="count_if(object_origin = 'app-edited')",
        created="count_if(object_origin = 'app-created')",
        **{
            flag.name.removeprefix("is_"): f"count_if({flag.expression})"
            for flag in flags
        },
        synced="count_if(object_origin != 'app-created')",
    )


def reconcile_with_policy(layer: Layer, policy: Mapping[str, str]) -> DataFrame:
    """Reconcile like :func:`gold`, but let ``policy`` give the source precedence for individual properties.

    A null source value still falls back to the edit, so user-created objects keep their properties.
    ``overruled_edits`` counts the overrides superseded by a different source value.
    """
    spec = layer.spec
    for name, rule in policy.items():
        if name not in spec.values:
            raise DeclarationError(f"{spec.name} has no stored property {name!r}")
        if rule not in (EDIT_WINS, SOURCE_AUTHORITATIVE):
            raise DeclarationError(
                f"{name}: the policy must be {EDIT_WINS} or {SOURCE_AUTHORITATIVE}"
            )
    source_authoritative = [
        name for name in spec.values if policy.get(name) == SOURCE_AUTHORITATIVE
    ]
    candidates = zip(
        spec.values,
        winning_values(spec),
        winning_values(spec, edit="source", source="edit"),
    )
    values = [
        source_first if name in source_authoritative else edit_first
        for name, edit_first, source_first in candidates
    ]
    overruled_count = count_true(
        f"source.{name} != edit.{name}" for name in source_authoritative
    )
    objects = layer.visible().selectExpr(
        *spec.keys, *values, f"{overruled_count} AS overruled_edits"
    )
    return with_computed_properties(spec, objects)


def values_with_nulls(spec: ObjectType, source: str = "source") -> list[str]:
    """Return :func:`winning_values` with the properties in ``null_overrides`` set to null, plus ``cleared_count``."""
    is_cleared = {
        name: f"array_contains(edit.null_overrides, '{name}')" for name in spec.values
    }
    values = [
        f"IF({condition}, NULL, coalesce(edit.{name}, {source}.{name})) AS {name}"
        for name, condition in is_cleared.items()
    ]
    return [*values, f"{count_true(is_cleared.values())} AS cleared_count"]


def overlay_with_nulls(layer: Layer, *extra: str) -> DataFrame:
    """Return :func:`overlay` for a clearable type, with explicit null overrides applied."""
    return layer.visible().selectExpr(
        *layer.spec.keys, *values_with_nulls(layer.spec), *extra
    )


def count_keys_by_state(layer: Layer) -> DataFrame:
    """Return one summary row of key counts by state. Each key belongs to exactly one state."""
    is_update = "NOT is_deleted AND NOT is_new"
    return aggregate(
        layer.key_facts(),
        [],
        object_type=f"'{layer.spec.name}'",
        source_rows="coalesce(sum(source_rows), 0)",
        source_keys="count_if(source_rows > 0)",
        deleted="count_if(is_deleted)",
        created="count_if(NOT is_deleted AND is_new)",
        orphaned=f"count_if({is_update} AND source_rows = 0)",
        edited=f"count_if({is_update} AND source_rows > 0)",
        untouched="count_if(is_new IS NULL)",
    )


def whole_years_since(start_column: str, as_of_date: date) -> str:
    """Return SQL for the number of 365.25-day years from ``start_column`` to ``as_of_date``, rounded down.

    The date is passed in because persisted tables need a fixed reference date.
    """
    return f"CAST(floor(datediff(DATE '{as_of_date.isoformat()}', {start_column}) / 365.25) AS int)"
