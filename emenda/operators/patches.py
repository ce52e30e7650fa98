"""Apply accepted requests to edit rows.

Each request patches a subset of columns. The final row is the stored row with the latest patch applied to each column,
so any number of requests can be applied in a single aggregation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emenda.functions.logic import all_matching_labels, build_struct
from emenda.functions.text import quote
from emenda.model.spec import ObjectType
from emenda.operators.outcomes import IS_ACCEPTED
from emenda.plans.keyed import aggregate
from emenda.plans.timeline import Timeline

# Prefix of the per-property flags that represent null_overrides while a row of a clearable type is being patched.
CLEARED_PREFIX = "_cleared_"


@dataclass(frozen=True)
class _Patch:
    """A group of columns updated together, with the write condition and a SQL expression for each value."""

    name: str
    written_when: str
    values: Mapping[str, str]

    @property
    def sql(self) -> str:
        """SQL for the patch values, wrapped in a struct to distinguish writing null from not writing."""
        values = build_struct(
            f"{value} AS {column}" for column, value in self.values.items()
        )
        return f"IF({IS_ACCEPTED} AND ({self.written_when}), {values}, NULL)"


def compute_updated_edits(
    spec: ObjectType, edits: DataFrame, outcomes: DataFrame, order: str = "seq"
) -> DataFrame:
    """Apply accepted requests in ``order`` and return the updated edit rows for the affected keys."""
    latest_patches = {
        patch.name: f"max_by({patch.sql}, IF({patch.written_when}, {order}, NULL))"
        for patch in _build_patches(spec)
    }
    joined = aggregate(outcomes.filter(IS_ACCEPTED), spec.keys, **latest_patches).join(
        edits.alias("stored"), spec.keys, "left"
    )
    return joined.selectExpr(*spec.keys, *_patched_row_exprs(spec, "stored"))


def with_row_before(
    spec: ObjectType, outcomes: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add ``_before``, the edit row before each request, by applying earlier patches to the initial row ``_stored``."""
    prior_patches = timeline.with_earlier(
        outcomes, **{patch.name: ("last", patch.sql) for patch in _build_patches(spec)}
    )
    patched = build_struct(_patched_row_exprs(spec, "_stored"))
    return prior_patches.selectExpr(
        *outcomes.columns, f"IF(_stamp_patch IS NULL, _stored, {patched}) AS _before"
    )


def with_row_after(spec: ObjectType, outcomes: DataFrame) -> DataFrame:
    """Add ``_after``, the edit row after each request, by applying its patches to ``_before`` if it was accepted."""
    current_patches = outcomes.selectExpr(
        "*", *[f"{patch.sql} AS {patch.name}" for patch in _build_patches(spec)]
    )
    patched = build_struct(_patched_row_exprs(spec, "_before"))
    return current_patches.selectExpr(
        *outcomes.columns, f"IF({IS_ACCEPTED}, {patched}, _before) AS _after"
    )


def edit_row(spec: ObjectType, base_row: str, updates: Mapping[str, str]) -> list[str]:
    """Return select expressions for the non-key columns of ``base_row``, with the SQL ``updates`` applied."""

    def column_sql(column: str) -> str:
        if column == "null_overrides":
            declared = f"array({', '.join(map(quote, spec.values))})"
            undeclared = f"array_except({normalize_names_sql(f'{base_row}.null_overrides')}, {declared})"
            return f"sort_array(concat({undeclared}, {all_matching_labels({name: column_sql(CLEARED_PREFIX + name) for name in spec.values})}))"
        return updates.get(column, _stored_column_sql(base_row, column))

    return [
        f"{column_sql(column)} AS {column}"
        for column in spec.hot_columns
        if column not in spec.keys
    ]


def normalize_names_sql(names: str) -> str:
    """Return SQL that sorts and deduplicates an array of property names, dropping nulls. A null array becomes empty."""
    return f"sort_array(array_distinct(array_compact(coalesce({names}, array()))))"


def _stored_column_sql(base_row: str, column: str) -> str:
    """Return SQL that reads a column of the edit row ``base_row``. A missing row has null values and false flags."""
    if column.startswith(CLEARED_PREFIX):
        return f"array_contains({base_row}.null_overrides, '{column.removeprefix(CLEARED_PREFIX)}')"
    return (
        f"{base_row}.{column} IS TRUE"
        if column in ("is_new", "is_deleted")
        else f"{base_row}.{column}"
    )


def _build_patches(spec: ObjectType) -> list[_Patch]:
    """Build the patches for a type. A create writes all of them, so relinking a pair clears its old overrides."""
    create_only_values = {prop.name: prop.name for prop in spec.of_kind("source")}
    patches = [
        _Patch("_stamp_patch", "true", {"editor": "editor", "updated_at": "ts"}),
        _Patch(
            "_birth_patch", "_verb = 'create'", create_only_values | {"is_new": "true"}
        ),
        _Patch(
            "_death_patch",
            "_verb IN ('create', 'delete')",
            {"is_deleted": "_verb = 'delete'"},
        ),
    ]
    for name in (prop.name for prop in spec.of_kind("editable", "link")):
        write_condition = (
            f"_verb = 'create' OR {name} IS NOT NULL OR property = '{name}'"
        )
        cleared_flag = (
            {CLEARED_PREFIX + name: "_verb = 'edit' AND property IS NOT NULL"}
            if spec.clearable
            else {}
        )
        patches.append(
            _Patch(f"_patch_{name}", write_condition, {name: name} | cleared_flag)
        )
    return patches


def _patched_row_exprs(spec: ObjectType, base_row: str) -> list[str]:
    """Return :func:`edit_row` expressions with all patches applied. Requires a column named after each patch."""
    updates = {
        column: f"IF({patch.name} IS NULL, {_stored_column_sql(base_row, column)}, {patch.name}.{column})"
        for patch in _build_patches(spec)
        for column in patch.values
    }
    return edit_row(spec, base_row, updates)
