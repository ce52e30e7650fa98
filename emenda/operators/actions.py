"""Compute edit store updates from a request log or a bulk action."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from emenda.functions.field_rules import satisfies_constraints
from emenda.functions.logic import first_matching_label, build_struct
from emenda.functions.text import quote
from emenda.functions.times import instant
from emenda.model.spec import Action, DeclarationError, ObjectType
from emenda.operators.layer import Layer
from emenda.operators.outcomes import action_outcomes
from emenda.operators.patches import CLEARED_PREFIX, compute_updated_edits, edit_row
from emenda.operators.reconcile import gold
from emenda.plans.keyed import upsert
from emenda.plans.staging import stage


def apply_actions(
    layer: Layer,
    requests_df: DataFrame,
    actions: Sequence[Action] | None = None,
    targets: Sequence[Layer] = (),
) -> DataFrame:
    """Return the layer's edit store with a log of raw requests applied. Only keys are read from the source.

    To apply a single request type in bulk, pass e.g. ``spec.actions("create")``. For many-to-one links, pass
    ``spec.link_actions()`` and their ``targets``. The source is never modified.
    """
    outcomes_df = action_outcomes(layer, requests_df, actions, targets)
    return upsert(
        layer.edits,
        stage(compute_updated_edits(layer.spec, layer.edits, outcomes_df)),
        layer.spec.keys,
    )


def build_tombstones(
    spec: ObjectType,
    edits_df: DataFrame,
    keys_df: DataFrame,
    editor: str,
    now: datetime | None,
) -> DataFrame:
    """Build edit rows that soft-delete the keys in ``keys_df``, which must be distinct. Overrides are preserved."""
    joined_df = keys_df.selectExpr(*spec.keys).join(
        edits_df.alias("stored"), spec.keys, "left"
    )
    return joined_df.selectExpr(
        *spec.keys,
        *edit_row(
            spec, "stored", {"is_deleted": "true"} | _build_audit_exprs(editor, now)
        ),
    )


def edit_where(
    layer: Layer,
    condition: str,
    updates: Mapping[str, str],
    editor: str,
    now: datetime | None = None,
) -> DataFrame:
    """Build the edit rows for a bulk update of every object that matches a SQL ``condition``.

    The condition and the values of ``updates`` are expressions over the reconciled object. The ``error`` column names
    the first property whose new value violates its constraints; rows with an error must not be stored.
    """
    spec = layer.spec
    if not updates or any(spec[name].kind != "editable" for name in updates):
        raise DeclarationError(
            f"an edit must set editable properties of {spec.name}, not {list(updates)}"
        )
    stored_struct = build_struct(
        f"edit.{name}" for name in spec.hot_columns if name not in spec.keys
    )
    matched_df = gold(layer, f"{stored_struct} AS _stored").filter(condition)
    cast_exprs = [
        f"try_cast(({value}) AS {spec[name].type}) AS {name}"
        for name, value in updates.items()
    ]
    proposed_df = matched_df.selectExpr(*spec.keys, "_stored", *cast_exprs)
    error_expr = first_matching_label(
        {name: f"NOT {satisfies_constraints(spec[name], name)}" for name in updates}
    )
    assignments = {name: name for name in updates} | {
        CLEARED_PREFIX + name: "false" for name in updates
    }
    edit_exprs = edit_row(
        spec, "_stored", assignments | _build_audit_exprs(editor, now)
    )
    return proposed_df.selectExpr(*spec.keys, *edit_exprs, f"{error_expr} AS error")


def _build_audit_exprs(editor: str, now: datetime | None) -> dict[str, str]:
    return {"editor": quote(editor), "updated_at": instant(now)}
