"""Traverse an editable self-referencing link, such as a project's parent. Edits can introduce cycles."""

from pyspark.sql import DataFrame

from emenda.functions.logic import first_matching_label
from emenda.operators.layer import Layer
from emenda.operators.reconcile import overlay
from emenda.plans.keyed import join_lookup
from emenda.plans.pointers import find_terminal_nodes
from emenda.plans.staging import stage


def resolve_ancestry(layer: Layer, parent_col: str) -> DataFrame:
    """Return every visible object with its topmost visible ancestor (``top``) and its ``depth`` below it.

    ``ends_in`` is ``root`` if that ancestor has no parent, ``dangling`` if its parent is not visible,
    or ``cycle`` if the chain runs into a cycle, in which case ``top`` is null.
    """
    (key,) = layer.spec.keys
    nodes = stage(overlay(layer).selectExpr(f"{key} AS node", f"{parent_col} AS next"))
    pointers = join_lookup(
        nodes.filter("next IS NOT NULL"),
        nodes.selectExpr("node AS next"),
        ["next"],
        "inner",
    )
    terminals = find_terminal_nodes(pointers).selectExpr("*", "true AS has_parent")
    ancestry = nodes.join(terminals, "node", "left").selectExpr(
        f"node AS {key}",
        "IF(has_parent, last, node) AS top",
        "CAST(IF(has_parent, distance, 0) AS int) AS depth",
    )
    roots = nodes.filter("next IS NULL").selectExpr("node AS top", "true AS is_root")
    ends_in_expr = first_matching_label(
        {"cycle": "top IS NULL", "root": "is_root"}, "dangling"
    )
    return join_lookup(ancestry, roots, ["top"]).selectExpr(
        *ancestry.columns, f"{ends_in_expr} AS ends_in"
    )


def find_descendants_of_deleted(layer: Layer, parent_col: str) -> DataFrame:
    """Return visible descendants of deleted objects, with the nearest ``deleted_ancestor_id`` and its ``distance``."""
    (key,) = layer.spec.keys
    # The overlay excludes deleted objects, so each traversal stops at the first deleted ancestor.
    pointers = (
        overlay(layer)
        .selectExpr(f"{key} AS node", f"{parent_col} AS next")
        .filter("next IS NOT NULL")
    )
    deleted = layer.edits.filter("is_deleted").selectExpr(f"{key} AS last")
    return join_lookup(
        find_terminal_nodes(pointers), deleted, ["last"], "inner"
    ).selectExpr(
        f"node AS {key}",
        "last AS deleted_ancestor_id",
        "CAST(distance AS int) AS distance",
    )
