"""Traverse and validate links. Many-to-one links are properties; many-to-many links are types keyed by endpoints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from emenda.model.spec import DeclarationError, ObjectType
from emenda.operators.actions import build_tombstones
from emenda.operators.layer import Layer, visibility_sql
from emenda.operators.reconcile import gold, overlay
from emenda.operators.validation import select_requests
from emenda.plans.keyed import aggregate, join_lookup, union_all
from emenda.plans.staging import stage

DIRECTIONS = ("forward", "backward")


def get_endpoint_column(link: ObjectType, endpoint: ObjectType) -> str:
    """Return the key column of a many-to-many link that references the ``endpoint`` type."""
    columns = [
        prop.name for prop in link.of_kind("key") if prop.target == endpoint.name
    ]
    if len(columns) != 1:
        raise DeclarationError(
            f"{link.name} does not have exactly one end of type {endpoint.name}"
        )
    return columns[0]


def traverse_fk(objects: DataFrame, fk_col: str, targets: Layer) -> DataFrame:
    """Join each object to the target that ``fk_col`` references, with nulls if the target is not visible."""
    return join_lookup(
        objects,
        overlay(targets).withColumnRenamed(targets.spec.keys[0], fk_col),
        [fk_col],
    )


def live_links(
    spec: ObjectType, links: DataFrame, endpoints: Sequence[Layer]
) -> DataFrame:
    """Return the ``links`` whose endpoints are both visible. ``endpoints`` must be in key column order."""
    for column, endpoint in zip(spec.keys, endpoints, strict=True):
        links = join_lookup(links, endpoint.live_keys().toDF(column), [column], "inner")
    return links


def get_active_edges(links: Layer, endpoints: Sequence[Layer]) -> DataFrame:
    """Return the active edges of the link graph, reading only key columns and flags."""
    return live_links(links.spec, links.live_keys(), endpoints)


def traverse_links(
    links: Layer,
    left: Layer,
    right: Layer,
    direction: str = "forward",
    start_keys: DataFrame | None = None,
) -> DataFrame:
    """Join each reconciled link to the objects at both endpoints, dropping links with a missing endpoint.

    ``left`` and ``right`` are the types referenced by the link's first and second key columns. ``direction`` is
    ``forward`` (left to right) or ``backward``. Traversal starts from all objects unless ``start_keys`` is given, in
    which case only those objects, their links and their neighbours are reconciled.
    """
    if direction not in DIRECTIONS:
        raise ValueError(
            f"the direction must be one of {DIRECTIONS}, not {direction!r}"
        )
    endpoints = list(zip(links.spec.keys, (left, right), strict=True))
    (src_key, src), (dst_key, dst) = (
        endpoints if direction == "forward" else reversed(endpoints)
    )
    if start_keys is not None:
        start_keys = start_keys.select(src_key).distinct()
        src = src.only(start_keys)
        links = links.only(start_keys)
        dst = dst.only(stage(links.live_keys().select(dst_key).distinct()))
    src, dst = gold(src), gold(dst)
    joined = join_lookup(
        join_lookup(overlay(links), src, [src_key], "inner"), dst, [dst_key], "inner"
    )
    return joined.selectExpr(*src.columns, *links.spec.values, *dst.columns)


def check_link_endpoints(
    spec: ObjectType, requests: DataFrame, endpoints: Sequence[Layer]
) -> DataFrame:
    """Return each link creation request with the state of each endpoint and whether both are visible."""
    checked = select_requests(requests, spec.actions("create"), *spec.keys)
    state_cols = [f"{column.removesuffix('_id')}_state" for column in spec.keys]
    for column, state_col, endpoint in zip(
        spec.keys, state_cols, endpoints, strict=True
    ):
        joined = join_lookup(
            checked, endpoint.key_states().toDF(column, "state"), [column]
        )
        state_expr = f"IF({column} IS NULL, 'missing_id', {visibility_sql('state')})"
        checked = joined.selectExpr(*checked.columns, f"{state_expr} AS {state_col}")
    return checked.selectExpr(
        "*", " AND ".join(f"{name} = 'visible'" for name in state_cols) + " AS accepted"
    )


def check_link_cardinality(layer: Layer, fk_col: str) -> DataFrame:
    """Return the objects that violate a one-to-one link by sharing a target, with the number of ``referrers``."""
    keys = layer.spec.keys
    linked = overlay(layer, f"edit.{fk_col} IS NOT NULL AS set_by_edit").filter(
        f"{fk_col} IS NOT NULL"
    )
    shared_targets = aggregate(linked, [fk_col], referrers="count(*)").filter(
        "referrers > 1"
    )
    return join_lookup(linked, shared_targets, [fk_col], "inner").selectExpr(
        *keys, fk_col, "referrers", "set_by_edit"
    )


def cascade_delete(
    links: Layer, endpoints: Sequence[Layer], editor: str, now: datetime | None = None
) -> DataFrame:
    """Build tombstones for visible links with a deleted endpoint. Unknown endpoints do not trigger a cascade."""
    spec = links.spec
    pairs = union_all(
        [
            links.source.selectExpr(*spec.keys),
            links.edits.selectExpr(*spec.keys, "is_deleted"),
        ]
    )
    for column, endpoint in zip(spec.keys, endpoints, strict=True):
        deleted = endpoint.edits.filter("is_deleted").selectExpr(
            f"{endpoint.spec.keys[0]} AS {column}", f"true AS _gone_{column}"
        )
        pairs = join_lookup(pairs, deleted, [column])
    orphaned = pairs.filter(" OR ".join(f"_gone_{column}" for column in spec.keys))
    visible = aggregate(orphaned, spec.keys, is_deleted="max(is_deleted)").filter(
        "is_deleted IS NOT TRUE"
    )
    return build_tombstones(spec, links.edits, visible, editor, now)


def dangling_references(layers: Sequence[Layer]) -> DataFrame:
    """Return the deleted or missing objects that visible rows still reference, for each link among the given types."""
    layers_by_name = {layer.spec.name: layer for layer in layers}
    reference_dfs, target_names = [], set()
    for layer in layers:
        spec = layer.spec
        foreign_keys = [
            prop
            for prop in spec.of_kind("key", "link")
            if prop.target in layers_by_name
        ]
        if not foreign_keys:
            continue
        target_names.update(prop.target for prop in foreign_keys)
        stack_args = ", ".join(
            f"'{prop.link_name or spec.table(prop.target)}', '{prop.target}', CAST({prop.name} AS string)"
            for prop in foreign_keys
        )
        visible = overlay(layer) if spec.of_kind("link") else layer.live_keys()
        reference_dfs.append(
            visible.selectExpr(
                f"stack({len(foreign_keys)}, {stack_args}) AS (link_type, target_type, target_id)"
            )
        )
    if not reference_dfs:
        raise DeclarationError(
            f"there is no link among the types {', '.join(layers_by_name)}"
        )
    references = union_all(reference_dfs).filter("target_id IS NOT NULL")
    reference_counts = aggregate(
        references, ["link_type", "target_type", "target_id"], referrers="count(*)"
    )
    known_ids = union_all(
        [_get_known_ids(layers_by_name[name]) for name in sorted(target_names)]
    )
    return (
        reference_counts.join(known_ids, ["target_type", "target_id"], "left")
        .filter("is_deleted IS NOT FALSE")
        .selectExpr(
            "link_type",
            "target_id",
            "IF(is_deleted, 'deleted', 'missing') AS reason",
            "referrers",
        )
    )


def _get_known_ids(layer: Layer) -> DataFrame:
    return layer.key_facts().selectExpr(
        f"'{layer.spec.name}' AS target_type",
        f"CAST({layer.spec.keys[0]} AS string) AS target_id",
        "is_deleted IS TRUE AS is_deleted",
    )
