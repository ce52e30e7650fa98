"""Cascading deletes across links. A cascade only writes tombstones to hot edit stores, in a single commit."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from emenda.jobs.tables import read_hot_layer
from emenda.model.spec import ObjectType
from emenda.operators.actions import build_tombstones
from emenda.operators.hierarchy import find_descendants_of_deleted
from emenda.operators.links import cascade_delete, get_endpoint_column
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage
from emenda.sources.warehouse import Warehouse

CASCADE_EDITOR = "cascade"


def cascade_to_links(
    warehouse: Warehouse,
    links: ObjectType,
    endpoints: Sequence[ObjectType],
    now: datetime | None = None,
) -> DataFrame:
    """Tombstone the links of every deleted object in the two ``endpoints`` types. Return the tombstones written."""
    with warehouse.commit() as commit:
        layers = [read_hot_layer(commit.before, endpoint) for endpoint in endpoints]
        tombstones_df = cascade_delete(
            read_hot_layer(commit.before, links), layers, CASCADE_EDITOR, now
        )
        tombstone_write = commit.upsert(links.hot_table, tombstones_df, links.keys)
    return tombstone_write.result()


def cascade_to_descendants(
    warehouse: Warehouse,
    spec: ObjectType,
    parent: str,
    links: ObjectType,
    now: datetime | None = None,
) -> DataFrame:
    """Tombstone all descendants of deleted objects via the ``parent`` link, along with their many-to-many ``links``.

    Returns the deleted descendants, each with its deleted ancestor and a ``links_removed`` count. The same rows are
    appended to ``<type>_cascades``.
    """
    endpoint_col = get_endpoint_column(links, spec)
    with warehouse.commit(in_step=[spec.hot_table, links.hot_table]) as commit:
        object_layer = read_hot_layer(commit.before, spec)
        link_layer = read_hot_layer(commit.before, links)
        descendants_df = stage(find_descendants_of_deleted(object_layer, parent))
        commit.upsert(
            spec.hot_table,
            build_tombstones(
                spec, object_layer.edits, descendants_df, CASCADE_EDITOR, now
            ),
            spec.keys,
        )
        removed_links = join_lookup(
            link_layer.live_keys(),
            descendants_df.selectExpr(*spec.keys).toDF(endpoint_col),
            [endpoint_col],
            "left_semi",
        )
        removed_links = commit.upsert(
            links.hot_table,
            build_tombstones(
                links, link_layer.edits, removed_links, CASCADE_EDITOR, now
            ),
            links.keys,
        )
        counts_df = aggregate(
            removed_links.result(), [endpoint_col], links_removed="count(*)"
        ).withColumnRenamed(endpoint_col, spec.keys[0])
        report_df = descendants_df.join(counts_df, spec.keys, "left").fillna(
            0, ["links_removed"]
        )
        report_write = commit.append(spec.table("cascades"), report_df)
    return report_write.result()
