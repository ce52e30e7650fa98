"""Jobs that create a type's tables and the reconciled views that SQL users query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from emenda.jobs.tables import Seed, create_missing_tables, declared_columns
from emenda.model.spec import DeclarationError, ObjectType
from emenda.operators import views
from emenda.operators.links import get_endpoint_column
from emenda.plans.keyed import union_all
from emenda.sources.stored_table import StoredTable
from emenda.sources.warehouse import Warehouse


def register_object(
    warehouse: Warehouse, spec: ObjectType, source: Seed = None, durable: Seed = None
) -> str:
    """Create the source table and durable edit table if missing, and the ``<type>_gold`` view over both.

    The view has one row per source row, so upstream duplicates stay visible to analysts. Many-to-many links
    are deduplicated by key pair. Returns the view name.
    """
    _create_tables(
        warehouse, spec, {spec.source_table: source, spec.durable_table: durable}
    )
    build_view_sql = (
        views.one_row_per_key if spec.is_link else views.one_row_per_source_row
    )
    view_sql = build_view_sql(
        spec, *map(warehouse.namespace.qualify, (spec.source_table, spec.durable_table))
    )
    return warehouse.namespace.create_view(
        spec.table("gold"), views.with_computed_columns(spec, view_sql)
    )


def register_hot_store(
    warehouse: Warehouse, spec: ObjectType, source: Seed = None, hot: Seed = None
) -> str:
    """Create the source table and hot edit store if missing, and the ``<type>_overlay`` view over both."""
    _create_tables(warehouse, spec, {spec.source_table: source, spec.hot_table: hot})
    view_sql = views.one_row_per_key(
        spec, *map(warehouse.namespace.qualify, (spec.source_table, spec.hot_table))
    )
    return warehouse.namespace.create_view(spec.table("overlay"), view_sql)


def register_keyed_view(warehouse: Warehouse, spec: ObjectType) -> str:
    """Create the ``<type>_objects`` view, which is ``<type>_gold`` with exactly one row per key."""
    view_sql = views.one_row_per_key(
        spec, *map(warehouse.namespace.qualify, (spec.source_table, spec.durable_table))
    )
    return warehouse.namespace.create_view(
        spec.table("objects"), views.with_computed_columns(spec, view_sql)
    )


def register_null_views(warehouse: Warehouse, spec: ObjectType) -> None:
    """Create ``<type>_overlay_with_nulls`` and ``<type>_gold_with_nulls``, which return cleared properties as null."""
    namespace = warehouse.namespace
    source, hot, durable = map(
        namespace.qualify, (spec.source_table, spec.hot_table, spec.durable_table)
    )
    overlay_sql, gold_sql = (
        views.one_row_per_key(spec, source, edit_table, with_nulls=True)
        for edit_table in (hot, durable)
    )
    namespace.create_view(spec.table("overlay_with_nulls"), overlay_sql)
    namespace.create_view(
        spec.table("gold_with_nulls"), views.with_computed_columns(spec, gold_sql)
    )


def register_live_links(
    warehouse: Warehouse, links: ObjectType, endpoints: Sequence[ObjectType]
) -> str:
    """Create the ``<type>_live`` view of reconciled links whose ``endpoints`` are both visible in gold."""
    link_view, *endpoint_views = (
        warehouse.namespace.qualify(register_keyed_view(warehouse, spec))
        for spec in (links, *endpoints)
    )
    predicates = [
        f"{get_endpoint_column(links, endpoint)} IN (SELECT {endpoint.keys[0]} FROM {view})"
        for endpoint, view in zip(endpoints, endpoint_views)
    ]
    return warehouse.namespace.create_view(
        links.table("live"),
        f"SELECT * FROM {link_view} WHERE {' AND '.join(predicates)}",
    )


def register_link_view(
    warehouse: Warehouse, spec: ObjectType, link: str, target: ObjectType
) -> str:
    """Create the ``<type>_with_<link>`` view, which joins each object to the object its ``link`` references."""
    namespace = warehouse.namespace
    object_view, target_view = (
        namespace.qualify(register_keyed_view(warehouse, endpoint))
        for endpoint in (spec, target)
    )
    name = spec.table(f"with_{spec[link].link_name}")
    return namespace.create_view(
        name, views.with_link_target(object_view, link, target, target_view)
    )


def list_relations(warehouse: Warehouse) -> DataFrame:
    """List every table and view in the namespace, with its column and row counts as seen from SQL."""
    summaries = []
    for name, kind in warehouse.namespace.relations().items():
        df = warehouse.namespace.table(name)
        metadata_exprs = [
            f"'{name}' AS relation_name",
            f"'{kind}' AS kind",
            f"{len(df.columns)} AS column_count",
        ]
        summaries.append(df.selectExpr(*metadata_exprs, "count(*) AS row_count"))
    return union_all(summaries)


def _create_tables(
    warehouse: Warehouse, spec: ObjectType, seeds: Mapping[str, Seed]
) -> None:
    spec.check(warehouse.spark)
    with warehouse.commit() as commit:
        create_missing_tables(commit, spec, seeds)
    for table in seeds:
        actual_dtypes = warehouse.namespace.table(table).dtypes
        expected_dtypes = (
            StoredTable(declared_columns(spec)[table]).read(warehouse.spark).dtypes
        )
        if actual_dtypes != expected_dtypes:
            raise DeclarationError(
                f"{table} has the columns {actual_dtypes}, but {expected_dtypes} are declared"
            )
