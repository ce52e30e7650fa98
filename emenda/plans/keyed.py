"""Helpers to deduplicate, aggregate, join and upsert rows by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emenda.functions.logic import build_struct


def sort_key_sql(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a sort key for rows sharing a key: ``order_by``, then the other columns as tiebreakers. Nulls sort first."""
    tiebreakers = [
        (
            f"to_json({field.name})"
            if "map<" in field.dataType.simpleString()
            else field.name
        )
        for field in rows.schema
        if field.name not in (*keys, *order_by)
    ]
    return build_struct([*order_by, *tiebreakers])


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest :func:`sort_key_sql` value.

    Uses an aggregation instead of a ranking window so that each task reduces its rows before the shuffle.
    """
    sort_key = sort_key_sql(rows, keys, order_by)
    value_columns = [name for name in rows.columns if name not in keys]
    has_maps = "map<" in rows.schema.simpleString()
    top_row_expr = (
        f"max_by({build_struct(value_columns)}, {sort_key})"
        if has_maps
        else f"max({sort_key})"
    )
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"{top_row_expr} AS _best"))
        .selectExpr(
            *[name if name in keys else f"_best.{name}" for name in rows.columns]
        )
    )


def join_lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_table`` with one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A table just aggregated by ``keys`` would be joined without a new shuffle,
    sending the hot key to a single task. Adding a hash of the key to the join keys prevents this and gives
    the sort a numeric prefix. Spark still broadcasts a side that it measures as small.
    """
    column_types = dict(rows.dtypes)
    cast_keys = ", ".join(f"try_cast({key} AS {column_types[key]})" for key in keys)
    key_hash = f"xxhash64({cast_keys}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        lookup_table.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    lookup_columns = [
        name for name in joined.columns if name not in (*rows.columns, "_key_hash")
    ]
    return joined.selectExpr(*rows.columns, *lookup_columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows that match on ``keys`` and inserting the rest."""
    unchanged = target.join(updates.selectExpr(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates).selectExpr(*target.columns)


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )


def unpivot_properties(
    rows: DataFrame,
    id_columns: Sequence[str],
    properties: Sequence[str],
    **templates: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``property``. Each SQL template adds a column; ``{0}`` is the property name."""
    stack_rows = [
        f"'{name}', {', '.join(template.format(name) for template in templates.values())}"
        for name in properties
    ]
    return rows.selectExpr(
        *id_columns,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (property, {', '.join(templates)})",
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicate counts, using a single shuffle."""
    signed = left.selectExpr("*", "1 AS _sign").unionByName(
        right.selectExpr("*", "-1 AS _sign")
    )
    return (
        aggregate(signed, left.columns, _balance="sum(_sign)")
        .filter("_balance != 0")
        .isEmpty()
    )


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``stored`` to rows whose integer ``column`` is between its minimum and maximum in ``batch``.

    Logs are appended roughly in order, so Parquet statistics let this filter skip all but the recent files.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return stored.filter(col(column).between(min_value, max_value))
