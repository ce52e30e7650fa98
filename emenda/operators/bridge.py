"""The bridge syncs the hot edit store to the durable edit table with last-write-wins semantics.

Rows are copied in full, including nulls and tombstones, so that reverts and deletes reach analysts.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emenda.functions.logic import (
    all_matching_labels,
    first_matching_label,
    build_struct,
)
from emenda.functions.times import BRIDGE_INTERVAL, instant, to_micros
from emenda.model.spec import ObjectType
from emenda.operators.layer import Layer
from emenda.plans.keyed import aggregate, upsert
from emenda.sources.schemas import enforce_schema

# Merge condition for a hot row left-joined to its durable row. An equal timestamp does not count as newer.
IS_PENDING = (
    "(durable.src_updated_at IS NULL OR hot.updated_at > durable.src_updated_at)"
)


def scan_edits(spec: ObjectType, df: DataFrame) -> DataFrame:
    """Enforce the hot store schema on rows from any source. A null key, flag or timestamp fails the read."""
    return enforce_schema(df, spec.hot_columns, _non_nullable_columns(spec))


def get_pending_edits(
    spec: ObjectType, durable: DataFrame, hot: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the rows a bridge run at ``now`` would write. Only keys and timestamps are read from ``durable``."""
    joined = hot.alias("hot").join(durable.alias("durable"), spec.keys, "left")
    return joined.filter(IS_PENDING).selectExpr(
        *_durable_select_exprs(spec, instant(now))
    )


def merge_edits(
    spec: ObjectType, durable: DataFrame, hot: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the durable table with the pending edits upserted. Rows are never deleted."""
    return upsert(durable, get_pending_edits(spec, durable, hot, now), spec.keys)


def get_upserts_from_pulls(
    spec: ObjectType, durable: DataFrame, feed: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Return the durable rows to upsert for a feed of pulled rows, regardless of delivery order.

    When run in order, the bridge keeps the first pull of a version. An earlier pull of the stored version therefore
    still replaces it, provided that version also came from a pull; ``feed_versions`` lists those versions by key and
    ``src_updated_at``.
    """
    keys = spec.keys
    row_struct = build_struct(name for name in feed.columns if name not in keys)
    latest = aggregate(
        feed,
        keys,
        _row=f"max_by({row_struct}, struct(updated_at, -unix_micros(pulled_at)))",
    )
    candidates = latest.selectExpr(*keys, "_row.*")

    # A stored version older than every pulled row cannot block an upsert, so older files can be skipped.
    is_recent = col("src_updated_at") >= feed.selectExpr("min(updated_at)").scalar()
    recent_durable = durable.filter(is_recent)
    pulled_versions = feed_versions.filter(is_recent).withColumnRenamed(
        "src_updated_at", "_pulled_version"
    )
    joined = (
        candidates.alias("hot")
        .join(recent_durable.alias("durable"), keys, "left")
        .join(pulled_versions, keys, "left")
    )
    is_earlier_pull = "updated_at = src_updated_at AND updated_at = _pulled_version AND pulled_at < synced_at"
    return joined.filter(f"{IS_PENDING} OR ({is_earlier_pull})").selectExpr(
        *_durable_select_exprs(spec, "pulled_at")
    )


def bridge_status(spec: ObjectType, durable: DataFrame, hot: DataFrame) -> DataFrame:
    """Return a single row with the durable table's size and freshness, and the backlog for the next run."""
    joined = hot.alias("hot").join(durable.alias("durable"), spec.keys, "full")
    is_pending = f"hot.is_new IS NOT NULL AND {IS_PENDING}"
    return aggregate(
        joined,
        [],
        write_rows="count(durable.is_new)",
        latest_source_update="max(src_updated_at)",
        latest_bridge_sync="max(synced_at)",
        pending_inserts="count_if(durable.is_new IS NULL)",
        pending_updates=f"count_if(durable.is_new IS NOT NULL AND {is_pending})",
        oldest_pending=f"min(IF({is_pending}, updated_at, NULL))",
    )


def compute_watermark(
    durable: DataFrame, overlap: timedelta = BRIDGE_INTERVAL
) -> DataFrame:
    """Return a single-row watermark ``mark``: the latest synced edit's time, minus an overlap for slow commits."""
    return durable.selectExpr(
        f"timestamp_micros(unix_micros(max(src_updated_at)) - {to_micros(overlap)}) AS mark"
    )


def scan_edits_since(
    spec: ObjectType, hot: DataFrame, watermark: DataFrame
) -> DataFrame:
    """Run :func:`scan_edits` on rows written at or after the single-row ``watermark``, or on all rows if it is null.

    The filter is pushed down to the scan. It keeps incomplete rows of any age so that they fail the read.
    """
    watermark_micros = watermark.selectExpr("unix_micros(mark)").first()[0]
    if watermark_micros is not None:
        is_incomplete = " OR ".join(
            f"{name} IS NULL" for name in _non_nullable_columns(spec)
        )
        hot = hot.filter(
            f"updated_at >= timestamp_micros({watermark_micros}) OR {is_incomplete}"
        )
    return scan_edits(spec, hot)


def overlay_gold_drift(layer: Layer, durable: DataFrame) -> DataFrame:
    """Return the objects that differ between the overlay (the layer's hot edits) and gold (the ``durable`` edits).

    ``heals`` indicates whether the next bridge run will copy the hot row. Only edited keys can differ, so the
    source lookup is limited to those keys.
    """
    spec, keys = layer.spec, layer.spec.keys
    edited = layer.edits.alias("hot").join(durable.alias("durable"), keys, "full")
    joined = edited.join(
        layer.mirror().selectExpr("*", "true AS in_source").alias("source"),
        keys,
        "left",
    )
    in_overlay = "coalesce(NOT hot.is_deleted, in_source, false)"
    in_gold = "coalesce(NOT durable.is_deleted, in_source, false)"
    mismatched_properties = all_matching_labels(
        {
            name: f"NOT coalesce(hot.{name}, source.{name}) <=> coalesce(durable.{name}, source.{name})"
            for name in sorted(spec.values)
        }
    )
    drift_conditions = {
        "values": f"{in_overlay} AND {in_gold}",
        "overlay_only": in_overlay,
        "gold_only": in_gold,
    }
    drift = joined.selectExpr(
        *keys,
        f"{first_matching_label(drift_conditions)} AS drift",
        f"IF({drift_conditions['values']}, array_join({mismatched_properties}, ','), NULL) AS properties",
        f"hot.is_new IS NOT NULL AND {IS_PENDING} IS TRUE AS heals",
    )
    return drift.filter("drift != 'values' OR properties != ''")


def _non_nullable_columns(spec: ObjectType) -> list[str]:
    return [*spec.keys, "is_new", "is_deleted", "updated_at"]


def _durable_select_exprs(spec: ObjectType, synced_at: str) -> list[str]:
    copied_columns = [f"hot.{name}" for name in spec.edit_columns]
    return [
        *copied_columns,
        "hot.updated_at AS src_updated_at",
        f"{synced_at} AS synced_at",
    ]
