"""Metrics on write traffic from the raw request log. Both valid and invalid requests are counted."""

from datetime import timedelta

from pyspark.sql import DataFrame

from emenda.functions.times import BRIDGE_INTERVAL, interval_start, utc_day
from emenda.model.spec import ObjectType
from emenda.operators.validation import EDITOR, select_requests
from emenda.plans.keyed import aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def attribute_actions(spec: ObjectType, requests: DataFrame) -> DataFrame:
    """Return each editor's write request counts by verb, distinct object count, and first and last timestamps."""
    writes = select_requests(
        requests, spec.actions(), "ts", "op", *spec.keys, f"{EDITOR} AS editor"
    )
    return aggregate(
        writes,
        ["editor"],
        **{
            f"{action.verb}s": f"count_if(op = '{action.op}')"
            for action in spec.actions()
        },
        objects=f"count(DISTINCT {', '.join(spec.keys)})",
        first_at="min(ts)",
        last_at="max(ts)",
    )


def assign_request_windows(
    spec: ObjectType, requests: DataFrame, duration: timedelta = BRIDGE_INTERVAL
) -> DataFrame:
    """Deduplicate write requests and assign each to a tumbling event-time window."""
    window_start = f"{interval_start('ts', duration)} AS window_start"
    return select_requests(
        requests,
        spec.actions(),
        window_start,
        "op",
        *spec.keys,
        "batch_id IS NOT NULL AS is_batched",
    )


def request_rates(spec: ObjectType, windowed_requests: DataFrame) -> DataFrame:
    """Return exact counts of requests, distinct objects and batched requests per window and op."""
    return aggregate(
        windowed_requests,
        ["window_start", "op"],
        requests="count(*)",
        objects=f"count(DISTINCT {', '.join(spec.keys)})",
        batched="count_if(is_batched)",
    )


def daily_edit_reach(spec: ObjectType, requests: DataFrame) -> DataFrame:
    """Count write requests and estimate distinct objects, editors and cumulative distinct objects per UTC day.

    The cumulative count indicates edit store growth. It is computed as a running union of daily HyperLogLog sketches.
    """
    writes = select_requests(
        requests.dropna(subset=spec.keys),
        spec.actions(),
        f"{utc_day('ts')} AS request_day",
        f"xxhash64({', '.join(spec.keys)}) AS object_hash",
        f"xxhash64({EDITOR}) AS editor_hash",
    )
    daily_stats = aggregate(
        writes,
        ["request_day"],
        requests="count(*)",
        object_sketch=f"hll_sketch_agg(object_hash, {SKETCH_BITS})",
        editors=f"hll_sketch_estimate(hll_sketch_agg(editor_hash, {SKETCH_BITS}))",
    )
    return daily_stats.selectExpr(
        "request_day",
        "requests",
        "hll_sketch_estimate(object_sketch) AS objects",
        "editors",
        "hll_sketch_estimate(hll_union_agg(object_sketch) OVER (ORDER BY request_day)) AS objects_to_date",
    )


def hot_objects(
    spec: ObjectType, requests: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Return objects with at least ``1 / threshold_divisor`` of all edits, reverts and deletes. Counts are exact."""
    keys = spec.keys
    writes = select_requests(
        requests.dropna(subset=keys), spec.actions("edit", "revert", "delete"), *keys
    )
    counts = aggregate(writes, keys, estimated_requests="count(*)")
    total = writes.selectExpr("count(*)").scalar()
    return counts.withColumn("total_requests", total).filter(
        f"estimated_requests * {threshold_divisor} >= total_requests"
    )
