"""Streaming jobs over the request log: the editing service and its write-rate metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from emenda.functions.times import BRIDGE_INTERVAL
from emenda.jobs.feeds import advance_mirror, create_mirror
from emenda.jobs.tables import read_layer_for_keys
from emenda.model.spec import Action, ObjectType
from emenda.operators.feeds import CHANGES_TABLE, presence_as_of, presence_changes
from emenda.operators.layer import Layer
from emenda.operators.outcomes import IS_ACCEPTED
from emenda.operators.traffic import request_rates, assign_request_windows
from emenda.operators.validation import validate_actions
from emenda.operators.views import one_row_per_source_row
from emenda.plans.keyed import aggregate, join_lookup, union_all, filter_to_batch_range
from emenda.plans.staging import stage
from emenda.sources.warehouse import Commit, Snapshot, Warehouse
from emenda.streaming.journal import evaluate_and_store, get_requests_to_evaluate
from emenda.streaming.runner import start_stream


def stream_actions(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    targets: Sequence[ObjectType] = (),
    every: timedelta | None = None,
    actions: Sequence[Action] | None = None,
) -> StreamingQuery:
    """Apply object or link requests to the hot store as they arrive. New links must reference objects in ``targets``.

    ``actions`` defaults to create, edit, revert and delete; add ``spec.link_actions()`` for many-to-one links.
    ``<type>_action_results`` stores the object's state after each accepted request, and
    ``<type>_refused_requests`` stores rejected requests. Both are corrected when a late request changes later outcomes.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        pending = get_requests_to_evaluate(
            commit.before, spec, validate_actions(spec, batch, actions)
        )
        layers = [
            _get_referenced_objects(
                commit.before, spec, t, pending.filter("NOT _is_rerun")
            )
            for t in targets
        ]
        entries = evaluate_and_store(commit, spec, pending, targets=layers)
        commit.upsert(
            spec.table("action_results"), _get_objects_after(spec, entries), ["seq"]
        )

    return start_stream(
        warehouse, spec.table("actions"), requests, process_batch, every
    )


def stream_live_overlay(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    source_feed: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Apply requests over a changing source, evaluating each against the mirror as of the request's timestamp.

    The mirror and the hot store are updated in one commit, and the view ``<type>_live_overlay`` reconciles them. A
    late-arriving source change causes subsequent requests to be re-evaluated.
    """
    presence_table = spec.table("presence")
    create_mirror(warehouse, spec)
    mirror_table, hot_table = (
        warehouse.namespace.qualify(name)
        for name in (spec.table("mirror"), spec.hot_table)
    )
    warehouse.namespace.create_view(
        spec.table("live_overlay"),
        one_row_per_source_row(spec, mirror_table, hot_table),
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        snapshot = commit.before
        feed, incoming = (
            batch.filter(f"{col} IS NOT NULL").select(f"{col}.*")
            for col in ("change", "request")
        )
        # Filters are not pushed down to a batch's files, so without staging each use would scan both streams in full.
        feed = stage(feed.filter(CHANGES_TABLE))
        advance_mirror(commit, spec, feed)
        changes = commit.append(
            presence_table, presence_changes(spec, feed), spec.keys
        ).result()
        pending = get_requests_to_evaluate(
            snapshot,
            spec,
            validate_actions(spec, incoming),
            _get_requests_to_reevaluate(snapshot, spec, changes),
        )
        all_changes = changes.unionByName(
            snapshot.read_or_empty(presence_table, changes)
        )
        evaluate_and_store(
            commit, spec, pending, stage(presence_as_of(spec, pending, all_changes))
        )

    combined = union_all(
        [
            source_feed.selectExpr("struct(*) AS change"),
            requests.selectExpr("struct(*) AS request"),
        ]
    )
    return start_stream(
        warehouse, spec.table("live_overlay"), combined, process_batch, every
    )


def stream_request_rates(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    window: timedelta = BRIDGE_INTERVAL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``<type>_request_rates``: counts of write requests and distinct objects per window and op.

    Distinct counts are not additive, so each batch recomputes its windows from ``<type>_counted_requests``.
    """
    counted_table = spec.table("counted_requests")
    group_keys = ["window_start", "op"]

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        # A numeric column has Parquet statistics for data skipping, regardless of the session's timestamp encoding.
        incoming = assign_request_windows(spec, batch, window).selectExpr(
            "*", "unix_seconds(window_start) AS window_second"
        )
        existing = incoming.limit(0)
        if counted_table in commit.before:
            existing = filter_to_batch_range(
                commit.before.read(counted_table), incoming, "window_second"
            )
        new_requests = commit.append(
            counted_table, incoming.join(existing, "seq", "left_anti")
        ).result()
        affected = join_lookup(
            existing,
            new_requests.select(*group_keys).distinct(),
            group_keys,
            "left_semi",
        )
        commit.upsert(
            spec.table("request_rates"),
            request_rates(spec, new_requests.unionByName(affected)),
            group_keys,
        )

    return start_stream(
        warehouse, spec.table("request_rates"), requests, process_batch, every
    )


def _get_referenced_objects(
    snapshot: Snapshot, spec: ObjectType, target: ObjectType, requests: DataFrame
) -> Layer:
    """Return the objects of type ``target`` referenced by a batch of validated requests."""
    foreign_keys = [
        prop.name for prop in spec.of_kind("key", "link") if prop.target == target.name
    ]
    referenced_keys = stage(
        requests.select(explode(array(*foreign_keys))).toDF(*target.keys).distinct()
    )
    return read_layer_for_keys(snapshot, target, target.hot_table, referenced_keys)


def _get_requests_to_reevaluate(
    snapshot: Snapshot, spec: ObjectType, changes: DataFrame
) -> DataFrame | None:
    """Return the journal entries timestamped at or after a newly arrived change to their key."""
    if spec.table("journal") not in snapshot:
        return None
    journal = snapshot.read(spec.table("journal"))
    recent = journal.filter(F.col("ts") >= changes.selectExpr("min(instant)").scalar())
    earliest_changes = aggregate(changes, spec.keys, _changed_at="min(instant)")
    return join_lookup(recent, earliest_changes, spec.keys, "inner").filter(
        "ts >= _changed_at"
    )


def _get_objects_after(spec: ObjectType, entries: DataFrame) -> DataFrame:
    """Return the object state after each accepted journal entry, and a delete marker for each rejected on replay."""
    return entries.filter(f"{IS_ACCEPTED} OR _is_rerun").selectExpr(
        "seq",
        "op",
        *spec.keys,
        "editor",
        "NOT _after.is_deleted AS visible",
        *[
            f"IF(_after.is_deleted, NULL, coalesce(_after.{name}, source.{name})) AS {name}"
            for name in spec.values
        ],
        f"NOT {IS_ACCEPTED} AS _removed",
    )
