"""A materialized reconciled table, updated incrementally from both the source change feed and the pulled edits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emenda.jobs.tables import read_durable_layer
from emenda.model.spec import ObjectType
from emenda.operators import history
from emenda.plans.keyed import aggregate
from emenda.plans.staging import stage
from emenda.sources.warehouse import Commit, Snapshot, Warehouse
from emenda.streaming.runner import start_stream


def stream_gold(
    warehouse: Warehouse,
    spec: ObjectType,
    source_feed: DataFrame,
    edit_feed: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``<type>_live_gold``, bootstrapping it from the stored source and durable tables on the first start.

    ``<type>_live_gold_inputs`` holds the latest source and edit version per key, which is the only state a batch
    needs. Every batch appends the objects it changed to ``<type>_live_gold_changes``, and its high-water marks for
    both feeds to ``<type>_live_gold_progress``.
    """
    gold_table = spec.table("live_gold")
    inputs_table = spec.table("live_gold_inputs")
    _build_if_absent(warehouse, spec)

    def process_batch(commit: Commit, versions: DataFrame) -> None:
        refresh_no = f"{commit.number}L"
        progress = aggregate(
            versions,
            [],
            refresh_no=refresh_no,
            commit_version="max(source._commit_version)",
            pulled_at="max(IF(edit IS NULL, NULL, instant))",
        )
        commit.append(spec.table("live_gold_progress"), progress)
        current_states = commit.before.read(
            inputs_table, only=versions.select(*spec.keys).distinct()
        )
        updated_states = stage(
            history.get_updated_states(spec, current_states, versions)
        )
        changes = history.get_object_changes(spec, updated_states)
        commit.upsert(
            inputs_table, updated_states.drop("old_source", "old_edit"), spec.keys
        )
        upserts = changes.selectExpr("*", "change_type = 'delete' AS _removed").drop(
            "change_type"
        )
        commit.upsert(gold_table, upserts, spec.keys)
        commit.append(
            spec.table("live_gold_changes"),
            changes.selectExpr("*", f"{refresh_no} AS refresh_no"),
        )

    return start_stream(
        warehouse,
        gold_table,
        history.feed_versions(spec, source_feed, edit_feed),
        process_batch,
        every,
    )


def refresh_gold(
    warehouse: Warehouse, spec: ObjectType, source_feed: DataFrame, edit_feed: DataFrame
) -> DataFrame:
    """Process the feed files that no earlier run has read, and return the net object changes."""
    before = _build_if_absent(warehouse, spec)
    stream_gold(warehouse, spec, source_feed, edit_feed).awaitTermination()
    after = warehouse.snapshot()
    inputs_table = spec.table("live_gold_inputs")
    schema_template = after.read(inputs_table).selectExpr(
        *spec.keys, "0L AS refresh_no"
    )
    changes = after.read_or_empty(spec.table("live_gold_changes"), schema_template)
    changed_keys = (
        changes.filter(f"refresh_no > {before.version}").select(*spec.keys).distinct()
    )
    states = (
        snapshot.read(inputs_table, only=changed_keys) for snapshot in (before, after)
    )
    return history.get_object_changes(spec, history.get_updated_states(spec, *states))


def _build_if_absent(warehouse: Warehouse, spec: ObjectType) -> Snapshot:
    with warehouse.commit() as commit:
        if spec.table("live_gold") not in commit.before:
            baseline = history.baseline_versions(
                read_durable_layer(commit.before, spec)
            )
            states = commit.replace(
                spec.table("live_gold_inputs"),
                history.get_latest_versions(spec, baseline),
                spec.keys,
            )
            commit.replace(
                spec.table("live_gold"),
                history.reconcile_states(spec, states.result()),
                spec.keys,
            )
    return warehouse.snapshot()
