"""Streaming jobs over rows pulled from the hot edit store: the bridge, and alerts on computed flags."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emenda.functions.times import BRIDGE_INTERVAL
from emenda.jobs.tables import read_layer_for_keys
from emenda.model.spec import ObjectType
from emenda.operators.audit import deduplicate_pulls, flag_alerts, get_new_edit_states
from emenda.operators.bridge import get_upserts_from_pulls
from emenda.plans.keyed import aggregate, get_top_row_per_key, join_lookup, union_all
from emenda.plans.staging import stage
from emenda.sources.warehouse import Commit, Warehouse
from emenda.streaming.runner import start_stream


def stream_bridge(
    warehouse: Warehouse,
    spec: ObjectType,
    feed: DataFrame,
    every: timedelta | None = BRIDGE_INTERVAL,
) -> StreamingQuery:
    """Upsert pulled rows into the durable edit table, ignoring stale and duplicate rows."""
    versions_table = spec.table("pulled_versions")
    last_drop_table = spec.table("last_drop")
    version_cols = [*spec.keys, "src_updated_at"]

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        if last_drop_table in commit.before:
            batch = batch.filter(
                batch.pulled_at > commit.before.read(last_drop_table).scalar()
            )
        if batch.isEmpty():
            return
        batch_keys = batch.select(*spec.keys).distinct()
        durable = commit.before.read(spec.durable_table, only=batch_keys)
        versions = commit.before.read_or_empty(
            versions_table, like=durable.select(*version_cols), only=batch_keys
        )
        upserted = commit.upsert(
            spec.durable_table,
            get_upserts_from_pulls(spec, durable, batch, versions),
            spec.keys,
        )
        commit.upsert(
            versions_table, upserted.result().select(*version_cols), spec.keys
        )

    return start_stream(warehouse, spec.table("bridge"), feed, process_batch, every)


def stream_flag_alerts(
    warehouse: Warehouse,
    spec: ObjectType,
    feed: DataFrame,
    flag: str,
    inputs: Sequence[str],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``<type>_<flag>_alerts``, with one row for each edit that turns a computed ``flag`` on or off.

    ``inputs`` are the properties the flag is computed from. The baseline is the durable table as of the stream's first
    start. A late-arriving state is inserted in event-time order, and subsequent alerts are corrected or retracted.
    """
    baseline_table, states_table, alerts_table = (
        spec.table(f"{flag}_{s}") for s in ("baseline", "states", "alerts")
    )
    keys = spec.keys
    version_cols = [*spec.keys, "updated_at"]
    with warehouse.commit() as init_commit:
        init_commit.baseline(baseline_table, spec.durable_table)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        snapshot = commit.before
        batch_keys = batch.select(*keys).distinct()
        layer = read_layer_for_keys(snapshot, spec, baseline_table, batch_keys)
        states = get_new_edit_states(spec, batch, layer.edits)
        prior = layer.edits.selectExpr(
            *keys, "src_updated_at AS updated_at", "is_deleted", *inputs
        )
        if states_table in snapshot:
            states = stage(states)
            replay_from = aggregate(states, keys, _since="min(updated_at)")
            history = join_lookup(
                snapshot.read(states_table, only=batch_keys), replay_from, keys, "inner"
            )
            prior = get_top_row_per_key(
                union_all([prior, history.filter("updated_at < _since")]),
                keys,
                ["updated_at"],
            )
            states = deduplicate_pulls(
                spec,
                states.unionByName(
                    history.filter("updated_at >= _since").drop("_since")
                ),
            )
        states = commit.upsert(states_table, states, version_cols).result()
        alerts = flag_alerts(spec, states, prior, layer.mirror(), flag, inputs)
        commit.upsert(
            alerts_table,
            alerts.selectExpr("*", "alert IS NULL AS _removed"),
            version_cols,
        )

    projected_feed = feed.select(
        *version_cols, "pulled_at", "editor", "is_deleted", *inputs
    )
    return start_stream(warehouse, alerts_table, projected_feed, process_batch, every)
