"""Reconstruct the history of reconciled objects from a snapshot and the two change feeds that follow it.

Every input row becomes a *version*: its key, the ``instant`` it became visible to analysts (null for the
snapshot), and a ``source`` or ``edit`` struct whose leading fields define its sort order. A key's state over any set
of versions is then the maximum ``source`` and the maximum ``edit``. This takes a single aggregation, which is
idempotent and independent of arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from emenda.functions.logic import first_matching_label, build_struct
from emenda.functions.times import instant
from emenda.model.spec import ObjectType
from emenda.operators.feeds import CHANGES_TABLE, IS_DELETE, feed_sequence_columns
from emenda.operators.layer import Layer
from emenda.operators.reconcile import winning_values, with_computed_properties
from emenda.plans.keyed import aggregate, union_all
from emenda.plans.timeline import Timeline

_MAX_BIGINT = f"{2**63 - 1}L"
_NULL_TIMESTAMP = "CAST(NULL AS timestamp)"


def source_versions(spec: ObjectType, feed: DataFrame) -> DataFrame:
    """Convert the source change feed to versions. Delete rows carry the removed values, so those are nulled out."""
    source = build_struct(
        [
            *feed_sequence_columns(spec),
            *[f"IF({IS_DELETE}, NULL, {name}) AS {name}" for name in spec.values],
        ]
    )
    return feed.filter(CHANGES_TABLE).selectExpr(
        *spec.keys, "_commit_timestamp AS instant", f"{source} AS source"
    )


def edit_versions(spec: ObjectType, feed: DataFrame) -> DataFrame:
    """Convert pulled hot-store rows to versions. As in the bridge, ``updated_at`` ties go to the earliest pull."""
    tiebreaker = f"coalesce(-unix_micros(pulled_at), {_MAX_BIGINT}) AS _precedence"
    edit = build_struct(["updated_at", tiebreaker, "is_deleted", *spec.values])
    return feed.selectExpr(*spec.keys, "pulled_at AS instant", f"{edit} AS edit")


def snapshot_versions(spec: ObjectType, source: DataFrame) -> DataFrame:
    """Convert the source table to initial versions, which any change supersedes."""
    feed_cols = [
        "'insert' AS _change_type",
        "CAST(NULL AS bigint) AS _commit_version",
        f"{_NULL_TIMESTAMP} AS _commit_timestamp",
    ]
    return source_versions(spec, source.selectExpr("*", *feed_cols))


def baseline_versions(layer: Layer) -> DataFrame:
    """Return the versions in the source table and the durable edit table."""
    edit_feed = layer.edits.selectExpr(
        "*", "src_updated_at AS updated_at", f"{_NULL_TIMESTAMP} AS pulled_at"
    )
    return union_all(
        [
            snapshot_versions(layer.spec, layer.source),
            edit_versions(layer.spec, edit_feed),
        ]
    )


def feed_versions(
    spec: ObjectType, source_feed: DataFrame, edit_feed: DataFrame
) -> DataFrame:
    """Union the versions from both feeds, which may be streaming DataFrames."""
    return union_all(
        [source_versions(spec, source_feed), edit_versions(spec, edit_feed)]
    )


def get_latest_versions(spec: ObjectType, versions: DataFrame) -> DataFrame:
    """Return the latest ``source`` and the latest ``edit`` for each key in ``versions``."""
    return aggregate(versions, spec.keys, source="max(source)", edit="max(edit)")


def reconcile_states(spec: ObjectType, states: DataFrame) -> DataFrame:
    """Build reconciled objects from the output of :func:`get_latest_versions`."""
    visible = states.filter(_is_visible("source", "edit"))
    return with_computed_properties(
        spec, visible.selectExpr(*spec.keys, *winning_values(spec))
    )


def gold_as_of(
    layer: Layer, source_feed: DataFrame, edit_feed: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the reconciled objects as analysts saw them at ``as_of``, using one shuffle and no join."""
    spec = layer.spec
    changes = feed_versions(spec, source_feed, edit_feed).filter(
        f"instant <= {instant(as_of)}"
    )
    return reconcile_states(
        spec, get_latest_versions(spec, baseline_versions(layer).unionByName(changes))
    )


def get_updated_states(
    spec: ObjectType, states: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the ``states`` rows that new ``versions`` update or insert, with their ``old_source`` and ``old_edit``."""
    keys = spec.keys
    old_states = states.selectExpr(*keys, "source AS old_source", "edit AS old_edit")
    merged = _advance_states(
        get_latest_versions(spec, versions).join(old_states, keys, "left"), *keys
    )
    return merged.filter("NOT (source <=> old_source AND edit <=> old_edit)")


def get_object_changes(spec: ObjectType, updated_states: DataFrame) -> DataFrame:
    """Convert :func:`get_updated_states` output to object inserts, updates and deletes, omitting masked changes."""
    change_type = first_matching_label(
        {"insert": "_old IS NULL", "delete": "_new IS NULL"}, "update"
    )
    changes = _filter_object_changes(spec, updated_states, *spec.keys).selectExpr(
        f"{change_type} AS change_type",
        *spec.keys,
        *[f"coalesce(_new, _old).{name} AS {name}" for name in spec.values],
    )
    return with_computed_properties(spec, changes)


def gold_history(
    layer: Layer, source_feed: DataFrame, edit_feed: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history: one row per maximal interval in which an object was visible and unchanged.

    ``valid_from`` is null for a state from the snapshot, and ``valid_to`` is null for an open-ended one. Changes with
    the same instant are applied atomically.
    """
    spec, keys = layer.spec, layer.spec.keys
    changes = feed_versions(spec, source_feed, edit_feed)
    timeline = Timeline.of(
        changes, keys, f"coalesce(unix_micros(instant), -{_MAX_BIGINT})"
    )
    versions = baseline_versions(layer).unionByName(changes)
    latest_per_instant = aggregate(
        versions, [*keys, "instant"], source="max(source)", edit="max(edit)"
    )
    states = timeline.with_earlier(
        latest_per_instant, old_source=("max", "source"), old_edit=("max", "edit")
    )
    transitions = _filter_object_changes(
        spec,
        _advance_states(states, *timeline.partition, "instant"),
        *timeline.partition,
        "instant",
    )
    numbered = timeline.with_neighbours(
        transitions,
        earlier={"_opened": ("sum", "IF(_new IS NULL, 0, 1)")},
        later={"valid_to": ("min", "instant")},
    )
    intervals = numbered.filter("_new IS NOT NULL").selectExpr(
        *keys,
        "CAST(coalesce(_opened, 0) + 1 AS int) AS version_no",
        "instant AS valid_from",
        "valid_to",
        *[f"_new.{name}" for name in spec.values],
    )
    return with_computed_properties(spec, intervals)


def _advance_states(states: DataFrame, *passthrough_cols: str) -> DataFrame:
    latest_exprs = [
        "greatest(source, old_source) AS source",
        "greatest(edit, old_edit) AS edit",
    ]
    return states.selectExpr(*passthrough_cols, *latest_exprs, "old_source", "old_edit")


def _filter_object_changes(
    spec: ObjectType, states: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Keep the rows whose reconciled object differs between the ``_old`` and ``_new`` states."""
    old = _object_struct_sql(spec, "old_source", "old_edit")
    new = _object_struct_sql(spec, "source", "edit")
    return states.selectExpr(
        *passthrough_cols, f"{old} AS _old", f"{new} AS _new"
    ).filter("NOT _old <=> _new")


def _is_visible(source: str, edit: str) -> str:
    return f"coalesce(NOT {edit}.is_deleted, {source}._change_type != 'delete', false)"


def _object_struct_sql(spec: ObjectType, source: str, edit: str) -> str:
    """Build SQL for a struct of one state's reconciled values, or null if the object is not visible."""
    values = build_struct(["true AS _is_visible", *winning_values(spec, edit, source)])
    return f"CASE WHEN {_is_visible(source, edit)} THEN {values} END"
