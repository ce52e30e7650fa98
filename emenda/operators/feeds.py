"""Apply the source table's change data feed regardless of delivery order, and validate its contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emenda.functions.logic import all_matching_labels, build_struct
from emenda.functions.text import quote
from emenda.model.spec import ObjectType
from emenda.operators.layer import deduplicate_source
from emenda.plans.keyed import (
    aggregate,
    get_top_row_per_key,
    join_lookup,
    sort_key_sql,
    union_all,
)
from emenda.plans.staging import stage
from emenda.plans.timeline import Timeline

# Change types that modify a table. Within a commit they apply in this order, which is also alphabetical.
CHANGES_TABLE = "_change_type IN ('delete', 'insert', 'update_postimage')"
IS_DELETE = "_change_type = 'delete'"


def feed_sequence_columns(spec: ObjectType) -> list[str]:
    """Return the columns that order changes to the same key."""
    return ["_commit_version", "_change_type", *([] if spec.mirrored else ["_etl_ts"])]


def build_initial_target(spec: ObjectType, source: DataFrame) -> DataFrame:
    """Build the feed's initial target from a source snapshot. Any change supersedes these rows."""
    return deduplicate_source(spec, source).selectExpr(
        "*",
        "CAST(NULL AS string) AS _change_type",
        "CAST(NULL AS bigint) AS _commit_version",
        "false AS is_deleted",
    )


def apply_changes(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    delete_when: str,
) -> DataFrame:
    """Apply an out-of-order ``feed`` to ``target``, keeping the row with the greatest ``sequence_by`` per key.

    The target retains the sequence columns and keeps deleted keys as ``is_deleted`` tombstones, so a late-arriving
    older change can neither overwrite a newer one nor restore a deleted key.
    """
    return get_top_row_per_key(
        target.unionByName(_to_target_rows(target, feed, delete_when)),
        keys,
        sequence_by,
    )


def filter_newer_changes(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    delete_when: str,
) -> DataFrame:
    """Return only the rows that :func:`apply_changes` would upsert.

    A stored row older than the feed's earliest change can never take precedence, so when changes have integer
    sequence numbers, only the target's recent files are read.
    """
    keys = list(keys)
    latest_changes = get_top_row_per_key(
        _to_target_rows(target, feed, delete_when), keys, sequence_by
    )
    sort_key = sort_key_sql(target, keys, sequence_by)
    min_sequence = feed.selectExpr(
        f"min(struct({sequence_by[0]})).{sequence_by[0]}"
    ).first()[0]
    recent_target = (
        target.filter(col(sequence_by[0]) >= min_sequence)
        if isinstance(min_sequence, int)
        else target
    )
    stored_sort_keys = recent_target.selectExpr(*keys, f"{sort_key} AS _held")
    return (
        latest_changes.join(stored_sort_keys, keys, "left")
        .filter(f"_held IS NULL OR {sort_key} > _held")
        .selectExpr(*target.columns)
    )


def presence_changes(spec: ObjectType, feed: DataFrame) -> DataFrame:
    """Reduce a feed to the last ``change`` per key and ``instant``, enough to tell if the key existed in the source."""
    changes = feed.filter(CHANGES_TABLE).withColumnRenamed(
        "_commit_timestamp", "instant"
    )
    return aggregate(
        changes,
        [*spec.keys, "instant"],
        change="max(struct(_commit_version, _change_type))",
    )


def presence_as_of(
    spec: ObjectType, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return whether each requested key was ``in_source`` as of the request's ``ts``, according to ``changes``.

    No row is returned before a key's first change. The as-of join is a running maximum over a time-ordered union of
    both sides, which avoids pairing a key's requests with all of its changes. Only keys on both sides are processed.
    """
    keys, event_keys = spec.keys, [*spec.keys, "ts"]
    request_times = requests.selectExpr(*event_keys, "true AS _is_asked")
    matched_changes = join_lookup(
        changes, request_times.selectExpr(*keys).distinct(), keys, "left_semi"
    )
    matched_requests = join_lookup(
        request_times, matched_changes.selectExpr(*keys).distinct(), keys, "left_semi"
    )
    events = union_all(
        [matched_requests, matched_changes.withColumnRenamed("instant", "ts")]
    )
    merged_events = stage(
        aggregate(events, event_keys, change="max(change)", _is_asked="max(_is_asked)")
    )
    with_previous = Timeline.of(merged_events, keys, "unix_micros(ts)").with_earlier(
        merged_events, _earlier=("max", "change")
    )
    in_source = "greatest(change, _earlier)._change_type != 'delete' AS in_source"
    return (
        with_previous.filter("_is_asked")
        .selectExpr(*event_keys, in_source)
        .filter("in_source IS NOT NULL")
    )


def audit_commits(spec: ObjectType, feed: DataFrame) -> DataFrame:
    """Summarize the changes made by each commit to the source table.

    A commit is flagged ``suspect`` (possibly not an upstream run) if it wrote rows without lineage metadata, or keys
    in the user namespace.
    """
    is_upsert = "_change_type IN ('insert', 'update_postimage')"
    is_user_key = (
        f"startswith({spec.keys[0]}, {quote(spec.key_prefix)})"
        if spec.key_prefix
        else "false"
    )
    commits = aggregate(
        feed.distinct(),
        ["_commit_version"],
        committed_at="min(_commit_timestamp)",
        inserts="count_if(_change_type = 'insert')",
        updates="count_if(_change_type = 'update_postimage')",
        deletes=f"count_if({IS_DELETE})",
        runs=f"count(DISTINCT IF({is_upsert}, _etl_run_id, NULL))",
        unstamped=f"count_if({is_upsert} AND (_etl_run_id IS NULL OR _etl_ts IS NULL))",
        app_keys=f"count_if({is_upsert} AND {is_user_key})",
    )
    return commits.selectExpr("*", "unstamped > 0 OR app_keys > 0 AS suspect")


def feed_continuity_check(
    spec: ObjectType, source: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the commits that are inconsistent with a key's prior row, derived from the snapshot and earlier commits.

    Each ``problem`` indicates lost changes, so a mirror built from the feed may be incorrect.
    """
    keys = spec.keys
    image = build_struct(name for name in spec.source_columns if name not in keys)
    before_image = f"IF(_change_type IN ('update_preimage', 'delete'), {image}, NULL)"
    commits = aggregate(
        feed,
        [*keys, "_commit_version"],
        change=f"max(IF({CHANGES_TABLE}, {build_struct([*feed_sequence_columns(spec), f'{image} AS image'])}, NULL))",
        least_before=f"min({before_image})",
        greatest_before=f"max({before_image})",
        adds=f"bool_or(_change_type = 'insert') AND NOT bool_or({IS_DELETE})",
        unpaired="bool_or(_change_type = 'update_preimage') != bool_or(_change_type = 'update_postimage')",
    )
    timeline = Timeline.of(feed, keys, "_commit_version")
    with_snapshot = timeline.attach(
        commits,
        deduplicate_source(spec, source).selectExpr(*keys, f"{image} AS snapshot"),
    )
    prior_image = "CASE WHEN earlier IS NULL THEN snapshot WHEN earlier._change_type != 'delete' THEN earlier.image END"
    problem_conditions = {
        "unknown_row": "least_before IS NOT NULL AND prior IS NULL",
        "image_mismatch": "least_before != prior OR greatest_before != prior",
        "already_present": "adds AND prior IS NOT NULL",
        "unpaired_update": "unpaired",
    }
    return (
        timeline.with_earlier(with_snapshot, earlier=("last", "change"))
        .selectExpr("*", f"{prior_image} AS prior")
        .selectExpr(
            *keys,
            "_commit_version",
            f"explode({all_matching_labels(problem_conditions)}) AS problem",
        )
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change feed between two snapshots of a keyed table, including before and after images."""
    image = build_struct(before.columns)
    combined = union_all(
        [
            before.selectExpr(*keys, f"{image} AS _old"),
            after.selectExpr(*keys, f"{image} AS _new"),
        ]
    )
    paired = aggregate(
        combined, keys, _old="any_value(_old, true)", _new="any_value(_new, true)"
    )
    change_conditions = {
        "insert": "_old IS NULL",
        "update_preimage": "_old != _new",
        "update_postimage": "_old != _new",
        "delete": "_new IS NULL",
    }
    changes = paired.selectExpr(
        "_old",
        "_new",
        f"explode({all_matching_labels(change_conditions)}) AS _change_type",
    )
    output_image = (
        "IF(_change_type IN ('insert', 'update_postimage'), _new, _old) AS _image"
    )
    return changes.selectExpr(output_image, "_change_type").selectExpr(
        "_image.*", "_change_type"
    )


def _to_target_rows(target: DataFrame, feed: DataFrame, delete_when: str) -> DataFrame:
    return feed.selectExpr(
        *[
            f"({delete_when}) IS TRUE AS {c}" if c == "is_deleted" else c
            for c in target.columns
        ]
    )
