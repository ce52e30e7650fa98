"""Concurrent edits to an object: optimistic locking, and detection of the lost updates that occur without it."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from emenda.functions.logic import first_matching_label, build_struct
from emenda.functions.times import BRIDGE_INTERVAL, interval_start
from emenda.model.spec import ObjectType
from emenda.operators.layer import Layer
from emenda.operators.outcomes import IS_ACCEPTED, evaluate_requests
from emenda.operators.validation import select_requests
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.pointers import find_reachable_nodes
from emenda.plans.staging import stage
from emenda.plans.timeline import Timeline


def detect_conflicts(
    spec: ObjectType, edits: DataFrame, requests: DataFrame
) -> DataFrame:
    """Check concurrent requests against the stored versions before anything is written.

    A request whose expected version differs from the stored version is ``stale``. Of the remaining requests, the
    first per key is ``ok`` and the rest are marked ``lost_race``, with ``winner_seq`` identifying the first.
    """
    keys = spec.keys
    versioned = _versioned_requests(spec, requests)
    first_requests = aggregate(
        versioned, [*keys, "expected_updated_at"], winner_seq="min(seq)"
    )
    stored_versions = edits.selectExpr(*keys, "updated_at AS stored_updated_at").join(
        first_requests.withColumnRenamed("expected_updated_at", "stored_updated_at"),
        [*keys, "stored_updated_at"],
        "left",
    )
    verdict = first_matching_label(
        {
            "ok": "seq = winner_seq",
            "lost_race": "expected_updated_at = stored_updated_at",
        },
        "stale",
    )
    return join_lookup(versioned, stored_versions, keys).selectExpr(
        *versioned.columns, "stored_updated_at", f"{verdict} AS verdict", "winner_seq"
    )


def optimistic_lock_replay(
    spec: ObjectType, edits: DataFrame, requests: DataFrame
) -> DataFrame:
    """Replay versioned requests in order, with each accepted write setting the version to its own timestamp.

    Each decision depends on the previous one, so tasks process their sorted rows sequentially. A hot key is split into
    slices that run in parallel once :func:`_compute_slice_start_versions` has found each slice's starting version.
    """
    keys = spec.keys
    versioned = _versioned_requests(spec, requests, "ts").selectExpr(
        "seq",
        *keys,
        "unix_micros(expected_updated_at) AS expected",
        "unix_micros(ts) AS written",
    )
    versioned = stage(versioned)
    timeline = Timeline.of(versioned, keys, "seq")
    versioned = timeline.sliced(versioned)
    start_versions = edits.selectExpr(*keys, "unix_micros(updated_at) AS version")
    if timeline.is_sliced:
        start_versions = _compute_slice_start_versions(
            timeline, versioned, start_versions
        )
    partition_columns = timeline.partition

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = version = None
        for batch in batches:
            versions_before = []
            columns = [
                batch[name].to_pylist()
                for name in ("version", "expected", "written", *partition_columns)
            ]
            for start_version, expected, written, *group_key in zip(*columns):
                if group_key != current_group:
                    current_group, version = group_key, start_version
                versions_before.append(version)
                if expected == version:
                    version = written
            yield batch.set_column(
                batch.schema.get_field_index("version"),
                "version",
                pa.array(versions_before, pa.int64()),
            )

    ordered = (
        versioned.join(start_versions, partition_columns, "left")
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "seq")
    )
    return ordered.mapInArrow(replay_partition, ordered.schema).selectExpr(
        "seq",
        *keys,
        "expected <=> version AS accepted",
        "timestamp_micros(version) AS version_before",
        "timestamp_micros(IF(expected = version, written, version)) AS version_after",
    )


def lost_updates(
    layer: Layer, requests: DataFrame, interval: timedelta = BRIDGE_INTERVAL
) -> DataFrame:
    """Return writes that never became durable because another editor overwrote them in the same bridge interval."""
    spec = layer.spec
    evaluated, timeline = evaluate_requests(layer, requests)
    write_exprs = {prop.name: f"""
            CASE WHEN {IS_ACCEPTED} AND (_verb = 'edit' AND {prop.name} IS NOT NULL OR property = '{prop.name}')
            THEN struct(seq, editor, CAST({prop.name} AS string) AS value, {interval_start("ts", interval)} AS run)
            END""" for prop in spec.of_kind("editable")}
    with_previous = timeline.with_earlier(
        evaluated,
        **{f"_last_{name}": ("last", expr) for name, expr in write_exprs.items()},
    )
    stack_args = ", ".join(
        f"'{name}', _last_{name}, {expr}" for name, expr in write_exprs.items()
    )
    return (
        with_previous.selectExpr(
            *spec.keys,
            f"stack({len(write_exprs)}, {stack_args}) AS (property, lost, next)",
        )
        .filter(
            "lost.editor != next.editor AND NOT lost.value <=> next.value AND lost.run = next.run"
        )
        .selectExpr(
            "lost.seq",
            "property",
            *spec.keys,
            "lost.editor",
            "lost.value AS lost_value",
            "next.seq AS next_seq",
            "next.editor AS next_editor",
        )
    )


def _versioned_requests(
    spec: ObjectType, requests: DataFrame, *extra_columns: str
) -> DataFrame:
    columns = [*spec.keys, "expected_updated_at"]
    return select_requests(
        requests.dropna(subset=columns),
        spec.actions("edit", "revert", "delete"),
        *columns,
        *extra_columns,
    )


def _compute_slice_start_versions(
    timeline: Timeline, requests: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return the starting ``version`` for each slice of each key.

    Each slice of a hot key first maps every version it could accept to the resulting end version. Each end version is
    a graph node with an edge to the end version of the next slice that accepts it. The actual history is the path
    along these edges from the stored version, which has at most one step per slice.
    """
    keys = list(timeline.keys)
    partition_columns = timeline.partition

    def compute_end_versions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, end_by_start = None, {}
        for batch in batches:
            end_versions = []
            rows = zip(
                *[
                    batch[name].to_pylist()
                    for name in ("expected", "written", *partition_columns)
                ]
            )
            for group_key, rows_desc in groupby(rows, lambda row: row[2:]):
                if group_key != current_group:
                    current_group, end_by_start = group_key, {}
                for expected, written, *_ in rows_desc:
                    end_by_start[expected] = end_by_start.get(written, written)
                    end_versions.append(end_by_start[expected])
            yield batch.set_column(
                batch.schema.get_field_index("written"),
                "written",
                pa.array(end_versions, pa.int64()),
            )

    hot_key_requests = requests.filter("_slice > 0").repartition(*partition_columns)
    with_end_versions = hot_key_requests.sortWithinPartitions(
        *partition_columns, "seq", ascending=False
    ).mapInArrow(compute_end_versions, hot_key_requests.schema)
    transitions = stage(
        aggregate(
            with_end_versions,
            [*partition_columns, "expected"],
            version="min_by(written, seq)",
        )
    )
    start_nodes = (
        timeline.with_cuts(stored_versions)
        .filter("_cuts IS NOT NULL")
        .selectExpr(*keys, "0 AS _slice", "version")
    )

    node = build_struct([*partition_columns, "version"])
    outgoing = (
        transitions.unionByName(start_nodes, allowMissingColumns=True)
        .selectExpr(*partition_columns, "version")
        .distinct()
    )
    incoming = transitions.selectExpr(
        *partition_columns, "expected AS version", f"{node} AS entered"
    )
    later_slices_window = (
        "ORDER BY _slice DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    next_node = f"min(entered) OVER (PARTITION BY {', '.join(keys)}, version {later_slices_window})"
    combined = incoming.unionByName(outgoing, allowMissingColumns=True)
    edges = combined.selectExpr(
        "entered", f"{node} AS node", f"{next_node} AS next"
    ).filter("entered IS NULL")
    edges = stage(edges.drop("entered"))

    path = find_reachable_nodes(
        start_nodes.selectExpr(f"{node} AS node"), edges.filter("next IS NOT NULL")
    )
    path_edges = edges.join(path, "node", "left_semi").selectExpr(
        "node.*", "next._slice AS _until"
    )
    covered_slices = "sequence(_slice + 1, coalesce(_until, size(_cuts) + 2))"
    hot_key_versions = timeline.with_cuts(path_edges).selectExpr(
        *keys, f"explode({covered_slices}) AS _slice", "version"
    )
    return hot_key_versions.unionByName(stored_versions.selectExpr("*", "0 AS _slice"))
