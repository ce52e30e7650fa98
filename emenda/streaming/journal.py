"""Apply requests in ``seq`` order, even when they arrive out of order.

``<type>_journal`` stores every request with its outcome and the before-image of its edit row. When a request arrives
late, its key is rolled back to the next request's before-image, and only the requests from that point on are replayed.
The cost of a batch therefore depends on its size and lateness, not on the length of a key's history. Changes made to
the row in the meantime by another job, such as a bulk edit or a cascade, are preserved and treated as newer than any
late request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from emenda.functions.logic import build_struct
from emenda.jobs.tables import read_layer_for_keys
from emenda.model.spec import ObjectType
from emenda.operators.layer import Layer, lifecycle_state_sql
from emenda.operators.outcomes import (
    IS_ACCEPTED,
    check_targets,
    outcome_sql,
    get_rejection_columns,
    with_state,
)
from emenda.operators.patches import (
    compute_updated_edits,
    with_row_after,
    with_row_before,
)
from emenda.plans.keyed import aggregate, join_lookup, union_all, filter_to_batch_range
from emenda.plans.staging import stage, stage_with_metrics
from emenda.plans.timeline import Timeline
from emenda.sources.warehouse import Commit, Snapshot


def get_requests_to_evaluate(
    snapshot: Snapshot,
    spec: ObjectType,
    validated: DataFrame,
    to_reevaluate: DataFrame | None = None,
) -> DataFrame:
    """Return the new requests plus the journal entries to replay.

    Each key is replayed from its earliest request that is either new or in ``to_reevaluate``.
    """
    keys = spec.keys
    journal_table = spec.table("journal")
    row_type = ",".join(
        f"{name}:{dtype}"
        for name, dtype in spec.hot_columns.items()
        if name not in keys
    )
    default_cols = [
        "false AS _is_rerun",
        f"CAST(NULL AS struct<{row_type}>) AS _before",
        "string(NULL) AS outcome",
    ]
    incoming = stage(validated.selectExpr("*", *default_cols))
    if journal_table not in snapshot:
        return incoming
    journal = snapshot.read(journal_table)
    new_requests = incoming.join(
        filter_to_batch_range(journal, incoming, "seq"), "seq", "left_anti"
    )
    triggers = [
        df.selectExpr(*keys, "seq")
        for df in (new_requests, to_reevaluate)
        if df is not None
    ]
    offsets, metrics = stage_with_metrics(
        aggregate(union_all(triggers), keys, _since="min(seq)"), seq="min(_since)"
    )
    replayed = join_lookup(
        journal.filter(col("seq") >= metrics["seq"]), offsets, keys, "inner"
    ).filter("seq >= _since")
    return stage(
        new_requests.unionByName(
            replayed.withColumn("_is_rerun", lit(True)).select(*new_requests.columns)
        )
    )


def evaluate_and_store(
    commit: Commit,
    spec: ObjectType,
    requests: DataFrame,
    presence: DataFrame | None = None,
    targets: Sequence[Layer] = (),
) -> DataFrame:
    """Evaluate the output of :func:`get_requests_to_evaluate`; update the journal, hot store and rejected requests.

    A key exists upstream if it is in the stored source table, unless ``presence`` overrides this for a key and time.
    New links must reference objects that are visible in ``targets``.
    Returns the new journal rows, each with the resulting edit row in ``_after``.
    """
    keys = spec.keys
    timeline = Timeline.of(requests, keys, "seq")
    # Slice first, so that aggregating a hot key's slices recomputes the joins below only for that key's rows.
    pending = timeline.sliced(requests.drop("_before", "outcome"))
    in_source = "source IS NOT NULL"
    if targets:
        pending = _check_new_targets(spec, pending, targets)
    if presence is not None:
        pending = join_lookup(pending, presence, [*keys, "ts"])
        in_source = f"coalesce(in_source, {in_source})"
    initial_rows = _get_initial_rows(commit.before, spec, requests)
    enriched = timeline.attach(pending, initial_rows.drop("_current"))
    initial_state = lifecycle_state_sql(
        in_source, "_stored IS NOT NULL", "_stored.is_new", "_stored.is_deleted"
    )
    evaluated = with_state(
        spec, enriched.selectExpr("*", f"{initial_state} AS _start"), timeline
    )
    evaluated = with_row_before(
        spec, evaluated.selectExpr("*", f"{outcome_sql(spec)} AS outcome"), timeline
    )
    entries = evaluated.selectExpr(*requests.columns, "_state", "source")
    entries = with_row_after(
        spec, commit.upsert(spec.table("journal"), entries, ["seq"]).result()
    )

    latest = aggregate(
        entries.filter(f"{IS_ACCEPTED} OR _is_rerun"), keys, _row="max_by(_after, seq)"
    )
    if spec.table("journal") in commit.before:
        latest = _with_external_changes(
            spec, latest, initial_rows, requests.filter("_is_rerun")
        )
    commit.upsert(
        spec.hot_table,
        latest.selectExpr(*keys, "_row.*", "_row IS NULL AS _removed"),
        keys,
    )
    rejected = entries.filter(f"NOT {IS_ACCEPTED} OR _is_rerun")
    rejected = rejected.selectExpr(
        *get_rejection_columns(spec), f"{IS_ACCEPTED} AS _removed"
    )
    commit.upsert(spec.table("refused_requests"), rejected, ["seq"])
    return entries


def _check_new_targets(
    spec: ObjectType, requests: DataFrame, targets: Sequence[Layer]
) -> DataFrame:
    """Apply :func:`check_targets` to new requests. Replayed requests keep the result of their original check."""
    checked = check_targets(
        spec, requests.selectExpr("*", "_missing_target AS _was_missing"), targets
    )
    missing = expr("IF(_is_rerun, _was_missing, _missing_target)")
    return checked.withColumn("_missing_target", missing).drop("_was_missing")


def _get_initial_rows(
    snapshot: Snapshot, spec: ObjectType, requests: DataFrame
) -> DataFrame:
    """Return each key's ``source`` row, ``_current`` edit row, and edit row before its ``requests`` (``_stored``).

    Keys with none of the three may be omitted.
    """
    keys = spec.keys
    layer = read_layer_for_keys(
        snapshot, spec, spec.hot_table, requests.select(*keys).distinct()
    )
    current = layer.edits.selectExpr(
        *keys,
        f"{build_struct(c for c in spec.hot_columns if c not in keys)} AS _current",
    )
    source = layer.mirror().selectExpr(
        *keys, f"{build_struct(spec.object_columns)} AS source"
    )
    if spec.table("journal") not in snapshot:
        return current.join(source, keys, "full").selectExpr("*", "_current AS _stored")
    before_images = aggregate(
        requests.filter("_is_rerun"),
        keys,
        _rewound="true",
        _found="min_by(_before, seq)",
    )
    joined = before_images.join(current, keys, "full").join(source, keys, "full")
    # Stage these rows because they are reused to detect changes made by other jobs.
    return stage(
        joined.selectExpr(
            *keys, "source", "_current", "IF(_rewound, _found, _current) AS _stored"
        )
    )


def _with_external_changes(
    spec: ObjectType, latest: DataFrame, initial: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Merge other jobs' changes into each replayed ``_row``.

    A column counts as externally changed if the current row differs from the journal's previous result.
    """
    keys = spec.keys
    columns = [name for name in spec.hot_columns if name not in spec.keys]
    stored = initial.filter("_stored IS NOT NULL").select(*keys, "_stored.*")
    prior = compute_updated_edits(spec, stored, replayed).selectExpr(
        *keys, f"{build_struct(columns)} AS _left"
    )
    df = (
        latest.join(initial, keys, "left")
        .join(prior, keys, "left")
        .withColumn("_left", coalesce("_left", "_stored"))
    )

    def equals_sql(a: str, b: str) -> str:
        """Build a null-safe equality check. Maps are not comparable, so schemas with maps are compared as JSON."""
        has_maps = any("map<" in dtype for dtype in spec.hot_columns.values())
        return (
            f"to_json(array({a})) = to_json(array({b}))" if has_maps else f"{a} <=> {b}"
        )

    def merge_column_sql(name: str) -> str:
        if name in ("editor", "updated_at"):
            return f"IF(_row IS NULL OR _current.updated_at > _row.updated_at, _current.{name}, _row.{name})"
        previous, current, recomputed = (
            f"{row}.{name}" for row in ("_left", "_current", "_row")
        )
        if name in ("is_new", "is_deleted"):
            previous, current, recomputed = (
                f"({flag} IS TRUE)" for flag in (previous, current, recomputed)
            )
        return f"IF({equals_sql(current, previous)}, {recomputed}, {current})"

    merged_struct = build_struct(
        f"{merge_column_sql(name)} AS {name}" for name in columns
    )
    row_sql = f"""
        CASE WHEN {equals_sql("_current", "_left")} THEN _row
             WHEN {equals_sql("_row", "_left")} OR coalesce(_row, _current) IS NULL THEN _current
             ELSE {merged_struct} END"""
    return df.selectExpr(*keys, f"{row_sql} AS _row")
