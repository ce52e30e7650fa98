"""Write path: apply user requests to the hot edit stores. These jobs read source tables but never modify them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from emenda.jobs.tables import read_hot_layer
from emenda.model.spec import Action, ObjectType
from emenda.operators.actions import edit_where
from emenda.operators.batches import (
    EditBatches,
    apply_edit_batches,
    replay_batches_serially,
)
from emenda.operators.exclusive_links import exclusive_outcomes
from emenda.operators.graph_writes import link_outcomes_with_cascades
from emenda.operators.outcomes import (
    IS_ACCEPTED,
    action_outcomes,
    get_rejection_columns,
)
from emenda.operators.patches import compute_updated_edits
from emenda.operators.search import get_objects
from emenda.operators.validation import validate_actions
from emenda.plans.keyed import aggregate, join_lookup, union_all, filter_to_batch_range
from emenda.plans.staging import stage
from emenda.sources.warehouse import Commit, Snapshot, Warehouse


def validate_and_quarantine_requests(
    warehouse: Warehouse, spec: ObjectType, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate requests without applying them, and upsert the results into ``<type>_validated_requests``.

    Invalid requests are also quarantined in ``<type>_invalid_requests`` with their raw body.
    """
    with warehouse.commit() as commit:
        validated_df = validate_actions(spec, requests, strict=strict).drop(
            "_verb", "_missing_target"
        )
        validated_df = commit.upsert(
            spec.table("validated_requests"), validated_df, ["seq"]
        ).result()
        invalid_df = validated_df.filter("error IS NOT NULL").selectExpr(
            "seq", "ts", "op", *spec.keys, "body", "error"
        )
        commit.upsert(spec.table("invalid_requests"), invalid_df, ["seq"])
    return validated_df


def apply_requests(
    warehouse: Warehouse,
    spec: ObjectType,
    requests: DataFrame,
    actions: Sequence[Action] | None = None,
    targets: Sequence[ObjectType] = (),
    strict: bool = False,
) -> DataFrame:
    """Apply the requests for ``actions`` to the hot store in ``seq`` order, and return them with their outcomes.

    A new link to a type in ``targets`` must reference a visible object; links to other types are not checked.
    Rejected requests are written to ``<type>_refused_requests`` with a reason. The same commit records every request in
    ``<type>_answered_requests``, so none is applied twice. A request first seen in a later run is applied after all
    requests from this run.
    """
    with warehouse.commit() as commit:
        layer, *target_layers = (
            read_hot_layer(commit.before, object_type)
            for object_type in (spec, *targets)
        )
        requests = _filter_unprocessed_requests(
            commit.before, spec.table("answered_requests"), requests
        )
        return _store_outcomes(
            commit,
            spec,
            action_outcomes(layer, requests, actions, target_layers, strict),
        )


def apply_exclusive_requests(
    warehouse: Warehouse,
    spec: ObjectType,
    link: str,
    requests: DataFrame,
    target: ObjectType,
) -> DataFrame:
    """Like :func:`apply_requests` for all actions plus setting ``link``, allowing one link per ``target`` object.

    Returns the set-link requests with their ``outcome``, the object's ``target_after`` and, on a conflict, the target's
    current owner in ``held_by``. These rows are appended to ``<type>_<link>_answers``.
    """
    link_name = spec[link].link_name
    actions = [
        *spec.actions(),
        *(action for action in spec.link_actions() if action.op == f"set_{link_name}"),
    ]
    with warehouse.commit() as commit:
        layer, target_layer = (
            read_hot_layer(commit.before, object_type) for object_type in (spec, target)
        )
        requests = _filter_unprocessed_requests(
            commit.before, spec.table("answered_requests"), requests
        )
        outcomes_df, claims_df = exclusive_outcomes(
            layer, link, requests, actions, [target_layer]
        )
        link_outcomes_df = (
            _store_outcomes(commit, spec, outcomes_df)
            .filter(f"op = 'set_{link_name}'")
            .select("seq", *spec.keys, "outcome")
        )
        return commit.append(
            spec.table(f"{link_name}_answers"),
            link_outcomes_df.join(claims_df, "seq", "left"),
        ).result()


def apply_graph_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    from_spec: ObjectType,
    link_spec: ObjectType,
    to_spec: ObjectType,
) -> None:
    """Like :func:`apply_requests` for objects and their links in one sequence, cascading object deletes to links.

    Both hot stores are updated in one commit, so readers never see a delete without its link tombstones.
    """
    with warehouse.commit(in_step=[from_spec.hot_table, link_spec.hot_table]) as commit:
        from_layer, link_layer, to_layer = (
            read_hot_layer(commit.before, spec)
            for spec in (from_spec, link_spec, to_spec)
        )
        object_requests_df, link_requests_df = (
            _filter_unprocessed_requests(
                commit.before, spec.table("answered_requests"), requests
            )
            for spec in (from_spec, link_spec)
        )
        outcomes_df = _store_outcomes(
            commit, from_spec, action_outcomes(from_layer, object_requests_df)
        )
        _store_outcomes(
            commit,
            link_spec,
            link_outcomes_with_cascades(
                link_layer, link_requests_df, from_layer, outcomes_df, to_layer
            ),
        )


def apply_batches(
    warehouse: Warehouse,
    requests: DataFrame,
    from_spec: ObjectType,
    link_spec: ObjectType,
    to_spec: ObjectType,
    serial: bool = False,
) -> DataFrame:
    """Apply edit batches to the hot stores of ``from_spec`` and ``link_spec``, and return each batch's ``verdict``.

    Batches are evaluated in parallel, or sequentially if ``serial``. Both stores are updated in one commit, which also
    records the batches in ``<type>_answered_batches`` and the failed ones in ``<type>_rejected_batches``.

    A request that arrives after its batch was processed is not applied. It goes to ``<type>_late_batch_requests``,
    and ``is_complete`` is set to false on the batch's record so that the sender can correct it.
    """
    with warehouse.commit(in_step=[from_spec.hot_table, link_spec.hot_table]) as commit:
        layers = [
            read_hot_layer(commit.before, spec)
            for spec in (from_spec, link_spec, to_spec)
        ]
        is_write = col("op").isin(
            [action.op for spec in (from_spec, link_spec) for action in spec.actions()]
        )
        pending_df, incomplete_dfs = _split_late_requests(
            commit, from_spec, requests.filter(is_write).dropna(subset="batch_id")
        )
        batches = EditBatches.of(pending_df, *layers)
        verdicts_df = (
            replay_batches_serially(batches) if serial else apply_edit_batches(batches)
        )
        batch_records_df = union_all(
            [verdicts_df.withColumn("is_complete", lit(True)), *incomplete_dfs]
        )
        batch_records_df = commit.upsert(
            from_spec.table("answered_batches"), batch_records_df, ["batch_id"]
        ).result()
        verdicts_df = batch_records_df.filter("is_complete").drop("is_complete")
        commit.append(
            from_spec.table("rejected_batches"),
            verdicts_df.filter("verdict != 'committed'"),
        )
        for spec, changes_df in zip(
            (from_spec, link_spec),
            batches.changes(verdicts_df.filter("verdict = 'committed'")),
        ):
            commit.upsert(spec.hot_table, changes_df, spec.keys)
    return verdicts_df


def bulk_edit(
    warehouse: Warehouse,
    spec: ObjectType,
    action_id: str,
    condition: str,
    values: Mapping[str, str],
    editor: str,
    now: datetime | None = None,
) -> DataFrame:
    """Set SQL ``values`` on every object matching ``condition``, and return the objects whose new value was rejected.

    An ``action_id`` already recorded in ``<type>_bulk_actions`` is skipped, so retries are idempotent.
    """
    processed_table = spec.table("bulk_actions")
    rejections_table = spec.table("bulk_refusals")
    is_this_action = col("action_id") == action_id
    with warehouse.commit() as commit:
        if (
            processed_table not in commit.before
            or commit.before.read(processed_table).filter(is_this_action).isEmpty()
        ):
            edits_df = stage(
                edit_where(
                    read_hot_layer(commit.before, spec), condition, values, editor, now
                )
            )
            action_id_col = lit(action_id).alias("action_id")
            commit.upsert(
                spec.hot_table,
                edits_df.filter("error IS NULL").drop("error"),
                spec.keys,
            )
            rejected_df = edits_df.filter("error IS NOT NULL").withColumn(
                "refused_values", to_json(struct(*values))
            )
            commit.append(
                rejections_table,
                rejected_df.select(
                    action_id_col, *spec.keys, "refused_values", "error"
                ),
            )
            counts_df = aggregate(
                edits_df, [], selected="count(*)", refused="count(error)"
            )
            commit.append(processed_table, counts_df.select(action_id_col, "*"))
    return warehouse.read(rejections_table).filter(is_this_action)


def process_get_requests(
    warehouse: Warehouse, spec: ObjectType, requests: DataFrame
) -> DataFrame:
    """Write the responses to ``get`` requests to ``<type>_get_answers``, and return those that matched an object.

    Unmatched requests are listed in ``<type>_unanswered_gets``.
    """
    get_requests_df = (
        requests.filter("op = 'get'").selectExpr("seq", *spec.keys).distinct()
    )
    with warehouse.commit() as commit:
        responses_df = get_objects(read_hot_layer(commit.before, spec), get_requests_df)
        responses_df = commit.replace(spec.table("get_answers"), responses_df).result()
        commit.replace(
            spec.table("unanswered_gets"),
            responses_df.filter("object_origin IS NULL").select(
                *get_requests_df.columns
            ),
        )
    return responses_df.filter("object_origin IS NOT NULL")


def _store_outcomes(commit: Commit, spec: ObjectType, outcomes: DataFrame) -> DataFrame:
    outcomes = commit.append(spec.table("answered_requests"), outcomes).result()
    rejected_df = outcomes.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        *get_rejection_columns(spec)
    )
    commit.upsert(spec.table("refused_requests"), rejected_df, ["seq"])
    commit.upsert(
        spec.hot_table,
        compute_updated_edits(spec, commit.before.read(spec.hot_table), outcomes),
        spec.keys,
    )
    return outcomes


def _filter_unprocessed_requests(
    snapshot: Snapshot, processed_table: str, requests: DataFrame
) -> DataFrame:
    if processed_table not in snapshot:
        return requests
    return join_lookup(
        requests,
        filter_to_batch_range(snapshot.read(processed_table), requests, "seq"),
        ["seq"],
        "left_anti",
    )


def _split_late_requests(
    commit: Commit, spec: ObjectType, requests: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the new requests of unprocessed batches, and updated records for processed batches with late requests."""
    seen_requests_table = spec.table("batched_requests")
    processed_table = spec.table("answered_batches")
    new_requests_df = _filter_unprocessed_requests(
        commit.before, seen_requests_table, requests
    )
    commit.append(seen_requests_table, new_requests_df.select("seq").distinct())
    if processed_table not in commit.before:
        return new_requests_df, []
    processed_df = filter_to_batch_range(
        commit.before.read(processed_table), requests, "batch_id"
    )
    reasons_df = processed_df.selectExpr(
        "batch_id", "'its batch was already ' || verdict AS reason"
    )
    late_requests_write = commit.append(
        spec.table("late_batch_requests"),
        join_lookup(new_requests_df, reasons_df, ["batch_id"], "inner").distinct(),
    )
    incomplete_df = processed_df.join(
        late_requests_write.result(), "batch_id", "left_semi"
    ).withColumn("is_complete", lit(False))
    return join_lookup(new_requests_df, reasons_df, ["batch_id"], "left_anti"), [
        incomplete_df
    ]
