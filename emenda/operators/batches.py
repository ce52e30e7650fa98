"""Edit batches: object and link requests that share a ``batch_id`` and are applied atomically."""

from __future__ import annotations

from collections import ChainMap, Counter
from collections.abc import MutableMapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from emenda.functions.logic import first_matching_label, build_struct
from emenda.functions.text import is_one_of
from emenda.model import rules
from emenda.operators.layer import Layer
from emenda.operators.outcomes import (
    IS_ACCEPTED,
    PASSES_VALIDATION,
    check_targets,
    outcome_sql,
    with_state,
)
from emenda.operators.patches import compute_updated_edits
from emenda.operators.validation import validate_actions
from emenda.plans.keyed import aggregate, join_lookup, union_all
from emenda.plans.staging import stage, stage_with_metrics
from emenda.plans.timeline import Timeline, get_rows_per_slice

# Maximum number of speculative reruns of a block of serial batches, using input states that may still change.
GUESSES = 2

_FAILURE = f"CASE WHEN NOT {IS_ACCEPTED} THEN struct(seq, outcome) END"


@dataclass(frozen=True)
class EditBatches:
    """Validated batch requests for one object type and one link type that has it as an endpoint."""

    objects: Layer
    links: Layer
    object_requests: DataFrame
    link_requests: DataFrame

    @classmethod
    def of(
        cls, requests: DataFrame, objects: Layer, links: Layer, target_layer: Layer
    ) -> EditBatches:
        """Select the batched requests from a raw log. ``target_layer`` is the link's other, read-only endpoint."""
        batched = requests.filter("batch_id IS NOT NULL")
        link_requests = check_targets(
            links.spec, validate_actions(links.spec, batched), [target_layer]
        )
        return cls(
            objects,
            links,
            stage(validate_actions(objects.spec, batched)),
            stage(link_requests),
        )

    def changes(self, committed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the object and link edit rows written by applying the ``committed`` batches in ``first_seq`` order."""
        accepted = committed.selectExpr("batch_id", "first_seq", "'ok' AS outcome")

        def compute_layer_edits(layer: Layer, requests: DataFrame) -> DataFrame:
            applied = join_lookup(requests, accepted, ["batch_id"], "inner")
            return compute_updated_edits(
                layer.spec, layer.edits, applied, order="struct(first_seq, seq)"
            )

        return compute_layer_edits(
            self.objects, self.object_requests
        ), compute_layer_edits(self.links, self.link_requests)


def apply_edit_batches(batches: EditBatches) -> DataFrame:
    """Return a ``verdict`` for each batch, evaluating all batches in parallel against the stored state.

    A batch is ``rejected`` if any of its requests fails. Otherwise it is refused as an ``overlap`` if any
    earlier batch references one of its objects, so ``committed`` batches never depend on one another.
    """
    keys = batches.objects.spec.keys
    steps = stage(
        _evaluate_in_isolation(batches).selectExpr("batch_id", "seq", "outcome", *keys)
    )
    summary = _summarize_batches(steps, _FAILURE)
    batch_keys = steps.dropna(subset=keys).selectExpr("batch_id", *keys).distinct()
    batch_keys = join_lookup(
        batch_keys, summary.selectExpr("batch_id", "first_seq"), ["batch_id"]
    )
    earliest = aggregate(batch_keys, keys, first_seq="min(first_seq)")
    later_batch_keys = batch_keys.join(earliest, [*keys, "first_seq"], "left_anti")
    overlapping = later_batch_keys.selectExpr(
        "batch_id", "true AS is_overlapping"
    ).distinct()
    verdict = first_matching_label(
        {"rejected": "failure IS NOT NULL", "overlap": "is_overlapping"}, "committed"
    )
    return summary.join(overlapping, "batch_id", "left").selectExpr(
        "batch_id",
        "first_seq",
        "requests",
        "failure.seq AS failed_seq",
        "failure.outcome AS failed_outcome",
        f"{verdict} AS verdict",
    )


def replay_batches_serially(batches: EditBatches) -> DataFrame:
    """Return a ``verdict`` for each batch under serial execution, where each sees the earlier ``committed`` batches.

    Most requests are resolved by evaluating their batch in isolation, because no other batch can change the state of
    their object. Only the remaining contended requests are replayed in order, by :func:`_run_in_blocks`.
    """
    keys = batches.objects.spec.keys
    steps = stage(_evaluate_in_isolation(batches))
    is_contended = "min(batch_id) != max(batch_id) AND bool_or(_verb != 'edit')"
    contended_keys = aggregate(
        steps.filter(PASSES_VALIDATION), keys, _contested=is_contended
    ).filter("_contested")
    steps = join_lookup(steps, contended_keys, keys)
    needs_replay = f"(_contested AND {PASSES_VALIDATION}) IS TRUE"
    summary = stage(
        _summarize_batches(
            steps,
            f"IF({needs_replay}, NULL, {_FAILURE})",
            open_steps=f"count_if({needs_replay})",
        )
    )
    # Between a create and a delete, a batch's repeated edits or reverts of a key have the same outcome as its first.
    dedup_keys = [
        "batch_id",
        *batches.links.spec.keys,
        "_on_link",
        "_verb",
        "_epoch",
        "_object_start",
        "_link_start",
    ]
    replay_steps = aggregate(steps.filter(needs_replay), dedup_keys, seq="min(seq)")
    failures = _run_in_blocks(batches, replay_steps, summary.filter("open_steps > 0"))
    failure = "least(failure, late_failure)"
    return summary.join(failures, "batch_id", "left").selectExpr(
        "batch_id",
        "first_seq",
        "requests",
        f"{failure}.seq AS failed_seq",
        f"{failure}.outcome AS failed_outcome",
        f"IF({failure} IS NULL, 'committed', 'rejected') AS verdict",
    )


def _summarize_batches(steps: DataFrame, failure: str, **extra_aggs: str) -> DataFrame:
    return aggregate(
        steps,
        ["batch_id"],
        first_seq="min(seq)",
        requests="count(*)",
        failure=f"min({failure})",
        **extra_aggs,
    )


def _evaluate_in_isolation(batches: EditBatches) -> DataFrame:
    """Return each request with the ``outcome`` it would have if its batch ran in isolation.

    ``_epoch`` identifies the batch's most recent preceding create or delete request for the same object or link.
    """
    object_spec = batches.objects.spec
    link_spec = batches.links.spec
    common_columns = ["batch_id", "seq", "_verb", "error", "_missing_target"]
    steps = union_all(
        [
            batches.object_requests.selectExpr(
                *common_columns, *object_spec.keys, "false AS _on_link"
            ),
            batches.link_requests.selectExpr(
                *common_columns, *link_spec.keys, "true AS _on_link"
            ),
        ]
    )
    timeline = Timeline.of(steps, ["batch_id", *object_spec.keys], "seq")
    steps = join_lookup(
        steps, batches.objects.key_states("_object_start"), object_spec.keys
    )
    steps = join_lookup(steps, batches.links.key_states("_link_start"), link_spec.keys)
    steps = steps.fillna("absent", ["_object_start", "_link_start"])

    step_states = with_state(
        object_spec,
        steps,
        timeline,
        "_object_start",
        counts=f"{PASSES_VALIDATION} AND NOT _on_link",
    )
    step_states = step_states.withColumnRenamed("_state", "_object_state")
    is_endpoint_missing = (
        f"(_verb = 'create' AND NOT {is_one_of('_object_state', rules.VISIBLE_STATES)})"
    )
    link_timeline = timeline.narrowed(
        *[key for key in link_spec.keys if key not in object_spec.keys]
    )
    step_states = with_state(
        link_spec,
        step_states,
        link_timeline,
        "_link_start",
        counts=f"{PASSES_VALIDATION} AND _on_link AND NOT {is_endpoint_missing}",
    )
    outcome = f"""
        CASE WHEN NOT _on_link THEN {outcome_sql(object_spec, "_object_state")}
             WHEN {PASSES_VALIDATION} AND {is_endpoint_missing} THEN 'not_found'
             ELSE {outcome_sql(link_spec)} END"""
    step_states = link_timeline.with_earlier(
        step_states, _epoch=("max", "IF(_verb IN ('create', 'delete'), seq, NULL)")
    )
    return step_states.selectExpr(*steps.columns, "_epoch", f"{outcome} AS outcome")


def _run_in_blocks(
    batches: EditBatches, steps: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the first failure among each batch's contended ``steps``, as ``late_failure``.

    Batches are split into ordered blocks of bounded size, which all run speculatively in parallel from the stored
    states. A block is stale, and is rerun, if earlier blocks produce different states from those it assumed. After
    ``GUESSES`` reruns it waits until it is the first stale block, whose input states are final. This bounds the number
    of runs per block.
    """
    planned = _plan_steps(batches, steps, summary)
    required_keys = planned.selectExpr(
        "block", "lane", "explode(array_compact(array(object_key, link_key))) AS key"
    )
    required_keys = required_keys.distinct()
    incoming = assumed = required_keys.selectExpr("*", "'' AS state").filter("false")
    results = stage(_run_blocks(planned, incoming))
    rerun_counts = Counter()
    preceding_window = "PARTITION BY key ORDER BY block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    while True:
        failures = aggregate(
            results.filter("outcome IS NOT NULL"),
            ["batch_id"],
            late_failure=f"min({_FAILURE})",
        )
        output_states = results.filter("key IS NOT NULL").selectExpr(
            "batch_id", "block", "key", "state"
        )
        output_states = join_lookup(output_states, failures, ["batch_id"], "left_anti")
        propagated_states = required_keys.join(
            output_states, ["key", "block"], "left"
        ).selectExpr(
            *required_keys.columns,
            f"last(state, true) OVER ({preceding_window}) AS state",
        )
        compared = propagated_states.join(
            assumed.withColumnRenamed("state", "assumed"), required_keys.columns, "left"
        )
        compared, metrics = stage_with_metrics(
            compared, stale="collect_set(IF(state <=> assumed, NULL, block))"
        )
        if not metrics["stale"]:
            return failures
        first_stale, *later_stale = sorted(metrics["stale"])
        rerun_blocks = [
            first_stale,
            *(block for block in later_stale if rerun_counts[block] < GUESSES),
        ]
        rerun_counts.update(rerun_blocks)
        should_rerun = col("block").isin(rerun_blocks)
        incoming = compared.filter(should_rerun).filter("state IS NOT NULL")
        next_assumed = when(should_rerun, col("state")).otherwise(col("assumed"))
        assumed = compared.select(*required_keys.columns, next_assumed.alias("state"))
        results = stage(
            results.filter(~should_rerun).unionByName(
                _run_blocks(planned.filter(should_rerun), incoming)
            )
        )


def _plan_steps(
    batches: EditBatches, steps: DataFrame, summary: DataFrame
) -> DataFrame:
    """Assign each step a ``block`` and a ``lane``, the hash bucket of its object key or link key.

    Creating a link requires knowing whether its object is visible. Up to the batch's first failure, only the object's
    first create and first delete can change that, so both are replicated to its links' lanes, flagged ``is_guest``.
    """
    planned = join_lookup(steps, _assign_blocks(summary), ["batch_id"]).filter(
        "failure IS NULL OR seq < failure.seq"
    )
    object_key = f"to_json({build_struct(batches.objects.spec.keys)})"
    link_key = f"IF(_on_link, to_json({build_struct(batches.links.spec.keys)}), NULL)"
    planned, metrics = stage_with_metrics(
        planned.selectExpr(
            "block",
            f"pmod(xxhash64(coalesce({link_key}, {object_key})), lanes) AS lane",
            "first_seq",
            "seq",
            "batch_id",
            "failure IS NOT NULL AS doomed",
            "_verb AS verb",
            f"{object_key} AS object_key",
            "_object_start AS object_start",
            f"{link_key} AS link_key",
            "_link_start AS link_start",
            "false AS is_guest",
        ),
        has_lanes="bool_or(lane > 0)",
    )
    if not metrics["has_lanes"]:
        return planned
    join_keys = ["batch_id", "object_key"]
    lifecycle_steps = planned.filter(
        "link_key IS NULL AND verb IN ('create', 'delete')"
    )
    first_steps = aggregate(
        lifecycle_steps, [*join_keys, "verb"], first="min_by(struct(*), seq)"
    ).select("first.*")
    link_lanes = (
        planned.filter("link_key IS NOT NULL")
        .selectExpr(*join_keys, "lane AS host")
        .distinct()
    )
    replicas = (
        first_steps.join(link_lanes, join_keys)
        .filter("host != lane")
        .drop("lane")
        .withColumnRenamed("host", "lane")
    )
    return stage(planned.unionByName(replicas.withColumn("is_guest", lit(True))))


def _assign_blocks(summary: DataFrame) -> DataFrame:
    """Assign each batch a ``block`` and a number of ``lanes``.

    A batch that exceeds the block size gets its own block and is partitioned into lanes, since the objects and links
    within a batch are largely independent.
    """
    block_size = get_rows_per_slice(summary.sparkSession)
    queue = summary.selectExpr("*", "0 AS _queue")
    with_offsets = Timeline.of(queue, ["_queue"], "first_seq").with_earlier(
        queue, _ahead=("sum", "open_steps")
    )
    return with_offsets.selectExpr(
        "batch_id",
        "first_seq",
        "failure",
        f"2 * (coalesce(_ahead, 0) DIV {block_size}) + IF(open_steps > {block_size}, 1, 0) AS block",
        f"ceil(open_steps / {block_size}) AS lanes",
    )


def _run_blocks(planned: DataFrame, incoming: DataFrame) -> DataFrame:
    """Run each block's batches in order. Each output row is a batch failure or a key's final state in the block."""
    object_rules = rules.OBJECT_TRANSITIONS
    link_rules = rules.LINK_TRANSITIONS
    visible_states = rules.VISIBLE_STATES
    accepted_outcomes = rules.ACCEPTED_OUTCOMES
    int_columns = ("block", "batch_id", "seq")
    string_columns = ("outcome", "key", "state")
    schema = pa.schema(
        dict.fromkeys(int_columns, pa.int64())
        | dict.fromkeys(string_columns, pa.string())
    )

    def apply_step(step: dict, states: MutableMapping[str, str]) -> str:
        """Transition the step's key to its next state and return the outcome."""
        key = step["object_key"]
        transitions = object_rules
        state = states.get(key, step["object_start"])
        if step["link_key"]:
            if step["verb"] == "create" and state not in visible_states:
                return "not_found"
            key, transitions = step["link_key"], link_rules
            state = states.get(key, step["link_start"])
        outcome, states[key] = transitions[step["verb"]].get(
            state, ("not_found", state)
        )
        return outcome

    def replay_lane(steps: pa.Table, initial_states: pa.Table) -> pa.Table:
        committed = dict(
            zip(initial_states["key"].to_pylist(), initial_states["state"].to_pylist())
        )
        failures, output_states = [], {}
        sorted_steps = steps.sort_by(
            [("first_seq", "ascending"), ("seq", "ascending")]
        ).to_pylist()
        replica_keys = {step["object_key"] for step in sorted_steps if step["is_guest"]}
        for (batch_id, block, already_failed), batch in groupby(
            sorted_steps, itemgetter("batch_id", "block", "doomed")
        ):
            pending: dict[str, str] = {}
            states, base_row = ChainMap(pending, committed), {
                "block": block,
                "batch_id": batch_id,
            }
            results = (
                base_row | {"seq": step["seq"], "outcome": apply_step(step, states)}
                for step in batch
            )
            if failure := next(
                (
                    result
                    for result in results
                    if result["outcome"] not in accepted_outcomes
                ),
                None,
            ):
                failures.append(failure)
            elif not already_failed:
                committed.update(pending)
                output_states |= {
                    key: base_row | {"key": key, "state": pending[key]}
                    for key in pending.keys() - replica_keys
                }
        return pa.Table.from_pylist([*failures, *output_states.values()], schema)

    schema_ddl = ", ".join(
        [
            *[f"{name} bigint" for name in int_columns],
            *[f"{name} string" for name in string_columns],
        ]
    )
    input_states = incoming.selectExpr(
        "block AS to_block", "lane AS to_lane", "key", "state"
    )
    return (
        planned.groupBy("block", "lane")
        .cogroup(input_states.groupBy("to_block", "to_lane"))
        .applyInArrow(replay_lane, schema_ddl)
    )
