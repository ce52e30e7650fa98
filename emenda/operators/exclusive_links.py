"""One-to-one links, enforced at write time: a request for a target currently held by another object is rejected.

Each outcome depends on earlier ones through chains of any length, but only among objects that compete for the same
targets. Requests are therefore split into connected components, which run in parallel. A component with many requests
is processed sequentially in slices of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from emenda.functions.text import is_one_of
from emenda.model.rules import VISIBLE_STATES
from emenda.model.spec import Action
from emenda.operators.layer import Layer
from emenda.operators.outcomes import (
    IS_ACCEPTED,
    OUTBID,
    action_outcomes,
    evaluate_validated_requests,
)
from emenda.operators.reconcile import overlay, overlay_with_nulls
from emenda.plans.components import remap_values, smallest_connected
from emenda.plans.keyed import aggregate, join_lookup, union_all, upsert
from emenda.plans.staging import StagedSeries, stage
from emenda.plans.timeline import Timeline


def exclusive_outcomes(
    layer: Layer,
    link: str,
    requests: DataFrame,
    actions: Sequence[Action],
    targets: Sequence[Layer] = (),
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`action_outcomes`, but setting or reverting ``link`` to a target already in use is a ``conflict``.

    Also returns, for each request involving the link, its ``seq``, the object's resulting ``target_after`` and, on a
    conflict, the smallest key holding the target as ``held_by``. Hidden objects hold no target. Objects that already
    share a target in the initial state may keep it.
    """
    (key,) = layer.spec.keys
    base_outcomes = stage(action_outcomes(layer, requests, actions, targets))
    objects = overlay_with_nulls(layer) if layer.spec.clearable else overlay(layer)
    current_links = stage(
        objects.filter(f"{link} IS NOT NULL").selectExpr(
            f"{key} AS holder", f"{link} AS target"
        )
    )
    claims = _resolve_claims(
        _build_claims(layer, link, base_outcomes), current_links
    ).selectExpr("seq", "target AS target_after", "held_by")
    # A rejected request writes no edit row, which affects later reverts. It changes no link and hides no object.
    rejected = claims.filter("held_by IS NOT NULL").selectExpr(
        "seq", "true AS _is_taken"
    )
    flagged = join_lookup(base_outcomes.drop("_state", "outcome"), rejected, ["seq"])
    evaluated = evaluate_validated_requests(layer, flagged, counts="_is_taken IS NULL")
    passthrough_columns = [
        name for name in base_outcomes.columns if name not in ("_state", "outcome")
    ]
    outcome_exprs = [
        f"IF(_is_taken, '{OUTBID}', _state) AS _state",
        "IF(_is_taken, 'conflict', outcome) AS outcome",
    ]
    return evaluated.selectExpr(*passthrough_columns, *outcome_exprs), claims


def _build_claims(layer: Layer, link: str, evaluated: DataFrame) -> DataFrame:
    """Return the requests that would set or clear a visible ``holder``'s ``target``, plus rejected attempts to set it."""
    (key,), set_op = layer.spec.keys, f"set_{layer.spec[link].link_name}"
    applies = f"{IS_ACCEPTED} AND {is_one_of('_state', VISIBLE_STATES)}"
    releases_link = f"{applies} AND (property = '{link}' OR _verb = 'delete')"
    link_requests = evaluated.filter(
        f"{key} IS NOT NULL AND op = '{set_op}' OR {releases_link}"
    )
    upstream = layer.mirror().selectExpr(key, f"{link} AS _upstream")
    return join_lookup(link_requests, upstream, [key]).selectExpr(
        "seq",
        f"{key} AS holder",
        f"CASE WHEN {applies} THEN IF(_verb = 'revert', _upstream, {link}) END AS target",
        f"{applies} AS applies",
        f"IF(false, {key}, NULL) AS held_by",
    )


def _resolve_claims(claims: DataFrame, current_links: DataFrame) -> DataFrame:
    """Return each claim with its holder's resulting ``target``, setting ``held_by`` if the claim conflicts."""
    claims = stage(claims)
    requested_links = claims.filter("target IS NOT NULL").select(*current_links.columns)
    releasable_links = join_lookup(
        current_links, claims.select("holder").distinct(), ["holder"], "left_semi"
    )
    candidate_links = requested_links.union(releasable_links)
    conflict_edges = join_lookup(
        candidate_links,
        aggregate(candidate_links, ["target"], rival="min(holder)"),
        ["target"],
    ).drop("target")
    claims = stage(
        remap_values(
            claims.selectExpr("*", "holder AS part"),
            "part",
            smallest_connected(conflict_edges),
        )
    )
    timeline = Timeline.of(claims, ["part"], "seq")
    resolved = StagedSeries()
    sliced = timeline.sliced(claims)
    num_partitions = claims.sparkSession.conf.get("spark.sql.shuffle.partitions")

    for slice_number in range(1, timeline.most_slices + 1):
        slice_claims = (
            sliced.filter(f"greatest(_slice, 1) = {slice_number}").drop("_slice")
            if timeline.is_sliced
            else claims
        )
        active_holders = slice_claims.select("part", "holder").distinct()
        # Objects with no claim in this slice keep their targets, so only the smallest key per target is needed.
        inactive_holders = aggregate(
            join_lookup(current_links, active_holders, ["holder"], "left_anti"),
            ["target"],
            holder="min(holder)",
        )
        requested_targets = slice_claims.select("part", "target").distinct()
        initial_links = union_all(
            [
                active_holders.join(current_links, "holder"),
                requested_targets.join(inactive_holders, "target"),
            ]
        )
        steps = (
            union_all([initial_links, slice_claims])
            .select(*claims.columns)
            .repartition(int(num_partitions), "part")
        )
        resolved.add(
            steps.sortWithinPartitions("part", "seq")
            .mapInArrow(_replay_claims, steps.schema)
            .filter("seq IS NOT NULL")
        )
        if slice_number < timeline.most_slices:
            updated_links = aggregate(
                resolved.read(latest=1), ["holder"], target="max_by(target, seq)"
            )
            current_links = stage(
                upsert(current_links, updated_links, ["holder"]).filter(
                    "target IS NOT NULL"
                )
            )
    return resolved.read()


def _replay_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay each component's rows in order: first the initial links, which have a null ``seq``, then the claims."""
    current_component = None
    target_by_holder = {}
    holders_by_target = defaultdict(list)
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["part"] != current_component:
                current_component = row["part"]
                target_by_holder = {}
                holders_by_target = defaultdict(list)
            holder = row["holder"]
            target = row["target"]
            is_initial = row["seq"] is None
            if (is_initial or row["applies"]) and target != target_by_holder.get(
                holder
            ):
                holder_heap = [] if target is None else holders_by_target[target]
                while holder_heap and target_by_holder[holder_heap[0]] != target:
                    heappop(holder_heap)
                if holder_heap and not is_initial:
                    row["held_by"] = holder_heap[0]
                else:
                    target_by_holder[holder] = target
                    heappush(holder_heap, holder)
            row["target"] = target_by_holder.get(holder)
        yield pa.RecordBatch.from_pylist(rows, batch.schema)
