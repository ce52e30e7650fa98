"""Compute the outcome of every object or link request in an ordered log, as if the requests ran sequentially.

A request's outcome depends on earlier requests, but no row-by-row iteration is needed. The state of a key before each
request is derived from a few earlier events, such as the first create and the last delete, which are computed as
running minima and maxima. The outcome is then looked up in :mod:`emenda.model.rules`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emenda.functions.text import is_one_of
from emenda.model import rules
from emenda.model.spec import Action, ObjectType
from emenda.operators.layer import Layer, lifecycle_state_sql
from emenda.operators.validation import validate_actions
from emenda.plans.keyed import join_lookup
from emenda.plans.staging import stage
from emenda.plans.timeline import RunningAggregate, Timeline

IS_ACCEPTED = is_one_of("outcome", rules.ACCEPTED_OUTCOMES)

# Matches well-formed requests whose targets exist. These can only be rejected because of their own key's state.
PASSES_VALIDATION = "(error IS NULL AND _missing_target IS NULL)"

# Sentinel key state for a request that is rejected because another object already holds its one-to-one target.
OUTBID = "outbid"


def action_outcomes(
    layer: Layer,
    requests: DataFrame,
    actions: Sequence[Action] | None = None,
    targets: Sequence[Layer] = (),
    strict: bool = False,
) -> DataFrame:
    """Validate the raw requests for ``actions`` and add the ``outcome`` each would have if applied in order.

    New links must reference objects that are visible in ``targets``.
    """
    evaluated, _ = evaluate_requests(layer, requests, actions, targets, strict)
    return evaluated.drop("_slice")


def evaluate_requests(
    layer: Layer,
    requests: DataFrame,
    actions: Sequence[Action] | None = None,
    targets: Sequence[Layer] = (),
    strict: bool = False,
) -> tuple[DataFrame, Timeline]:
    """Return the :func:`action_outcomes` rows and the timeline that partitions them, for further running aggregates."""
    spec = layer.spec
    actions = actions or spec.actions()
    timeline = Timeline.of(
        requests.filter(is_one_of("op", [action.op for action in actions])),
        spec.keys,
        "seq",
    )
    validated = check_targets(
        spec, validate_actions(spec, requests, actions, strict), targets
    )
    # If the requests are all edits or all reverts, they cannot affect each other's outcomes.
    is_order_independent = {action.verb for action in actions} in ({"edit"}, {"revert"})
    if timeline.is_sliced and not is_order_independent:
        # Rows with hot keys are read twice, so materialize the requests to avoid parsing them again.
        validated = stage(validated)
    return (
        _with_outcome(
            layer,
            validated,
            timeline,
            None if is_order_independent else PASSES_VALIDATION,
        ),
        timeline,
    )


def evaluate_validated_requests(
    layer: Layer,
    validated: DataFrame,
    counts: str = "true",
    timeline: Timeline | None = None,
) -> DataFrame:
    """Like :func:`action_outcomes`, for validated requests. Only those matching the ``counts`` predicate change state.

    If ``timeline`` is omitted, the requests are scanned an extra time to detect hot keys.
    """
    timeline = timeline or Timeline.of(validated, layer.spec.keys, "seq")
    return _with_outcome(
        layer, validated, timeline, f"{PASSES_VALIDATION} AND {counts}"
    ).drop("_slice")


def _with_outcome(
    layer: Layer, validated: DataFrame, timeline: Timeline, counts: str | None
) -> DataFrame:
    joined = timeline.attach(validated, layer.key_states("_start"))
    initial_state = "coalesce(_start, 'absent')"
    if counts:
        evaluated = with_state(layer.spec, joined, timeline, initial_state, counts)
    else:
        evaluated = joined.selectExpr("*", f"{initial_state} AS _state")
    return evaluated.selectExpr("*", f"{outcome_sql(layer.spec)} AS outcome").drop(
        "_start"
    )


def check_targets(
    spec: ObjectType, requests: DataFrame, targets: Sequence[Layer]
) -> DataFrame:
    """Set ``_missing_target`` to the first column of each validated request whose link target is not visible."""
    layers_by_name = {target.spec.name: target for target in targets}
    other_cols = [name for name in requests.columns if name != "_missing_target"]
    for link in spec.of_kind("key", "link"):
        if link.target in layers_by_name:
            live_keys = (
                layers_by_name[link.target]
                .live_keys()
                .toDF(link.name)
                .selectExpr("*", "true AS _is_live")
            )
            creates_link = (
                "_verb = 'create'" if link.kind == "key" else f"{link.name} IS NOT NULL"
            )
            missing_expr = f"coalesce(_missing_target, IF({creates_link} AND _is_live IS NULL, '{link.name}', NULL))"
            requests = join_lookup(requests, live_keys, [link.name]).selectExpr(
                *other_cols, f"{missing_expr} AS _missing_target"
            )
    return requests


def with_state(
    spec: ObjectType,
    requests: DataFrame,
    timeline: Timeline,
    initial_state: str = "_start",
    counts: str = PASSES_VALIDATION,
) -> DataFrame:
    """Add ``_state``, the state of the key immediately before each request.

    ``initial_state`` is the key's state before any of these requests. Only requests that match the ``counts``
    predicate can change it.
    """

    def build_seq_agg(agg_func: str, condition: str) -> RunningAggregate:
        return agg_func, f"CASE WHEN {counts} AND {condition} THEN seq END"

    seq_aggs = {
        "_first_touch": build_seq_agg(
            "min", f"_verb IN ('edit', 'delete') AND {initial_state} = 'source'"
        ),
        "_last_delete": build_seq_agg("max", "_verb = 'delete'"),
    }
    was_stored = f"NOT {is_one_of(initial_state, rules.UNSTORED_STATES)}"
    was_deleted = is_one_of(initial_state, rules.TOMBSTONE_STATES)
    if spec.is_link:
        # Whether or not the request is accepted, the pair is visible after a link and hidden after an unlink.
        seq_aggs["_last_create"] = build_seq_agg("max", "_verb = 'create'")
        seq_aggs["_first_delete"] = build_seq_agg("min", "_verb = 'delete'")
        was_visible = is_one_of(initial_state, rules.VISIBLE_STATES)
        is_created = (
            f"IF({was_visible}, _last_create > _first_delete, _last_create IS NOT NULL)"
        )
        is_deleted = f"IF(_last_create IS NULL, {was_deleted} OR _last_delete IS NOT NULL, _last_delete > _last_create)"
    else:
        # Once an object has an edit row, the next delete tombstones it permanently.
        seq_aggs["_first_create"] = build_seq_agg(
            "min", f"_verb = 'create' AND {initial_state} = 'absent'"
        )
        first_write_seq = "least(_first_create, _first_touch)"
        is_created = f"_first_create = {first_write_seq}"
        is_deleted = f"{was_deleted} OR _last_delete >= coalesce({first_write_seq}, _last_delete)"
    has_edit = f"({was_stored} OR {is_created} OR _first_touch IS NOT NULL)"
    is_new = f"{is_one_of(initial_state, rules.USER_CREATED_STATES)} OR {is_created}"
    state_expr = lifecycle_state_sql(
        f"{initial_state} = 'source'",
        has_edit,
        is_new,
        f"{has_edit} AND ({is_deleted})",
    )
    return (
        timeline.with_earlier(requests, **seq_aggs)
        .selectExpr("*", f"{state_expr} AS _state")
        .drop(*seq_aggs)
    )


def outcome_sql(spec: ObjectType, state: str = "_state") -> str:
    """Build SQL for a request's outcome, checking validation errors first, then targets, then the key's state."""
    transitions = rules.LINK_TRANSITIONS if spec.is_link else rules.OBJECT_TRANSITIONS
    map_entries = ", ".join(
        f"'{verb} {from_state}', '{outcome}'"
        for verb, by_state in transitions.items()
        for from_state, (outcome, _) in by_state.items()
    )
    rule_outcome = f"IF(_missing_target IS NULL, map({map_entries})[_verb || ' ' || {state}], NULL)"
    return f"IF(error IS NULL, coalesce({rule_outcome}, 'not_found'), 'invalid')"


def with_status_code(outcomes: DataFrame) -> DataFrame:
    """Add the HTTP ``status_code`` for each outcome."""
    map_entries = ", ".join(
        f"'{outcome}', {code}" for outcome, code in rules.STATUS_CODES.items()
    )
    return outcomes.selectExpr("*", f"map({map_entries})[outcome] AS status_code")


def get_rejection_columns(spec: ObjectType) -> list[str]:
    """Return the select expressions for a rejected request: its metadata, body (if invalid), outcome and reason."""
    state_reason = f"IF(_state = '{OUTBID}', 'another object holds the target', 'key state is ' || _state)"
    reason = f"coalesce('invalid ' || error, _missing_target || ' is not visible', {state_reason})"
    return [
        "seq",
        "ts",
        "op",
        *spec.keys,
        "editor",
        "body",
        "outcome",
        f"{reason} AS reason",
    ]
