"""Evaluate object and link requests from one ordered log, with referential integrity and cascading deletes.

A link can only be created while its object is visible. Link requests never change objects, so object requests are
evaluated first to get each object's visibility interval, and link requests are then checked against those intervals.
"""

from pyspark.sql import DataFrame

from emenda.functions.text import is_one_of
from emenda.model.rules import VISIBLE_STATES
from emenda.operators.layer import Layer
from emenda.operators.links import get_endpoint_column
from emenda.operators.outcomes import (
    IS_ACCEPTED,
    PASSES_VALIDATION,
    check_targets,
    evaluate_validated_requests,
)
from emenda.operators.validation import validate_actions
from emenda.plans.keyed import aggregate, join_lookup, union_all
from emenda.plans.staging import stage
from emenda.plans.timeline import Timeline

# The op of a system-generated unlink, which inherits the seq, timestamp and editor of the delete that triggered it.
CASCADE_OP = "cascade"


def link_outcomes_with_cascades(
    links: Layer,
    requests: DataFrame,
    objects: Layer,
    object_outcomes: DataFrame,
    other_endpoint: Layer,
) -> DataFrame:
    """Return a log's link requests with their outcomes, plus the unlinks cascaded from its object deletes.

    ``object_outcomes`` holds the evaluated requests on ``objects``, one link endpoint. ``other_endpoint`` is read-only.
    """
    spec, endpoint_col, (key,) = (
        links.spec,
        get_endpoint_column(links.spec, objects.spec),
        objects.spec.keys,
    )
    events = object_outcomes.filter(
        "outcome IN ('created', 'deleted')"
    ).withColumnRenamed(key, endpoint_col)
    events = stage(
        events.select(endpoint_col, "seq", "ts", "editor", "_verb", "outcome")
    )
    intervals = aggregate(
        union_all(
            [
                objects.live_keys().toDF(endpoint_col),
                events.select(endpoint_col, "seq", "outcome"),
            ]
        ),
        [endpoint_col],
        _was_visible="bool_or(seq IS NULL)",
        _created_at="max(IF(outcome = 'created', seq, NULL))",
        _deleted_at="max(IF(outcome = 'deleted', seq, NULL))",
    )
    validated = check_targets(spec, validate_actions(spec, requests), [other_endpoint])
    is_visible = (
        "(_was_visible OR _created_at < seq) AND (_deleted_at < seq) IS NOT TRUE"
    )
    missing_expr = f"IF(_verb = 'create' AND ({is_visible}) IS NOT TRUE, '{endpoint_col}', _missing_target) AS _missing_target"
    checked = stage(
        join_lookup(validated, intervals, [endpoint_col]).selectExpr(
            *validated.drop("_missing_target").columns, missing_expr
        )
    )

    cascades = _build_cascade_unlinks(
        links, endpoint_col, checked, events.filter("outcome = 'deleted'")
    )
    # An object is deleted at most once, so cascades cannot turn a pair into a hot key.
    evaluated = evaluate_validated_requests(
        links,
        union_all([checked, cascades]),
        timeline=Timeline.of(checked, spec.keys, "seq"),
    )
    return evaluated.filter(f"op != '{CASCADE_OP}' OR {IS_ACCEPTED}")


def _build_cascade_unlinks(
    links: Layer, endpoint_col: str, requests: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Build an unlink for each link of a deleted object that is currently visible or that ``requests`` may create.

    The pairs come from the same key states that the requests are later joined to, with the same null-key filter as
    that join. This lets Spark reuse one scan and shuffle of the stored links for both.
    """
    keys = links.spec.keys
    states = links.key_states("_state").filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    visible = states.filter(is_one_of("_state", VISIBLE_STATES)).select(*keys)
    candidate_pairs = visible.union(
        requests.filter(f"_verb = 'create' AND {PASSES_VALIDATION}").select(*keys)
    )
    unlinks = deletes.selectExpr(
        endpoint_col, "seq", "ts", "editor", "_verb", f"'{CASCADE_OP}' AS op"
    )
    return join_lookup(candidate_pairs, unlinks, [endpoint_col], "inner").distinct()
