"""Parse, validate and cast raw requests and attribute them to an editor. Malformed bodies never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emenda.functions.field_rules import build_cleaning_exprs
from emenda.functions.json_body import (
    try_parse_variant,
    extract_string,
    tag_scalars,
    extract_top_level_fields,
)
from emenda.functions.logic import all_matching_labels, any_true, first_matching_label
from emenda.functions.text import is_one_of, quote
from emenda.model.rules import DEFAULT_EDITOR
from emenda.model.spec import Action, ObjectType, Property

# The user who sent a request. An empty header counts as present.
EDITOR = f"coalesce(email, user_name, {quote(DEFAULT_EDITOR)})"

# Property kinds that an edit may not write.
PROTECTED_KINDS = ("key", "source", "computed")

_PROPERTY_FIELD = "property"


def select_requests(
    requests: DataFrame, actions: Sequence[Action], *columns: str
) -> DataFrame:
    """Select ``seq`` and ``columns`` from the requests for ``actions``, deduplicating repeated log entries."""
    return (
        requests.filter(is_one_of("op", [a.op for a in actions]))
        .selectExpr("seq", *columns)
        .distinct()
    )


def validate_actions(
    spec: ObjectType,
    requests: DataFrame,
    actions: Sequence[Action] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the requests for ``actions`` (by default create, edit, revert and delete), returning one row for each.

    ``error`` identifies the first failed check: a key column, ``body``, a field, ``empty`` for an edit that sets
    nothing, or ``property`` for a revert of a non-revertible property. Invalid requests retain their raw ``body``.
    For valid requests, the property columns hold the cleaned input values and ``property`` names the reverted column.
    Fields that an action does not accept are ignored, but in ``strict`` mode an edit of a protected field is rejected.
    ``_verb`` and the null placeholder ``_missing_target`` are used by :mod:`emenda.operators.outcomes`.
    """
    actions = actions or spec.actions()
    protected = spec.of_kind(*PROTECTED_KINDS) if strict else ()
    header_columns = ["ts", "op", *spec.keys, "batch_id"]
    selected = select_requests(
        requests, actions, *header_columns, "body", f"{EDITOR} AS editor"
    )
    cleaned = _with_cleaned_values(selected, actions, protected)
    error = _case_by_op_sql(
        {
            action.op: first_matching_label(
                _build_error_conditions(spec, action, protected)
            )
            for action in actions
        }
    )
    return cleaned.selectExpr("*", f"{error} AS error").selectExpr(
        "seq",
        *header_columns,
        "IF(error IS NULL, NULL, body) AS body",
        "editor",
        f"{_case_by_op_sql({action.op: quote(action.verb) for action in actions})} AS _verb",
        "error",
        *[
            f"{_accepted_value_sql(spec[name], actions)} AS {name}"
            for name in spec.values
        ],
        "IF(error IS NULL, property, NULL) AS property",
        "CAST(NULL AS string) AS _missing_target",
    )


def protected_field_writes(spec: ObjectType, requests: DataFrame) -> DataFrame:
    """Return one row for each key, source-owned or computed field that an edit request attempts to write."""
    protected = spec.of_kind(*PROTECTED_KINDS)
    editable = spec.of_kind("editable")
    edits = requests.filter(
        is_one_of("op", [action.op for action in spec.actions("edit")])
    )
    # Prefilter to avoid parsing most bodies: keep those with a protected name or a Unicode escape that could encode one.
    substrings = [*(prop.field for prop in protected), "\\u"]
    edits = edits.filter(
        any_true(f"contains(body, {quote(substring)})" for substring in substrings)
    )
    parsed = _with_raw_fields(edits, [prop.field for prop in (*protected, *editable)])
    written_fields = all_matching_labels(
        {
            p.field: f"_is_object AND {_raw_field_column(p.field)} IS NOT NULL"
            for p in protected
        }
    )
    kind_conditions = {
        kind: is_one_of("field_name", [p.field for p in spec.of_kind(kind)])
        for kind in PROTECTED_KINDS
    }
    has_editable_field = any_true(
        f"{_raw_field_column(prop.field)} IS NOT NULL" for prop in editable
    )
    violations = parsed.selectExpr(
        "*", f"explode({written_fields}) AS field_name"
    ).selectExpr(
        "seq",
        "field_name",
        f"{first_matching_label(kind_conditions)} AS property_class",
        *spec.keys,
        f"{EDITOR} AS editor",
        f"{has_editable_field} AS has_editable_field",
    )
    return violations.distinct()


def _raw_field_column(field: str) -> str:
    return f"_sent_{field}"


def _with_raw_fields(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    tagged = requests.selectExpr("*", f"{tag_scalars('body')} AS _tagged")
    parsed = tagged.selectExpr("*", f"{try_parse_variant('_tagged')} AS _parsed")
    extracted = parsed.selectExpr(
        *requests.columns,
        f"{extract_top_level_fields('_tagged', '_parsed', fields)} AS _fields",
    )
    field_exprs = [
        f"get(_fields, {position}) AS {_raw_field_column(field)}"
        for position, field in enumerate(fields)
    ]
    return extracted.selectExpr(
        *requests.columns, "_fields IS NOT NULL AS _is_object", *field_exprs
    )


def _with_cleaned_values(
    requests: DataFrame, actions: Sequence[Action], protected: Sequence[Property]
) -> DataFrame:
    """Add the raw fields, the cleaned value of each input property (null if invalid), and ``property``."""
    input_props = list(
        dict.fromkeys(prop for action in actions for prop in action.supplied)
    )
    fields = dict.fromkeys(
        [*(prop.field for prop in (*input_props, *protected)), _PROPERTY_FIELD]
    )
    cleaned = parsed = _with_raw_fields(requests, list(fields))
    steps_by_property = [
        build_cleaning_exprs(prop, _raw_field_column(prop.field))
        for prop in input_props
    ]
    for step in zip(*steps_by_property):
        cleaned = cleaned.selectExpr(
            *parsed.columns,
            *[f"{value} AS {prop.name}" for value, prop in zip(step, input_props)],
        )
    nulled_property = _case_by_op_sql(
        {action.op: _nulled_property_sql(action) for action in actions}
    )
    return cleaned.selectExpr("*", f"{nulled_property} AS property")


def _case_by_op_sql(exprs_by_op: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {quote(op)} THEN {expr}" for op, expr in exprs_by_op.items()
    )
    return f"CASE op {branches} END"


def _nulled_property_sql(action: Action) -> str:
    if action.supplied or not action.properties:
        return "CAST(NULL AS string)"
    if action.body == "nothing":
        return quote(action.properties[0].name)
    requested_field = extract_string(_raw_field_column(_PROPERTY_FIELD))
    return first_matching_label(
        {prop.name: f"{requested_field} = '{prop.field}'" for prop in action.properties}
    )


def _build_error_conditions(
    spec: ObjectType, action: Action, protected: Sequence[Property]
) -> dict[str, str]:
    """Map each validation error for ``action`` to its SQL condition, in order of precedence."""
    conditions = {key: f"{key} IS NULL" for key in spec.keys}
    if action.verb == "create" and spec.key_prefix:
        conditions[
            spec.keys[0]
        ] += f" OR NOT startswith({spec.keys[0]}, {quote(spec.key_prefix)})"
    if action.body == "nothing":
        return conditions
    conditions["body"] = "NOT _is_object"
    if action.body == "property":
        return conditions | {"property": "property IS NULL"}
    if action.verb == "edit":
        for prop in protected:
            conditions[prop.field] = (
                f"{conditions.get(prop.field, 'false')} OR {_raw_field_column(prop.field)} IS NOT NULL"
            )
    for prop in action.properties:
        should_validate = (
            "true"
            if action.verb == "create" and prop.required
            else f"{_raw_field_column(prop.field)} IS NOT NULL"
        )
        conditions[prop.field] = f"{should_validate} AND {prop.name} IS NULL"
    if action.verb == "edit":
        conditions["empty"] = "NOT " + any_true(
            f"{prop.name} IS NOT NULL" for prop in action.properties
        )
    return conditions


def _accepted_value_sql(prop: Property, actions: Sequence[Action]) -> str:
    default = (
        "NULL"
        if prop.default is None
        else f"CAST({quote(prop.default)} AS {prop.type})"
    )
    exprs_by_op = {
        action.op: (
            f"coalesce({prop.name}, {default})"
            if action.verb == "create"
            else prop.name
        )
        for action in actions
        if prop in action.supplied
    }
    return (
        f"IF(error IS NULL, {_case_by_op_sql(exprs_by_op)}, NULL)"
        if exprs_by_op
        else f"CAST(NULL AS {prop.type})"
    )
