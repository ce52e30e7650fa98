"""Sequential reference implementation of the project editing service. It shares no code with the library."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support.service import (
    InvalidRequestError,
    Service,
    label,
    parse_body,
    require,
    get_audit_columns,
)
from tests.support.tables import Tables

PROJECT_OPS = ("create", "edit", "revert", "clear", "delete")
LEAD = "lead_employee_id"


def _to_snake_case(field):
    return re.sub("[A-Z]", lambda match: f"_{match[0].lower()}", field)


def _make_strict_validator(allowed_types, predicate=lambda value: True):
    def validate(value):
        require(type(value) in allowed_types and predicate(value), "type")
        return value

    return validate


_text = _make_strict_validator([str])
_integer = _make_strict_validator([int], lambda value: -(2**31) <= value < 2**31)


def _parse_amount(value):
    amount = _make_strict_validator(
        [int, Decimal], lambda number: abs(number) < Decimal("999999999999.995")
    )(value)
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_timestamp(value):
    require(
        re.fullmatch(r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ", _text(value)),
        "dueAt",
    )
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        raise InvalidRequestError("dueAt") from None


def _parse_site(value):
    fields = {
        "city": (_make_strict_validator([dict])(value).get("city"), _text),
        "floor_no": (value.get("floorNo"), _integer),
    }
    return {
        name: None if raw_value is None else validate(raw_value)
        for name, (raw_value, validate) in fields.items()
    }


EDITABLE = {
    "priority": _integer,
    "budget": _parse_amount,
    "progress": lambda value: float(
        _make_strict_validator(
            [int, Decimal], lambda number: math.isfinite(Decimal(number))
        )(value)
    ),
    "isBillable": _make_strict_validator([bool]),
    "dueAt": _parse_timestamp,
    "tags": lambda value: [
        None if tag is None else _text(tag)
        for tag in _make_strict_validator([list])(value)
    ],
    "site": _parse_site,
}
NULLABLE = [*EDITABLE, "parentProjectId", "leadEmployeeId"]
PROJECT_PROPERTIES = ["project_name", "spent", *map(_to_snake_case, NULLABLE)]


def _parse_written_values(request) -> dict:
    op, key = request["op"], request["project_id"]
    require(
        key is not None and (op != "create" or key.startswith("app-")), "project_id"
    )
    if op == "delete":
        return {"is_deleted": True}
    body = parse_body(request, parse_int=int)
    if op in ("revert", "clear"):
        require(body.get("property") in NULLABLE, "property")
        return {_to_snake_case(body["property"]): None}
    if op == "set_lead":
        return {LEAD: _text(body.get("leadEmployeeId"))}
    parsers = EDITABLE | ({"spent": _parse_amount} if op == "create" else {})
    updates = {
        _to_snake_case(field): parse(body[field])
        for field, parse in parsers.items()
        if field in body
    }
    updates |= (
        {"project_name": label(body, "projectName"), "is_new": True}
        if op == "create"
        else {}
    )
    require(updates, "empty")
    return updates


def shown(source, edit) -> dict | None:
    """Merge a project's edit over its source row, applying null overrides. Return None if it is deleted or missing."""
    if edit["is_deleted"] if edit else source is None:
        return None
    null_overrides = set(edit and edit["null_overrides"] or ()) & set(
        PROJECT_PROPERTIES
    )
    layers = [row for row in (edit, source) if row]
    values = {
        name: next((row[name] for row in layers if row[name] is not None), None)
        for name in PROJECT_PROPERTIES
    }
    return (
        values | dict.fromkeys(null_overrides) | {"cleared_count": len(null_overrides)}
    )


class ProjectService:
    """Maintain the project hot ``store`` and the resulting ``leads``. ``exclusive`` enforces one project per lead."""

    def __init__(self, tables: Tables, exclusive: bool = False):
        self.source = {row["project_id"]: row for row in tables["project_sync"]}
        self.store = {row["project_id"]: row for row in tables["project_write"]}
        self.staff = Service(tables)
        self.exclusive = exclusive
        self.leads = {
            key: self._lead(key, self.store.get(key))
            for key in (*self.source, *self.store)
        }

    def _lead(self, key, row):
        return (shown(self.source.get(key), row) or {}).get(LEAD)

    def handle(self, request) -> tuple[str, str | None]:
        """Process a request. Return its outcome and, on a lead conflict, the ID of the conflicting project."""
        try:
            updates = _parse_written_values(request)
        except InvalidRequestError:
            return "invalid", None
        op, key = request["op"], request["project_id"]
        row = self.store.get(key)
        if op == "set_lead" and not self.staff.is_visible(
            self.staff.employees, updates[LEAD]
        ):
            return "not_found", None
        if (
            op == "create"
            and (row or key in self.source)
            or op == "revert"
            and row
            and row["is_new"]
        ):
            return "conflict", None
        if not {"create": True, "revert": row}.get(
            op, shown(self.source.get(key), row)
        ):
            return "not_found", None
        empty_row = dict.fromkeys(
            [*PROJECT_PROPERTIES, "legacy_code", "null_overrides"]
        )
        row = row or empty_row | {"is_new": False, "is_deleted": False}
        null_overrides = set(row["null_overrides"] or ()) - {None, *updates} | set(
            updates if op == "clear" else ()
        )
        row = (
            row
            | updates
            | get_audit_columns(request)
            | {"project_id": key, "null_overrides": sorted(null_overrides)}
        )
        lead = self._lead(key, row)
        if (
            self.exclusive
            and lead not in (None, self.leads.get(key))
            and lead in self.leads.values()
        ):
            return "conflict", min(
                other_key
                for other_key, other_lead in self.leads.items()
                if other_lead == lead
            )
        self.store[key], self.leads[key] = row, lead
        return "ok", None
