"""Sequential reference implementation of the editing service. It shares no code with the library, which must match it."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import Tables

PROPERTIES = (
    "first_name",
    "department",
    "hire_date",
    "salary",
    "status",
    "department_id",
)
OBJECT_OPS = ("create", "edit", "revert", "delete")
LINK_OPS = ("link", "edit_link", "revert_link", "unlink")
ACCEPTED_OUTCOMES = ("created", "ok", "deleted")


class InvalidRequestError(Exception):
    pass


def get_ordered_requests(
    tables: Tables, ops, table_name: str = "action_requests"
) -> list[dict]:
    requests_by_seq = {
        row["seq"]: row for row in tables[table_name] if row["op"] in ops
    }
    return [requests_by_seq[seq] for seq in sorted(requests_by_seq)]


def require(condition, reason):
    if not condition:
        raise InvalidRequestError(reason)


def parse_body(request, parse_int=Decimal) -> dict:
    try:
        body = json.loads(
            request["body"],
            parse_float=Decimal,
            parse_int=parse_int,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        body = None
    require(isinstance(body, dict), "body")
    return body


def label(body, field):
    require(
        isinstance(body.get(field), str) and 1 <= len(body[field].strip()) <= 120, field
    )
    return body[field].strip()


def _date(body, field):
    require(
        isinstance(body.get(field), str)
        and re.fullmatch(r"\d{4}-\d\d-\d\d", body[field]),
        field,
    )
    try:
        return date.fromisoformat(body[field])
    except ValueError:
        raise InvalidRequestError(field) from None


def _parse_salary(value):
    if value is None or isinstance(value, str):
        text = (value or "").strip() or "0"
        require(
            re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text),
            "salary",
        )
        value = Decimal(text)
    require(
        isinstance(value, Decimal) and 0 <= value <= Decimal("9999999999.99"), "salary"
    )
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_audit_columns(request) -> dict:
    editor = next(
        name
        for name in (request["email"], request["user_name"], "local-demo-user")
        if name is not None
    )
    return {"editor": editor, "updated_at": request["ts"]}


def get_column_updates(request) -> dict:
    """Return a request's column updates (null for a revert). Raise :class:`InvalidRequestError` on the first error."""
    op, key = request["op"], request["employee_id"]
    require(
        key is not None and (op != "create" or key.startswith("app-")), "employee_id"
    )
    require(op not in LINK_OPS or request["project_id"] is not None, "project_id")
    if op in ("delete", "unlink"):
        return {"is_deleted": True}
    if op == "revert_department":
        return {"department_id": None}
    body, updates = parse_body(request), {}
    if op in ("revert", "revert_link"):
        revertible = ["salary", "status"] if op == "revert" else ["role", "startDate"]
        require(body.get("property") in revertible, "property")
        return {body["property"].replace("Date", "_date"): None}
    if op == "set_department":
        require(isinstance(body.get("departmentId"), str), "departmentId")
        return {"department_id": body["departmentId"]}
    if op == "create":
        updates = {
            "first_name": label(body, "firstName"),
            "department": label(body, "department"),
        }
        updates |= {"hire_date": _date(body, "hireDate"), "status": "active"}
    if op in OBJECT_OPS and "salary" in body:
        updates["salary"] = _parse_salary(body["salary"])
    if op in OBJECT_OPS and "status" in body:
        require(body["status"] in ["active", "on_leave", "terminated"], "status")
        updates["status"] = body["status"]
    if op in LINK_OPS and "role" in body:
        require(isinstance(body["role"], str), "role")
        updates["role"] = body["role"]
    if op in LINK_OPS and "startDate" in body:
        updates["start_date"] = _date(body, "startDate")
    require(updates or op == "link", "empty")
    return updates


class Service:
    """Maintain the hot stores: ``employees`` keyed by ID and ``links`` by ID pair. Rows are replaced, never mutated."""

    def __init__(self, tables: Tables):
        self.employees = {row["employee_id"]: row for row in tables["employee_write"]}
        self.links = {
            (r["employee_id"], r["project_id"]): r
            for r in tables["assignment_edits"]
            if r["tier"] == "hot"
        }
        self.upstream = {row["employee_id"] for row in tables["employee_base"]}
        self.upstream |= {
            (row["employee_id"], row["project_id"]) for row in tables["assignment_base"]
        }
        self.departments = {
            row["department_id"]
            for row in tables["departments"]
            if not row["is_deleted"]
        }
        self.projects = {
            row["project_id"]
            for row in tables["project_sync"] + tables["project_write"]
        }
        self.projects -= {
            row["project_id"] for row in tables["project_write"] if row["is_deleted"]
        }

    def is_visible(self, store, key) -> bool:
        return not store[key]["is_deleted"] if key in store else key in self.upstream

    def handle(self, request) -> str:
        try:
            updates = get_column_updates(request)
        except InvalidRequestError:
            return "invalid"
        op = request["op"]
        employee_id = request["employee_id"]
        project_id = request["project_id"]
        store, key = (
            (self.links, (employee_id, project_id))
            if op in LINK_OPS
            else (self.employees, employee_id)
        )
        empty_row = dict.fromkeys((*PROPERTIES, "role", "start_date")) | {
            "is_new": False,
            "is_deleted": False,
        }
        row = store.get(key, empty_row)
        if op == "link" and not (
            self.is_visible(self.employees, employee_id) and project_id in self.projects
        ):
            return "not_found"
        if op == "set_department" and updates["department_id"] not in self.departments:
            return "not_found"
        if op in ("create", "link"):
            if self.is_visible(store, key) or op == "create" and key in store:
                return "conflict"
            row = empty_row | {"is_new": True}
        elif op.startswith("revert"):
            if key not in store or row["is_new"]:
                return "conflict" if key in store else "not_found"
        elif not self.is_visible(store, key):
            return "not_found"
        store[key] = (
            row | updates | {"employee_id": employee_id, "project_id": project_id}
        )
        store[key] |= get_audit_columns(request)
        return (
            "created"
            if op in ("create", "link")
            else "deleted" if "is_deleted" in updates else "ok"
        )

    def run_batch(self, requests, keep: bool = True) -> dict:
        """Run requests as a transaction, rolling back if any request fails or ``keep`` is False."""
        snapshot = dict(self.employees), dict(self.links)
        outcomes = ((request["seq"], self.handle(request)) for request in requests)
        failed_seq, failure = next(
            (pair for pair in outcomes if pair[1] not in ACCEPTED_OUTCOMES),
            (None, None),
        )
        if failure or not keep:
            self.employees, self.links = snapshot
        summary = {
            "batch_id": requests[0]["batch_id"],
            "first_seq": requests[0]["seq"],
            "requests": len(requests),
        }
        return summary | {
            "failed_seq": failed_seq,
            "failed_outcome": failure,
            "is_committed": failure is None,
        }
