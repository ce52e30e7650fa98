"""Row-by-row reference implementations of the sequential and recursive queries. Each is named after its query."""

from collections import defaultdict
from datetime import datetime, timezone
from itertools import count, groupby

from emenda.queries.common_sql import PROJECTS
from emenda.queries.links_sql import LIVE_LINKS
from tests.support.project_service import PROJECT_OPS, ProjectService, shown
from tests.support.service import (
    ACCEPTED_OUTCOMES,
    LINK_OPS,
    OBJECT_OPS,
    PROPERTIES,
    Service,
    get_ordered_requests,
)
from tests.support.tables import Tables

DAWN = datetime.min.replace(tzinfo=timezone.utc)
DUSK = datetime.max.replace(tzinfo=timezone.utc)


def group_rows(rows, *columns) -> defaultdict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[name] for name in columns)
            )
        ].append(row)
    return groups


def get_top_row(rows, *first):
    return max(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in (*first, *row)],
        default=None,
    )


def source_row(snapshot, changes, as_of):
    change_types = ("insert", "update_postimage", "delete")
    committed = [
        row
        for row in changes
        if row["_commit_timestamp"] <= as_of and row["_change_type"] in change_types
    ]
    latest = get_top_row(
        committed, "_commit_version", "_change_type", "_etl_ts"
    ) or get_top_row(snapshot, "_etl_ts")
    return None if latest is None or latest.get("_change_type") == "delete" else latest


def reconcile(source, edit, names=PROPERTIES):
    if edit["is_deleted"] if edit else source is None:
        return None
    return {
        name: next((r[name] for r in (edit, source) if r and r[name] is not None), None)
        for name in names
    }


def get_origin(edit) -> str:
    return (
        "source" if edit is None else "app-created" if edit["is_new"] else "app-edited"
    )


def replay_requests(tables: Tables, ops) -> tuple[Service, list[dict]]:
    service = Service(tables)
    return service, [
        request | {"outcome": service.handle(request)}
        for request in get_ordered_requests(tables, ops)
    ]


def action_outcomes(tables: Tables):
    status_codes = {
        "ok": 200,
        "created": 201,
        "deleted": 204,
        "invalid": 400,
        "not_found": 404,
        "conflict": 409,
    }
    return [
        row | {"status_code": status_codes[row["outcome"]]}
        for row in replay_requests(tables, OBJECT_OPS)[1]
    ]


def replay_actions(tables: Tables):
    return list(replay_requests(tables, OBJECT_OPS)[0].employees.values())


def set_department_links(tables: Tables):
    return list(
        replay_requests(tables, ("set_department", "revert_department"))[
            0
        ].employees.values()
    )


def link_action_outcomes(tables: Tables):
    return replay_requests(tables, LINK_OPS)[1]


def replay_link_actions(tables: Tables):
    return list(replay_requests(tables, LINK_OPS)[0].links.values())


def stream_link_actions(tables: Tables):
    edits = replay_requests(tables, LINK_OPS)[0].links
    upstream = group_rows(tables["assignment_base"], "employee_id", "project_id")
    for pair in {*edits, *upstream}:
        if link := reconcile(
            get_top_row(upstream[pair], "_etl_ts"),
            edits.get(pair),
            ("role", "start_date"),
        ):
            yield link | {
                "employee_id": pair[0],
                "project_id": pair[1],
                "link_origin": get_origin(edits.get(pair)),
            }


def stream_actions(tables: Tables):
    service = Service(tables)
    upstream = group_rows(tables["employee_base"], "employee_id")
    for request in get_ordered_requests(tables, OBJECT_OPS):
        if service.handle(request) in ACCEPTED_OUTCOMES:
            row = service.employees[request["employee_id"]]
            merged = reconcile(
                get_top_row(upstream[request["employee_id"]], "_etl_ts"), row
            )
            yield request | {"editor": row["editor"], "visible": bool(merged)} | (
                merged or dict.fromkeys(PROPERTIES)
            )


def stream_live_overlay(tables: Tables):
    service = Service(tables)
    snapshot, feed = (
        group_rows(tables[name], "employee_id")
        for name in ("employee_base", "employee_base_feed")
    )
    for request in get_ordered_requests(tables, OBJECT_OPS):
        key = request["employee_id"]
        service.upstream = (
            {key} if source_row(snapshot[key], feed[key], request["ts"]) else set()
        )
        service.handle(request)
    for key in {*snapshot, *feed, *service.employees}:
        edit = service.employees.get(key)
        if merged := reconcile(source_row(snapshot[key], feed[key], DUSK), edit):
            yield merged | {"employee_id": key, "object_origin": get_origin(edit)}


def batches_in_order(tables: Tables) -> list[list[dict]]:
    batches = group_rows(
        get_ordered_requests(tables, OBJECT_OPS + LINK_OPS), "batch_id"
    )
    return [requests for batch_id, requests in batches.items() if batch_id is not None]


def edit_batches_serial(tables: Tables):
    service = Service(tables)
    return [service.run_batch(requests) for requests in batches_in_order(tables)]


def apply_edit_batches(tables: Tables):
    service, seen_keys = Service(tables), set()
    for requests in batches_in_order(tables):
        result = service.run_batch(requests, keep=False)
        batch_keys = {request["employee_id"] for request in requests} - {None}
        verdict = (
            "rejected"
            if result["failed_outcome"]
            else "overlap" if batch_keys & seen_keys else "committed"
        )
        yield result | {"verdict": verdict}
        seen_keys |= batch_keys


def optimistic_lock_replay(tables: Tables):
    versions = {
        row["employee_id"]: row["updated_at"] for row in tables["employee_write"]
    }
    for request in get_ordered_requests(tables, ("edit", "revert", "delete")):
        key = request["employee_id"]
        expected = request["expected_updated_at"]
        if key is not None and expected is not None:
            current = versions.get(key)
            versions[key] = request["ts"] if expected == current else current
            yield request | {
                "accepted": expected == current,
                "version_before": current,
                "version_after": versions[key],
            }


def gold_history(tables: Tables):
    table_names = (
        "employee_base",
        "employee_base_feed",
        "employee_app_changes",
        "employee_write_feed",
    )
    snapshot, feed, durable, pulls = (
        group_rows(tables[name], "employee_id") for name in table_names
    )

    def get_state_as_of(key, as_of):
        edit = next(
            (
                row | {"updated_at": row["src_updated_at"] or DAWN}
                for row in durable[key]
            ),
            None,
        )
        for row in sorted(pulls[key], key=lambda row: row["pulled_at"]):
            if row["pulled_at"] <= as_of and (
                edit is None or row["updated_at"] > edit["updated_at"]
            ):
                edit = row
        return reconcile(source_row(snapshot[key], feed[key], as_of), edit)

    for key in {*snapshot, *feed, *durable, *pulls}:
        timestamps = sorted(
            {row["_commit_timestamp"] for row in feed[key]}
            | {row["pulled_at"] for row in pulls[key]}
        )
        versions = [
            (state, next(group))
            for state, group in groupby(
                [None, *timestamps], lambda t: get_state_as_of(key, t or DAWN)
            )
        ]
        version_numbers = count(1)
        for (state, start), (_, end) in zip(versions, [*versions[1:], (None, None)]):
            if state:
                interval = {
                    "employee_id": key,
                    "version_no": next(version_numbers),
                    "valid_from": start,
                    "valid_to": end,
                }
                yield state | interval | {
                    "is_high_risk": (
                        None if state["salary"] is None else state["salary"] > 200000
                    )
                }


def build_link_graph(tables: Tables) -> defaultdict:
    adjacency = defaultdict(set)
    for link in tables.sql(LIVE_LINKS):
        employee = ("employee", link["employee_id"])
        project = ("project", link["project_id"])
        adjacency[employee].add(project)
        adjacency[project].add(employee)
    return adjacency


def distances_from(adjacency, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        unvisited = [
            neighbour
            for neighbour in adjacency.get(node, ())
            if neighbour not in distances
        ]
        distances.update(dict.fromkeys(unvisited, distances[node] + 1))
        queue.extend(unvisited)
    return distances


def link_reachability(tables: Tables):
    adjacency = build_link_graph(tables)
    distances_by_node = defaultdict(list)
    for start in tables.sql(
        f"SELECT project_id FROM {PROJECTS} WHERE list_contains(tags, 'restricted')"
    ):
        for node, hops in distances_from(
            adjacency, ("project", start["project_id"])
        ).items():
            distances_by_node[node].append((hops, start["project_id"]))
    columns = ("object_type", "object_id", "hops", "nearest_start")
    return [
        dict(zip(columns, node + min(candidates)))
        for node, candidates in distances_by_node.items()
    ]


def link_components(tables: Tables):
    adjacency = build_link_graph(tables)
    unvisited = set(adjacency)
    while unvisited:
        nodes = set(distances_from(adjacency, min(unvisited)))
        unvisited -= nodes
        projects = [key for object_type, key in nodes if object_type == "project"]
        sizes = {
            "component_employees": len(nodes) - len(projects),
            "component_projects": len(projects),
        }
        for object_type, key in nodes:
            yield {
                "object_type": object_type,
                "object_id": key,
                "component_id": min(projects),
            } | sizes


def durable_after_bridge(
    durable: dict, hot: dict, version_column: str = "updated_at"
) -> dict:
    def is_newer(key, row):
        durable_version = durable.get(key, {}).get(version_column)
        return (
            durable_version is None
            or row["updated_at"] is not None
            and row["updated_at"] > durable_version
        )

    return durable | {key: row for key, row in hot.items() if is_newer(key, row)}


def get_link_edits_by_tier(tables: Tables, tier: str) -> dict:
    return {
        (row["employee_id"], row["project_id"]): row
        for row in tables["assignment_edits"]
        if row["tier"] == tier
    }


def stream_department_links(tables: Tables):
    edits = replay_requests(
        tables, (*OBJECT_OPS, "set_department", "revert_department")
    )[0].employees
    upstream = group_rows(tables["employee_base"], "employee_id")
    departments = {
        row["department_id"]: row
        for row in tables["departments"]
        if not row["is_deleted"]
    }
    for key in {*edits, *upstream}:
        if employee := reconcile(get_top_row(upstream[key], "_etl_ts"), edits.get(key)):
            department, row = departments.get(employee["department_id"], {}), edits.get(
                key, {}
            )
            employee |= {
                name: department.get(name)
                for name in ("department_name", "cost_center")
            }
            yield employee | {
                "employee_id": key,
                "editor": row.get("editor"),
                "updated_at": row.get("updated_at"),
            }


def graph_write_path(tables: Tables):
    service = Service(tables)
    upstream = group_rows(tables["assignment_base"], "employee_id", "project_id")
    for request in get_ordered_requests(tables, OBJECT_OPS + LINK_OPS):
        if service.handle(request) == "deleted" and request["op"] == "delete":
            for project_id in {
                pair[1]
                for pair in (*upstream, *service.links)
                if pair[0] == request["employee_id"]
            }:
                service.handle(request | {"op": "unlink", "project_id": project_id})
    durable = {row["employee_id"]: row for row in tables["employee_app_changes"]}
    employees = durable_after_bridge(durable, service.employees, "src_updated_at")
    links = durable_after_bridge(
        get_link_edits_by_tier(tables, "durable"), service.links
    )
    for pair in {*upstream, *links}:
        row = links.get(pair, {})
        link = reconcile(
            get_top_row(upstream[pair], "_etl_ts"),
            links.get(pair),
            ("role", "start_date"),
        )
        endpoints_exist = (
            service.is_visible(employees, pair[0]) and pair[1] in service.projects
        )
        yield (link or {"role": None, "start_date": None}) | {
            "employee_id": pair[0],
            "project_id": pair[1],
            "state": (
                "unlinked"
                if link is None
                else "live" if endpoints_exist else "dangling"
            ),
            "editor": row.get("editor"),
            "src_updated_at": row.get("updated_at"),
        }


def link_purge_edits(tables: Tables):
    def classify_edit(row):
        if row is None or row["is_deleted"]:
            return row and "tombstone"
        return (
            "created"
            if row["is_new"]
            else "overriding" if get_overrides(row) else "empty"
        )

    def get_overrides(row):
        return {
            (name, row[name])
            for name in ("role", "start_date")
            if row and row[name] is not None
        }

    upstream = group_rows(tables["assignment_base"], "employee_id", "project_id")
    tiers = get_link_edits_by_tier(tables, "hot"), get_link_edits_by_tier(
        tables, "durable"
    )
    for pair in {*tiers[0], *tiers[1]}:
        hot, durable = (tier.get(pair) for tier in tiers)
        rebuilt = {
            name: durable and durable[name]
            for name in ("role", "start_date", "is_new", "is_deleted", "editor")
        }
        rebuilt["updated_at"] = durable and (
            durable["updated_at"] or durable["synced_at"]
        )
        is_propagated = (
            hot
            and classify_edit(durable) == "empty"
            and (durable["updated_at"] or DAWN) >= (hot["updated_at"] or DUSK)
        )
        keep_reasons = {
            "keep_state": classify_edit(hot) != "empty",
            "keep_no_source": not upstream[pair],
        }
        keep_reasons["keep_unpropagated"] = not is_propagated
        recovery_states = {
            "lost": not durable,
            "extra": not hot,
            "intact": hot and rebuilt.items() <= hot.items(),
        }
        yield rebuilt | {
            "employee_id": pair[0],
            "project_id": pair[1],
            "hot_kind": classify_edit(hot),
            "durable_kind": classify_edit(durable),
            "redundant_overrides": len(
                get_overrides(hot)
                & get_overrides(get_top_row(upstream[pair], "_etl_ts"))
            ),
            "decision": hot
            and next(
                (name for name, applies in keep_reasons.items() if applies), "purged"
            ),
            "recovery": next(
                (name for name, applies in recovery_states.items() if applies),
                "differs",
            ),
        }


def replay_project_actions(tables: Tables):
    service = ProjectService(tables)
    for request in get_ordered_requests(tables, PROJECT_OPS, "project_requests"):
        service.handle(request)
    edits = service.store.values()
    return [
        row | {"null_overrides": sorted(set(row["null_overrides"] or ()) - {None})}
        for row in edits
    ]


def set_project_leads(tables: Tables, service: ProjectService | None = None):
    service = service or ProjectService(tables, exclusive=True)
    for request in get_ordered_requests(
        tables, (*PROJECT_OPS, "set_lead"), "project_requests"
    ):
        outcome, held_by = service.handle(request)
        if request["op"] == "set_lead":
            lead = service.leads.get(request["project_id"])
            yield request | {"outcome": outcome, "lead_after": lead, "held_by": held_by}


def project_layer_cycle(tables: Tables):
    initial_state = ProjectService(tables)
    replayed = {row["project_id"]: row for row in replay_project_actions(tables)}
    extract_rows = sorted(
        tables["project_extract"], key=lambda row: (row["batch_ts"], row["line_id"])
    )
    source = initial_state.source | {
        row["project_id"]: row for row in extract_rows if row["project_id"]
    }
    durable = durable_after_bridge(initial_state.store, replayed)
    for key in {*source, *durable}:
        if project := shown(source.get(key), durable.get(key)):
            remaining = (
                None
                if None in (project["budget"], project["spent"])
                else project["budget"] - project["spent"]
            )
            yield project | {
                "project_id": key,
                "remaining_budget": remaining,
                "is_over_budget": None if remaining is None else remaining < 0,
                "tag_count": None if project["tags"] is None else len(project["tags"]),
                "_etl_run_id": source.get(key, {}).get("run_id"),
                "object_origin": get_origin(durable.get(key)),
            }
