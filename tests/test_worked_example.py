"""Check query results against hand-calculated expected values for a small synthetic company dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from emenda.queries.dataset import RUN_TIME
from tests.support import brute_force, estimates
from tests.support.expected import QUERIES
from tests.support.tables import Tables, assert_same_rows, at, collect_rows

_ = None
ROUNDED_SALARY = Decimal("420.01")


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


EMPLOYEE_BASE_ROWS = table(
    "employee_id first_name department hire_date salary status department_id _etl_run_id _etl_ts",
    ("ann", "Ann", "Lab", date(2020, 4, 1), 100, "active", "d1", "r1", at(-2)),
    ("ann", "Ann", "Lab", date(2020, 4, 1), 150, "active", "d1", "r2", at(-1)),
    ("bob", "Bob", "Desk", _, 250000, "active", "d1", "r1", at(-2)),
    ("cyd", "Vorne", "Lab", _, 300, "on_leave", "d2", "r2", at(-1)),
    ("dee", "Dee", "Desk", _, 400, "active", "gone", "r1", at(-2)),
)
ANN = EMPLOYEE_BASE_ROWS[1]
CYD = EMPLOYEE_BASE_ROWS[3]
DEE = EMPLOYEE_BASE_ROWS[4]
EDIT = {"is_new": False, "is_deleted": False, "editor": "eva"}
EARLY, LATE = (
    {"_commit_version": version, "_commit_timestamp": at(time)}
    for version, time in ((1, 10), (2, 30000))
)

INPUT_TABLES = {
    "employee_base": EMPLOYEE_BASE_ROWS,
    "employee_write": table(
        "employee_id first_name department salary status is_new is_deleted updated_at",
        ("ann", _, _, 210000, _, False, False, at(2)),
        ("bob", _, _, _, _, False, True, at(2)),
        ("cyd", _, _, _, _, False, False, at(-5)),
        ("app-1", "Nia", "Desk", 500, "active", True, False, at(2)),
        **EDIT,
    ),
    "employee_app_changes": table(
        "employee_id salary status department_id src_updated_at synced_at",
        ("ann", 200, _, _, at(1), at(1)),
        ("bob", 1000, "on_leave", "d2", at(1), at(1)),
        ("cyd", _, _, _, at(-5), at(1)),
        ("old", _, "terminated", _, at(0), at(0)),
        **EDIT,
    ),
    "employee_extract": table(
        "line_id run_id run_mode employee_id first_name department hire_date salary status department_id",
        (
            1,
            "r3",
            "refresh",
            "ann",
            "Ann",
            "Lab",
            "2020-04-01",
            "160",
            "on_leave",
            "d1",
        ),
        (2, "r3", "refresh", "eli", "Eli", _, _, _, _, _),
        (3, "r3", "refresh", "dee", _, _, _, "1,5", _, _),
        *2 * [(4, "r4", "append", "fay", _, _, _, "50", _, _)],
        batch_ts=at(5),
    ),
    "employee_base_feed": [
        CYD | EARLY | {"_change_type": "update_preimage"},
        CYD | EARLY | {"_change_type": "update_postimage", "salary": 310},
        ANN | EARLY | {"_change_type": "update_postimage", "salary": 170},
        DEE | LATE | {"_change_type": "delete", "salary": 999},
        LATE | {"_change_type": "insert", "employee_id": "app-9", "salary": 9},
    ],
    "employee_write_feed": table(
        "employee_id salary updated_at pulled_at",
        ("ann", 220000, at(20), at(22)),
        ("ann", _, at(30000), at(30002)),
        ("bob", 1, at(0), at(22)),
        **EDIT,
    ),
    "action_requests": table(
        "seq ts op employee_id project_id user_name expected_updated_at body",
        (
            1,
            at(100),
            "create",
            "app-2",
            _,
            "eva",
            _,
            '{"firstName":" Oda ","department":"L","hireDate":"2026-01-01"}',
        ),
        (2, at(100.5), "edit", "dee", _, "eva", at(0), '{"salary": 410}'),
        (
            3,
            at(101),
            "edit",
            "dee",
            _,
            "max",
            _,
            '{"salary": "420.005", "firstName": "X"}',
        ),
        (4, at(102), "revert", "ann", _, "eva", at(2), '{"property": "salary"}'),
        (5, at(102), "edit", "ann", _, "max", at(2), '{"status": "retired"}'),
        (6, at(103), "delete", "cyd", _, _, _, _),
        (7, at(104), "get", "ann", _, _, _, _),
        (8, at(104), "get", "bob", _, _, _, _),
        (9, at(104), "search", _, _, _, _, _),
        (10, at(104), "link", "bob", "p1", _, _, "{}"),
        (11, at(104), "link", "ann", "p2", _, _, "{}"),
        search_term=" lab",
    ),
    "departments": table(
        "department_id department_name is_deleted",
        ("d1", "Sales", False),
        ("d2", "Ops", False),
        ("gone", "Old", True),
    ),
    "project_sync": table(
        "project_id parent_project_id lead_employee_id priority budget spent tags",
        ("p1", _, "ann", 1, 10, 20, ["a"]),
        ("p2", "p1", "ann", 2, _, _, _),
        ("p3", "p4", _, _, _, _, _),
        ("p4", _, _, _, _, _, _),
    ),
    "project_write": table(
        "project_id budget null_overrides legacy_code is_deleted",
        ("p1", 30, ["priority"], "x", False),
        ("p4", _, _, _, True),
        **EDIT,
        updated_at=at(1),
    ),
    "assignment_base": table(
        "employee_id project_id",
        ("ann", "p1"),
        ("ann", "p2"),
        ("bob", "p1"),
        ("cyd", "p3"),
        ("dee", "p4"),
        role="aide",
    ),
    "assignment_edits": table(
        "tier project_id role is_deleted updated_at",
        ("hot", "p1", "boss", False, at(2)),
        ("hot", "p2", _, True, at(2)),
        ("durable", "p1", "chief", False, at(1)),
        **EDIT,
        employee_id="ann",
    ),
}


def build_salary_rows(**salary_by_id) -> list[dict]:
    return table(
        "employee_id salary",
        *[(key.replace("_", "-"), salary) for key, salary in salary_by_id.items()],
    )


def employees(*employee_ids: str) -> list[dict]:
    return table("employee_id", *zip(employee_ids))


EXPECTED_READ_RESULTS = {
    "setup_object_layer": table(
        "relation_name kind column_count row_count",
        ("employee_base", "table", 9, 5),
        ("employee_app_changes", "table", 12, 4),
        ("employee_gold", "view", 8, 6),
    ),
    "gold_view": build_salary_rows(ann=200)
    + build_salary_rows(ann=200, bob=1000, cyd=300, dee=400, old=_),
    "overlay_view": build_salary_rows(ann=210000, cyd=300, dee=400, app_1=500),
    "object_provenance": table(
        "employee_id source_salary salary_override object_origin",
        ("ann", 150, 210000, "app-edited"),
        ("cyd", 300, _, "app-edited"),
        ("dee", 400, _, "source"),
        ("app-1", _, 500, "app-created"),
    ),
    "objects_exist": table(
        "employee_id state requests",
        ("ann", "visible", 4),
        ("bob", "deleted", 2),
        ("cyd", "visible", 1),
        ("dee", "visible", 2),
        ("app-2", "unknown", 1),
    ),
    "get_objects": table("seq employee_id salary", (7, "ann", 210000)),
    "list_objects": employees("ann", "app-1", "cyd", "dee"),
    "search_objects": employees("cyd"),
    "console_page": employees("ann", "cyd"),
    "search_request_pages": table(
        "page_position employee_id", (1, "ann"), (2, "cyd"), term="lab", total_matches=2
    ),
    "console_page_metrics": table(
        "effective edited created high_risk synced", (2, 2, 0, 1, 2)
    ),
    "object_metrics": table(
        "effective edited created high_risk synced", (4, 2, 1, 1, 3)
    ),
    "gold_materialize": table(
        "salary years_of_service", (200, 5), (1000, _), (300, _), (400, _), (_, _)
    ),
    "overlay_with_nulls": table(
        "project_id priority cleared_count", ("p1", _, 1), ("p2", 2, 0), ("p3", _, 0)
    ),
    "project_gold": table(
        "priority remaining_budget is_over_budget", (1, 10, False), (2, _, _), (_, _, _)
    ),
    "reconcile_with_policy": table(
        "salary status overruled_edits",
        (200, "active", 0),
        (1000, "active", 1),
        (300, "on_leave", 0),
        (400, "active", 0),
        (_, "terminated", 0),
    ),
    "reconcile_all_types": table(
        "object_type source_rows source_keys deleted created orphaned edited untouched visible",
        ("employee", 5, 4, 0, 0, 1, 3, 1, 5),
        ("project", 4, 4, 1, 0, 0, 1, 2, 3),
        ("assignment", 5, 5, 0, 0, 0, 1, 4, 5),
    ),
    "payroll_rollup": table(
        "group_level department status headcount total_salary source_salary risk_flipped",
        ("detail", "Lab", "active", 1, 200, 150, 0),
        ("detail", "Lab", "on_leave", 1, 300, 300, 0),
        ("detail", "Desk", "on_leave", 1, 1000, 250000, 1),
        ("detail", "Desk", "active", 1, 400, 400, 0),
        ("detail", _, "terminated", 1, 0, 0, 0),
        ("department", "Lab", _, 2, 500, 450, 0),
        ("department", "Desk", _, 2, 1400, 250400, 1),
        ("department", _, _, 1, 0, 0, 0),
        ("total", _, _, 5, 1900, 250850, 1),
    ),
}

EXPECTED_UPSTREAM_RESULTS = {
    "source_refresh": build_salary_rows(ann=160)
    + build_salary_rows(ann=160, bob=250000, cyd=300, dee=400, eli=_),
    "source_append": build_salary_rows(ann=100)
    + build_salary_rows(ann=150, bob=250000, cyd=300, dee=400, fay=50),
    "stream_ingest": table(
        "line_id employee_id salary _etl_run_id", (4, "fay", 50, "r4")
    ),
    "run_rows": build_salary_rows(ann=150, cyd=300),
    "refresh_summary": table(
        "_etl_run_id row_count bumped_rows", ("r1", 3, 1), ("r2", 2, 1)
    ),
    "refresh_impact": table(
        "employee_id property old_value new_value new_to_source effect",
        ("ann", "salary", "150.00", "160.00", False, "masked"),
        ("ann", "status", "active", "on_leave", False, "shown"),
        ("eli", "first_name", _, "Eli", True, "shown"),
    ),
    "refresh_change_feed": table(
        "salary _change_type",
        (150, "update_preimage"),
        (160, "update_postimage"),
        (_, "insert"),
    ),
    "stream_mirror": build_salary_rows(ann=170, bob=250000, cyd=310, app_9=9),
    "apply_change_feed": table(
        "employee_id is_deleted last_version",
        ("ann", False, 1),
        ("bob", False, _),
        ("cyd", False, 1),
        ("dee", True, 2),
        ("app-9", False, 2),
    ),
    "base_commit_audit": table(
        "_commit_version inserts updates deletes unstamped app_keys suspect",
        (1, 0, 2, 0, 0, 0, False),
        (2, 1, 0, 1, 1, 1, True),
    ),
    "feed_continuity_check": table(
        "employee_id problem", ("ann", "unpaired_update"), ("dee", "image_mismatch")
    ),
}

EXPECTED_REQUEST_RESULTS = {
    "validate_actions": table(
        "seq error first_name salary status property",
        (1, _, "Oda", _, "active", _),
        (2, _, _, 410, _, _),
        (3, _, _, ROUNDED_SALARY, _, _),
        (4, _, _, _, _, "salary"),
        (5, "status", _, _, _, _),
        (6, _, _, _, _, _),
    ),
    "protected_field_writes": table(
        "seq field_name property_class", (3, "firstName", "source")
    ),
    "create_objects": build_salary_rows(ann=210000, bob=_, cyd=_, app_1=500, app_2=_),
    "edit_objects": build_salary_rows(
        ann=210000, bob=_, cyd=_, app_1=500, dee=ROUNDED_SALARY
    ),
    "revert_properties": build_salary_rows(ann=_, bob=_, cyd=_, app_1=500),
    "delete_objects": table(
        "employee_id is_deleted",
        ("ann", False),
        ("bob", True),
        ("cyd", True),
        ("app-1", False),
    ),
    "bulk_edit_by_filter": build_salary_rows(
        ann=210000, bob=_, cyd=_, app_1=515, dee=412
    ),
    "actions_to_gold": build_salary_rows(
        ann=150, dee=ROUNDED_SALARY, app_1=500, app_2=_, old=_
    ),
    "object_layer_cycle": build_salary_rows(
        ann=160, dee=ROUNDED_SALARY, eli=_, app_1=500, app_2=_, old=_
    ),
    "detect_conflicts": table(
        "seq verdict winner_seq", (2, "stale", _), (4, "ok", 4), (5, "lost_race", 4)
    ),
    "lost_updates": table(
        "seq property lost_value next_seq next_editor",
        (2, "salary", "410.00", 3, "max"),
    ),
    "hot_objects": table(
        "employee_id estimated_requests",
        ("ann", 2),
        ("cyd", 1),
        ("dee", 2),
        total_requests=5,
    ),
    "attribute_actions": table(
        "editor creates edits reverts deletes objects",
        ("eva", 1, 1, 1, 0, 3),
        ("max", 0, 2, 0, 0, 2),
        ("local-demo-user", 0, 0, 0, 1, 1),
    ),
    "stream_request_rates": table(
        "op requests objects", ("create", 1, 1), ("edit", 2, 1), window_start=at(100)
    )
    + table(
        "op requests objects",
        ("revert", 1, 1),
        ("edit", 1, 1),
        ("delete", 1, 1),
        window_start=at(102),
    ),
}

EXPECTED_EDIT_STORE_RESULTS = {
    "scan_edits": build_salary_rows(ann=210000, bob=_, cyd=_, app_1=500),
    "extract_new_edits": employees("ann", "bob", "app-1"),
    "bridge_merge": table(
        "employee_id salary is_deleted synced_at",
        ("ann", 210000, False, RUN_TIME),
        ("bob", _, True, RUN_TIME),
        ("cyd", _, False, at(1)),
        ("old", _, False, at(0)),
        ("app-1", 500, False, RUN_TIME),
    ),
    "bridge_change_feed": table(
        "employee_id salary",
        ("ann", 200),
        ("bob", 1000),
        _change_type="update_preimage",
    )
    + table(
        "employee_id salary",
        ("ann", 210000),
        ("bob", _),
        _change_type="update_postimage",
    )
    + table("employee_id salary", ("app-1", 500), _change_type="insert"),
    "bridge_status": table(
        "write_rows pending_inserts pending_updates oldest_pending", (4, 1, 2, at(2))
    ),
    "stream_bridge": table(
        "salary synced_at", (_, at(30002)), (1000, at(1)), (_, at(1)), (_, at(0))
    ),
    "overlay_gold_drift": table(
        "employee_id drift properties heals",
        ("ann", "values", "salary", True),
        ("bob", "gold_only", _, True),
        ("old", "gold_only", _, False),
        ("app-1", "overlay_only", _, True),
    ),
    "edit_audit_trail": table(
        "old_value new_value change_type",
        ("200.00", "220000.00", "change"),
        ("220000.00", _, "revert"),
    ),
    "stream_high_risk_alerts": table(
        "alert previous_salary salary",
        ("raised", 200, 220000),
        ("cleared", 220000, 150),
    ),
    "gold_as_of": build_salary_rows(ann=220000, bob=1000, cyd=310, dee=400, old=_),
    "stream_gold": build_salary_rows(ann=170, bob=1000, cyd=310, old=_, app_9=9),
    "gold_incremental_refresh": table(
        "change_type salary",
        ("update", 170),
        ("update", 310),
        ("delete", 400),
        ("insert", 9),
    ),
    "stale_overrides": table(
        "override source_value_then source_value_now", ("210000.00", "150.00", "170.00")
    ),
    "key_integrity_check": table(
        "employee_id problem", ("ann", "repeated_key"), ("ann", "conflicting_rows")
    ),
    "edit_store_profile": table(
        "store kind row_count overrides",
        ("hot", "overriding", 1, 1),
        ("hot", "tombstone", 1, 0),
        ("hot", "empty", 1, 0),
        ("hot", "created", 1, 4),
        ("durable", "overriding", 3, 5),
        ("durable", "empty", 1, 0),
    ),
    "orphaned_edits": table(
        "object_id reason stranded_value", ("p1", "dropped_property", "x")
    ),
    "drop_all_edits": table(
        "salary effect",
        (150, "reset"),
        (250000, "reset"),
        (300, "unchanged"),
        (400, "unchanged"),
    ),
    "purge_edits": table(
        "employee_id decision",
        ("ann", "keep_override"),
        ("bob", "keep_tombstone"),
        ("cyd", "purged"),
        ("app-1", "keep_created"),
    ),
    "rebuild_edit_store": table(
        "salary recovery",
        (200, "differs"),
        (1000, "differs"),
        (_, "intact"),
        (_, "extra"),
        (_, "lost"),
    ),
    "migrate_edit_store": table(
        "project_id approved_budget lost_override", ("p1", 30, True), ("p4", _, False)
    ),
}

EXPECTED_LINK_RESULTS = {
    "link_gold": table(
        "project_id role",
        ("p1", "chief"),
        *[(key, "aide") for key in ("p1", "p2", "p3", "p4")],
    ),
    "link_overlay": table(
        "project_id role",
        ("p1", "boss"),
        *[(key, "aide") for key in ("p1", "p3", "p4")],
    ),
    "link_bridge_merge": table(
        "project_id role is_deleted", ("p1", "boss", False), ("p2", _, True)
    ),
    "live_links": table(
        "employee_id project_id",
        ("ann", "p1"),
        ("ann", "p2"),
        ("bob", "p1"),
        ("cyd", "p3"),
    ),
    "traverse_links": table(
        "first_name role priority",
        ("Ann", "chief", 1),
        ("Ann", "aide", 2),
        ("Bob", "aide", 1),
        ("Vorne", "aide", _),
    ),
    "employee_with_department": table(
        "employee_id department_name",
        ("ann", "Sales"),
        ("bob", "Ops"),
        ("cyd", "Ops"),
        ("dee", _),
        ("old", _),
    ),
    "department_members": table(
        "department_id members total_salary moved_in moved_out",
        ("d1", 1, 200, 0, 1),
        ("d2", 2, 1300, 1, 0),
    ),
    "project_staffing": table(
        "project_id staff active_staff total_salary roles",
        ("p1", 2, 1, 1200, 2),
        ("p2", 1, 1, 200, 1),
        ("p3", 1, 0, 300, 1),
    ),
    "projects_sharing_staff": table(
        "project_a project_b shared_staff staff_a staff_b", ("p1", "p2", 1, 2, 1)
    ),
    "project_ancestry": table(
        "top_project_id depth ends_in",
        ("p1", 0, "root"),
        ("p1", 1, "root"),
        ("p3", 0, "dangling"),
    ),
    "check_link_cardinality": table(
        "project_id lead_employee_id projects", ("p1", "ann", 2), ("p2", "ann", 2)
    ),
    "check_link_endpoints": table(
        "seq employee_state accepted", (10, "deleted", False), (11, "visible", True)
    ),
    "dangling_references": table(
        "link_type target_id",
        ("department", "gone"),
        ("parent", "p4"),
        ("assignment_project", "p4"),
        reason="deleted",
    ),
    "cascade_delete_links": table(
        "employee_id project_id is_deleted editor",
        ("ann", "p1", False, "eva"),
        ("ann", "p2", True, "eva"),
        ("bob", "p1", True, "cascade"),
        ("dee", "p4", True, "cascade"),
    ),
    "cascade_delete_projects": table(
        "project_id deleted_ancestor_id distance links_removed", ("p3", "p4", 1, 1)
    ),
}

EXPECTED_RESULTS = (
    EXPECTED_READ_RESULTS
    | EXPECTED_UPSTREAM_RESULTS
    | EXPECTED_REQUEST_RESULTS
    | EXPECTED_EDIT_STORE_RESULTS
    | EXPECTED_LINK_RESULTS
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = str(Tables.write(tmp_path_factory.mktemp("company"), INPUT_TABLES))

    def run_query(name):
        return collect_rows(
            QUERIES[name](spark, data_dir).select(*EXPECTED_RESULTS[name][0])
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_answer"
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_answer(name, results):
    assert_same_rows(results[name].result(), EXPECTED_RESULTS[name])


def test_every_query_has_non_sql_reference():
    assert not [
        name
        for name in QUERIES.keys() - EXPECTED_RESULTS
        if not hasattr(brute_force, name) | hasattr(estimates, name)
    ]
