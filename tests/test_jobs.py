"""Test job behaviour beyond return values: side outputs, reports, rejected input and idempotency."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from emenda.jobs import (
    actions,
    bridge,
    cascade,
    cycle,
    feeds,
    ingest,
    publish,
    setup,
    upkeep,
)
from emenda.jobs.tables import read_hot_layer
from emenda.model.spec import DeclarationError, Property
from emenda.model.workforce import ASSIGNMENT, EMPLOYEE, PROJECT
from emenda.operators.feeds import feed_continuity_check
from emenda.operators.reconcile import overlay, overlay_with_nulls
from emenda.operators.upkeep import SchemaChange
from emenda.queries.dataset import FILE_SCHEMAS, RUN_TIME, Dataset
from emenda.queries.edits import AS_OF_TIME, PROJECT_SCHEMA_CHANGE
from tests.support import brute_force
from tests.support.expected import check_result
from tests.support.project_service import ProjectService
from tests.support.service import ACCEPTED_OUTCOMES, Service
from tests.support.tables import (
    Tables,
    assert_same_rows,
    at,
    collect_by_key,
    create_dataframe,
    collect_rows,
)

EMPLOYEE_TABLES = ("employee_base", "employee_write", "employee_app_changes")
LINK_TABLES = ("assignment_base", "assignment_write", "project_sync", "project_write")


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, str(awkward))


@pytest.fixture
def staff(data):
    return data.trial_warehouse(*EMPLOYEE_TABLES)


@pytest.fixture
def workforce(data):
    return data.trial_warehouse(*EMPLOYEE_TABLES, *LINK_TABLES)


def get_tables_written_by(warehouse, job) -> set[str]:
    tables_before = warehouse.snapshot().tables
    job()
    return {
        name
        for name, table in warehouse.snapshot().tables.items()
        if table != tables_before.get(name)
    }


def create_employee_extract(spark, *rows):
    batch_metadata = {"run_id": "r", "run_mode": "append", "batch_ts": at(0)}
    return create_dataframe(
        spark, FILE_SCHEMAS["employee_extract"], [batch_metadata | row for row in rows]
    )


def test_gold_is_the_only_view_and_reflects_new_rows(spark, warehouse):
    setup.register_object(warehouse, EMPLOYEE)
    assert warehouse.namespace.table("employee_gold").isEmpty()
    extract_row = {"line_id": 1, "employee_id": "e", "salary": "200000.01"}
    ingest.append_source(
        warehouse, EMPLOYEE, create_employee_extract(spark, extract_row)
    )
    edit = {
        "employee_id": "f",
        "salary": 1,
        "is_new": True,
        "is_deleted": False,
        "updated_at": at(0),
    }
    bridge.run_bridge(
        warehouse, EMPLOYEE, hot=create_dataframe(spark, EMPLOYEE.hot_columns, [edit])
    )
    assert collect_by_key(
        warehouse.namespace.table("employee_gold"), "employee_id", "is_high_risk"
    ) == {"e": True, "f": False}
    assert [
        name
        for name, kind in warehouse.namespace.relations().items()
        if kind != "table"
    ] == ["employee_gold"]


def test_setup_validates_rows_loaded_from_path(spark, warehouse, tmp_path):
    create_dataframe(
        spark, EMPLOYEE.source_columns, [{"first_name": "Nobody"}]
    ).write.parquet(str(tmp_path / "landing"))
    with pytest.raises(PySparkException, match="employee_id must not be null"):
        setup.register_object(warehouse, EMPLOYEE, source=str(tmp_path / "landing"))


def test_batch_split_across_runs_is_ingested_exactly_once(spark, warehouse):
    setup.register_object(warehouse, EMPLOYEE)
    rows = [
        {"line_id": 1, "employee_id": "first"},
        {"line_id": 2, "employee_id": "late"},
    ]
    for extract_rows in (rows[:1], rows, rows):
        ingest.append_source(
            warehouse, EMPLOYEE, create_employee_extract(spark, *extract_rows)
        )
    assert_same_rows(warehouse.read("employee_base").select("employee_id"), rows)


def test_refresh_rewrites_only_affected_partitions(spark, warehouse, data):
    setup.register_object(warehouse, EMPLOYEE, data.read("employee_base"))
    files_before = set(warehouse.read("employee_base").inputFiles())
    extract_row = {"line_id": 1, "run_mode": "refresh", "employee_id": "emp-0"}
    ingest.refresh_source(
        warehouse, EMPLOYEE, create_employee_extract(spark, extract_row)
    )
    files_after = set(warehouse.read("employee_base").inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_before)
    )
    assert not get_tables_written_by(
        warehouse,
        lambda: ingest.refresh_source(
            warehouse, EMPLOYEE, create_employee_extract(spark)
        ),
    )


@pytest.mark.parametrize("serial", [False, True])
def test_late_arriving_batch_request_is_quarantined_once(spark, tmp_path, serial):
    deletes = [
        {
            "seq": n,
            "ts": at(n),
            "op": "delete",
            "employee_id": f"emp-{n}",
            "batch_id": 7 + n // 2,
        }
        for n in range(3)
    ]
    data = Dataset(
        spark,
        str(
            Tables.write(
                tmp_path, {"employee_base": deletes, "action_requests": deletes}
            )
        ),
    )
    warehouse = data.trial_warehouse(*EMPLOYEE_TABLES, *LINK_TABLES)
    for requests in (
        data.requests().filter("seq = 0"),
        data.requests(),
        data.requests(),
    ):
        actions.apply_batches(
            warehouse, requests, EMPLOYEE, ASSIGNMENT, PROJECT, serial
        )
    reasons = collect_by_key(
        warehouse.read("employee_late_batch_requests"), "seq", "reason"
    )
    assert reasons == {1: "its batch was already committed"}
    assert collect_by_key(
        warehouse.read("employee_answered_batches"), "batch_id", "is_complete"
    ) == {7: False, 8: True}
    assert collect_by_key(
        warehouse.read("employee_write"), "employee_id", "is_deleted"
    ) == {"emp-0": True, "emp-2": True}


def test_point_in_time_query_excludes_later_edits(spark, staff, data, awkward):
    change_feeds = data.read("employee_base_feed"), data.read("employee_write_feed")
    publish.objects_as_of(staff, EMPLOYEE, *change_feeds, AS_OF_TIME)
    later_edit = {
        "employee_id": "emp-0",
        "salary": 999,
        "is_new": False,
        "is_deleted": False,
        "updated_at": at(30_000),
    }
    bridge.run_bridge(
        staff,
        EMPLOYEE,
        RUN_TIME,
        hot=create_dataframe(spark, EMPLOYEE.hot_columns, [later_edit]),
    )
    check_result(
        "gold_as_of",
        awkward,
        collect_rows(publish.objects_as_of(staff, EMPLOYEE, *change_feeds, AS_OF_TIME)),
    )
    with pytest.raises(ValueError, match="begins after"):
        publish.objects_as_of(staff, EMPLOYEE, *change_feeds, at(-1))


def test_views_preserve_explicit_nulls_after_cycle_rerun(data, awkward):
    warehouse = data.trial_warehouse("project_sync", "project_write")
    for _ in range(2):
        inputs = map(data.read, ("project_requests", "project_extract"))
        cycle.run_cycle(warehouse, PROJECT, *inputs, bridge_first=True)
    published_rows = collect_rows(warehouse.namespace.table("project_gold_with_nulls"))
    assert any(row["cleared_count"] for row in published_rows)
    check_result("project_layer_cycle", awkward, published_rows)
    overlay_df = overlay_with_nulls(read_hot_layer(warehouse.snapshot(), PROJECT))
    assert_same_rows(
        warehouse.namespace.table("project_overlay_with_nulls"), overlay_df
    )


def test_enforces_one_to_one_links_across_runs_and_records_conflicts(
    workforce, data, awkward
):
    request_log = data.read("project_requests")
    service = ProjectService(awkward, exclusive=True)
    for requests in (request_log.filter("seq < 600"), request_log):
        actions.apply_exclusive_requests(
            workforce, PROJECT, "lead_employee_id", requests, EMPLOYEE
        )
    conflicts = {
        row["seq"]
        for row in brute_force.set_project_leads(awkward, service)
        if row["held_by"]
    }
    assert_same_rows(workforce.read("project_write"), list(service.store.values()))
    reasons = collect_by_key(
        workforce.read("project_refused_requests"), "seq", "reason"
    )
    assert {reasons[seq] for seq in conflicts} == {"another object holds the target"}


def test_delete_and_link_tombstones_commit_atomically_and_once(workforce, data):
    def apply_requests():
        actions.apply_graph_requests(
            workforce, data.requests(), EMPLOYEE, ASSIGNMENT, PROJECT
        )

    version = workforce.snapshot().version
    assert {"employee_write", "assignment_write"} <= get_tables_written_by(
        workforce, apply_requests
    )
    assert (
        not get_tables_written_by(workforce, apply_requests)
        and workforce.snapshot().version == version + 1
    )
    deleted_df = workforce.read("employee_answered_requests").filter(
        "outcome = 'deleted'"
    )
    assert (
        read_hot_layer(workforce.snapshot(), ASSIGNMENT)
        .live_keys()
        .join(deleted_df, "employee_id")
        .isEmpty()
    )
    assert (
        not workforce.read("assignment_answered_requests")
        .filter("op = 'cascade'")
        .isEmpty()
    )
    assert workforce.namespace.relations()["assignment_write"] == "table"


@pytest.mark.parametrize("column", ["employee_id", "is_deleted", "synced_at"])
def test_setup_rejects_nulls_in_required_columns(spark, warehouse, column):
    row = {
        "employee_id": "e",
        "is_new": False,
        "is_deleted": False,
        "synced_at": at(0),
    } | {column: None}
    with pytest.raises(PySparkException, match=f"{column} must not be null"):
        setup.register_object(
            warehouse,
            EMPLOYEE,
            durable=create_dataframe(spark, EMPLOYEE.durable_columns, [row]),
        )
    assert not warehouse.snapshot().tables


def test_setup_fails_on_schema_mismatch(staff):
    extended_spec = replace(
        EMPLOYEE,
        properties=(*EMPLOYEE.properties, Property("grade", "int", "editable")),
    )
    with pytest.raises(DeclarationError, match="employee_base has the columns"):
        setup.register_object(staff, extended_spec)


def test_refresh_quarantines_invalid_rows_reports_counts_and_is_idempotent(
    staff, data, awkward
):
    extract = data.read("employee_extract")
    written_tables = get_tables_written_by(
        staff, lambda: ingest.refresh_source(staff, EMPLOYEE, extract)
    )
    assert written_tables == {"employee_base", "employee_quarantine"}
    report = ingest.refresh_source(staff, EMPLOYEE, extract)
    stored_rows = collect_rows(staff.read("employee_base"))
    check_result("source_refresh", awkward, stored_rows)
    rows_by_run = brute_force.group_rows(stored_rows, "_etl_run_id")
    assert collect_by_key(report, "_etl_run_id", "row_count") == {
        run_id: len(rows_by_run[run_id]) for run_id in ("r1", "r2")
    }
    reasons = collect_by_key(staff.read("employee_quarantine"), "line_id", "_reason")
    assert set(reasons.values()) == {
        "missing employee_id",
        "unreadable hire_date",
        "unreadable salary",
    }


def test_append_skips_already_ingested_batches(staff, data, awkward):
    extract = data.read("employee_extract")
    ingest.append_source(staff, EMPLOYEE, extract.filter("run_id = 'r1'"))
    report = collect_rows(ingest.append_source(staff, EMPLOYEE, extract))
    reported_keys = [(row["_etl_run_id"], row["employee_id"]) for row in report]
    assert reported_keys and reported_keys == sorted(reported_keys)
    check_result(
        "source_append", awkward, collect_rows(staff.namespace.table("employee_base"))
    )


def test_mirror_syncs_from_ingest_change_feed(staff, data):
    snapshot = staff.read("employee_base")
    feeds.create_mirror(staff, EMPLOYEE)
    for job in (ingest.append_source, ingest.refresh_source):
        job(staff, EMPLOYEE, data.read("employee_extract"), audit=True)
    feed = staff.read("employee_source_feed")
    assert feed_continuity_check(EMPLOYEE, snapshot, feed).isEmpty()
    feeds.apply_source_feed(staff, EMPLOYEE, feed)
    assert_same_rows(
        staff.namespace.table("employee_mirror"),
        read_hot_layer(staff.snapshot(), EMPLOYEE).mirror(),
    )


def test_bridge_rerun_writes_nothing_and_reports_no_backlog(staff, awkward):
    written_tables = get_tables_written_by(
        staff, lambda: bridge.run_bridge(staff, EMPLOYEE, RUN_TIME, audit=True)
    )
    assert written_tables == {"employee_app_changes", "employee_bridge_feed"}
    version = staff.snapshot().version
    (status,) = collect_rows(bridge.run_bridge(staff, EMPLOYEE, audit=True))
    assert staff.snapshot().version == version
    assert (
        status["pending_inserts"],
        status["pending_updates"],
        status["latest_bridge_sync"],
    ) == (0, 0, RUN_TIME)


def test_bridge_writes_nothing_when_hot_store_is_empty(spark, staff):
    empty_df = create_dataframe(spark, EMPLOYEE.hot_columns, [])
    assert not get_tables_written_by(
        staff, lambda: bridge.run_bridge(staff, EMPLOYEE, hot=empty_df, audit=True)
    )


def test_extract_saves_watermark_and_rejects_null_timestamp(spark, staff):
    bridge.extract_new_edits(staff, EMPLOYEE)
    assert collect_rows(staff.read("employee_new_edits_mark")) == [{"mark": at(2)}]
    null_timestamp_df = create_dataframe(
        spark,
        EMPLOYEE.hot_columns,
        [{"employee_id": "e", "is_new": False, "is_deleted": False}],
    )
    with pytest.raises(PySparkException, match="updated_at must not be null"):
        bridge.extract_new_edits(staff, EMPLOYEE, null_timestamp_df)


def test_applies_growing_log_exactly_once_and_records_rejections(staff, data, awkward):
    for requests in (data.requests().filter("seq < 0"), data.requests()):
        assert "employee_base" not in get_tables_written_by(
            staff, lambda: actions.apply_requests(staff, EMPLOYEE, requests)
        )
    assert not get_tables_written_by(
        staff, lambda: actions.apply_requests(staff, EMPLOYEE, data.requests())
    )
    check_result("replay_actions", awkward, collect_rows(staff.read("employee_write")))
    rejected_df = (
        staff.read("employee_refused_requests")
        .filter("reason IS NOT NULL")
        .select("seq", "outcome")
    )
    assert_same_rows(
        rejected_df,
        [
            row
            for row in brute_force.action_outcomes(awkward)
            if row["outcome"] not in ACCEPTED_OUTCOMES
        ],
    )


def test_invalid_requests_are_quarantined_with_their_raw_body(staff, data, awkward):
    actions.validate_and_quarantine_requests(staff, EMPLOYEE, data.requests())
    expected = [
        row
        for row in brute_force.action_outcomes(awkward)
        if row["outcome"] == "invalid"
    ]
    assert_same_rows(
        staff.read("employee_invalid_requests").select("seq", "body"), expected
    )


def test_every_get_request_is_answered_or_recorded_as_unanswered(staff, data, awkward):
    answered_df = actions.process_get_requests(staff, EMPLOYEE, data.requests()).select(
        "seq"
    )
    unanswered_df = staff.read("employee_unanswered_gets").select("seq")
    assert_same_rows(
        answered_df.union(unanswered_df),
        awkward.sql("SELECT DISTINCT seq FROM action_requests WHERE op = 'get'"),
    )


def test_bulk_edit_is_idempotent_and_rejects_invalid_edits(staff, awkward):
    salary_raise_args = (
        "status = 'active' AND NOT is_high_risk",
        {"salary": "round(salary * 1.03, 2)"},
        "bulk-raise",
        RUN_TIME,
    )
    first_rejections, retry_rejections = (
        collect_rows(actions.bulk_edit(staff, EMPLOYEE, "spring", *salary_raise_args))
        for _ in range(2)
    )
    assert (
        first_rejections == retry_rejections
        and first_rejections
        and all(
            json.loads(row["refused_values"])["salary"] < 0 for row in first_rejections
        )
    )
    check_result(
        "bulk_edit_by_filter", awkward, collect_rows(staff.read("employee_write"))
    )
    rejected_df = actions.bulk_edit(
        staff, EMPLOYEE, "autumn", "true", {"status": "'retired'"}, "someone"
    )
    assert {row["error"] for row in collect_rows(rejected_df)} == {"status"}
    with pytest.raises(DeclarationError):
        actions.bulk_edit(
            staff, EMPLOYEE, "rename", "true", {"first_name": "'X'"}, "someone"
        )


@pytest.mark.parametrize("serial", [False, True])
def test_committed_batches_update_both_stores_atomically(
    workforce, data, awkward, serial
):
    version = workforce.snapshot().version
    verdicts = actions.apply_batches(
        workforce, data.requests(), EMPLOYEE, ASSIGNMENT, PROJECT, serial
    )
    assert workforce.snapshot().version == version + 1
    assert_same_rows(
        workforce.read("employee_rejected_batches"),
        verdicts.filter("verdict != 'committed'"),
    )

    service = Service(awkward)
    verdict_by_batch = collect_by_key(verdicts, "batch_id", "verdict")
    for requests in brute_force.batches_in_order(awkward):
        service.run_batch(
            requests, keep=verdict_by_batch[requests[0]["batch_id"]] == "committed"
        )
    assert_same_rows(workforce.read("employee_write"), list(service.employees.values()))
    assert_same_rows(workforce.read("assignment_write"), list(service.links.values()))


def test_cycle_rerun_recovers_from_failure_in_last_stage(
    staff, data, awkward, monkeypatch
):
    inputs = (staff, EMPLOYEE, data.requests(), data.read("employee_extract"), RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cycle, "run_bridge", lambda *_: 1 / 0)
        cycle.run_cycle(*inputs)
    cycle.run_cycle(*inputs)
    check_result("replay_actions", awkward, collect_rows(staff.read("employee_write")))
    published_df = staff.namespace.table(setup.register_keyed_view(staff, EMPLOYEE))
    check_result("object_layer_cycle", awkward, collect_rows(published_df))


def test_cascading_delete_is_idempotent(spark, sample):
    warehouse = Dataset(spark, str(sample)).trial_warehouse(
        *EMPLOYEE_TABLES, *LINK_TABLES
    )

    def run_cascades():
        cascade.cascade_to_descendants(
            warehouse, PROJECT, "parent_project_id", ASSIGNMENT
        )
        cascade.cascade_to_links(warehouse, ASSIGNMENT, (EMPLOYEE, PROJECT))

    assert get_tables_written_by(warehouse, run_cascades) == {
        "project_write",
        "assignment_write",
        "project_cascades",
    }
    assert not get_tables_written_by(warehouse, run_cascades)


def test_purge_archives_removed_edits_and_preserves_overlay(spark, sample):
    warehouse = Dataset(spark, str(sample)).trial_warehouse(*EMPLOYEE_TABLES)
    (first_report,), (second_report,) = (
        collect_rows(upkeep.purge_edits(warehouse, EMPLOYEE)) for _ in range(2)
    )
    assert (
        first_report["rows_before"]
        > first_report["rows_after"]
        == second_report["rows_before"]
        == second_report["rows_after"]
    )
    retained_df = warehouse.read("employee_write")
    archived_df = warehouse.read("employee_purged_edits")
    assert_same_rows(retained_df.union(archived_df), sample["employee_write"])
    check_result(
        "overlay_view",
        sample,
        collect_rows(overlay(read_hot_layer(warehouse.snapshot(), EMPLOYEE))),
    )


def test_drop_all_edits_truncates_both_stores_atomically(staff, awkward):
    version = staff.snapshot().version
    dropped_counts = collect_by_key(
        upkeep.drop_all_edits(staff, EMPLOYEE), "table_name", "dropped_rows"
    )
    assert dropped_counts == {
        table: len(awkward[table]) for table in EMPLOYEE_TABLES[1:]
    }
    assert staff.snapshot().version == version + 1
    assert dict(staff.namespace.table("employee_write").dtypes) == EMPLOYEE.hot_columns
    assert collect_rows(bridge.run_bridge(staff, EMPLOYEE))[0]["write_rows"] == 0


def test_rebuild_archives_unrecovered_edits_and_bridge_preserves_durable_values(
    staff, awkward
):
    comparison_df = upkeep.rebuild_hot_store(staff, EMPLOYEE)
    intact_df = comparison_df.filter("recovery = 'intact'").select(
        "employee_id", "rebuilt.*"
    )
    assert_same_rows(
        intact_df.union(staff.read("employee_unrecovered_edits").drop("recovery")),
        awkward["employee_write"],
    )
    bridge.run_bridge(staff, EMPLOYEE)
    assert_same_rows(
        staff.read("employee_app_changes").select(*EMPLOYEE.edit_columns),
        awkward["employee_app_changes"],
    )


@pytest.mark.parametrize(
    "change",
    [
        SchemaChange(drop=("project_id",)),
        SchemaChange(drop=("colour",)),
        SchemaChange(rename={"budget": "spent"}),
        SchemaChange(widen={"budget": "decimal(14,4)"}),
        SchemaChange(widen={"budget": "double"}),
        SchemaChange(widen={"progress": "int"}),
    ],
)
def test_rejects_lossy_migration(warehouse, change):
    with pytest.raises(DeclarationError):
        upkeep.migrate_edit_stores(warehouse, PROJECT, change)


def test_migration_is_idempotent(workforce):
    def migrate():
        upkeep.migrate_edit_stores(workforce, PROJECT, PROJECT_SCHEMA_CHANGE)

    assert get_tables_written_by(workforce, migrate) == {
        "project_write",
        "project_dropped_overrides",
    }
    assert not get_tables_written_by(workforce, migrate)


def test_history_and_audit_trail_are_unaffected_by_later_bridge_run(
    staff, data, awkward
):
    source_feed = data.read("employee_base_feed")
    edit_feed = data.read("employee_write_feed")
    publish.write_history(staff, EMPLOYEE, source_feed.limit(0), edit_feed.limit(0))
    publish.write_audit_trail(staff, EMPLOYEE, edit_feed.filter("is_deleted"))
    bridge.run_bridge(staff, EMPLOYEE)
    check_result(
        "gold_history",
        awkward,
        collect_rows(publish.write_history(staff, EMPLOYEE, source_feed, edit_feed)),
    )
    check_result(
        "edit_audit_trail",
        awkward,
        collect_rows(publish.write_audit_trail(staff, EMPLOYEE, edit_feed)),
    )


def test_types_are_materialized_independently_and_only_if_all_are_valid(data):
    warehouse = data.trial_warehouse(
        *EMPLOYEE_TABLES, "project_sync", "project_app_changes"
    )
    invalid_spec = replace(
        PROJECT,
        properties=(
            *PROJECT.properties,
            Property("age", "int", "computed", "born + 1"),
        ),
    )
    with pytest.raises(DeclarationError):
        publish.materialize_types(warehouse, [EMPLOYEE, invalid_spec])
    assert "employee_reconciled" not in warehouse.snapshot()
    publish.materialize_gold(
        warehouse, EMPLOYEE, {"directory": ("employee_id", "status")}
    )
    assert warehouse.read("employee_reconciled_directory").columns == [
        "employee_id",
        "status",
    ]
    assert get_tables_written_by(
        warehouse, lambda: publish.materialize_types(warehouse, [PROJECT])
    ) == {"project_reconciled"}
