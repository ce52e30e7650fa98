"""Tests that each stream matches its batch result regardless of row order, batch boundaries, duplicates or crashes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emenda.jobs.actions import bulk_edit
from emenda.jobs.tables import read_hot_layer
from emenda.jobs.upkeep import drop_all_edits
from emenda.model.spec import ObjectType
from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT
from emenda.operators.reconcile import ORIGIN, overlay
from emenda.plans.timeline import SLICE_ROWS_SETTING
from emenda.queries.dataset import FILE_SCHEMAS, Dataset
from emenda.sources.schemas import stream_files
from emenda.sources.warehouse import Warehouse
from emenda.streaming.edits import stream_bridge, stream_flag_alerts
from emenda.streaming.gold import refresh_gold, stream_gold
from emenda.streaming.requests import (
    stream_actions,
    stream_live_overlay,
    stream_request_rates,
)
from emenda.streaming.runner import start_stream
from emenda.streaming.source import stream_ingest, stream_mirror
from tests.support import brute_force
from tests.support.expected import check_result
from tests.support.service import ACCEPTED_OUTCOMES
from tests.support.tables import (
    Tables,
    create_arrow_table,
    assert_same_rows,
    at,
    collect_by_key,
    collect_rows,
)

EMPLOYEE_TABLES = ("employee_base", "employee_write", "employee_app_changes")
LINK_TABLES = ("assignment_base", "assignment_write", "project_sync", "project_write")


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    inputs: tuple[str, ...]
    results: dict[str, str]
    spec: ObjectType = EMPLOYEE


# ``results`` maps each relation the stream maintains to the query that defines its expected contents.
CASES = {
    "live_overlay": StreamCase(
        stream_live_overlay,
        ("action_requests", "employee_base_feed"),
        {
            "employee_live_overlay": "stream_live_overlay",
            "employee_mirror": "stream_mirror",
        },
    ),
    "links": StreamCase(
        partial(stream_actions, targets=(EMPLOYEE, PROJECT)),
        ("action_requests",),
        {},
        ASSIGNMENT,
    ),
    "actions": StreamCase(
        stream_actions,
        ("action_requests",),
        {
            "employee_action_results": "stream_actions",
            "employee_write": "replay_actions",
        },
    ),
    "departments": StreamCase(
        partial(stream_actions, targets=[DEPARTMENT], actions=EMPLOYEE.link_actions()),
        ("action_requests",),
        {"employee_write": "set_department_links"},
    ),
    "alerts": StreamCase(
        partial(stream_flag_alerts, flag="is_high_risk", inputs=["salary"]),
        ("employee_write_feed",),
        {"employee_is_high_risk_alerts": "stream_high_risk_alerts"},
    ),
    "gold": StreamCase(
        stream_gold,
        ("employee_base_feed", "employee_write_feed"),
        {"employee_live_gold": "stream_gold"},
    ),
    "mirror": StreamCase(
        stream_mirror, ("employee_base_feed",), {"employee_mirror": "stream_mirror"}
    ),
    "bridge": StreamCase(
        stream_bridge,
        ("employee_write_feed",),
        {"employee_app_changes": "stream_bridge"},
    ),
    "ingest": StreamCase(
        stream_ingest,
        ("employee_extract",),
        {"employee_ingested": "stream_ingest", "employee_base": "source_append"},
    ),
    "rates": StreamCase(
        stream_request_rates,
        ("action_requests",),
        {"employee_request_rates": "stream_request_rates"},
    ),
}


class CrashAfterCommit(Warehouse):
    """Simulate a crash after a batch is committed but before the catalog or the stream checkpoint is updated."""

    armed = False

    def _expose(self, tables):
        if self.armed:
            raise RuntimeError("stopped for the test")
        super()._expose(tables)


def run_disorderly(spark, tables, case: StreamCase, folder) -> Warehouse:
    """Stream shuffled inputs in three overlapping parts, restarting for each and crashing during the second."""
    required_tables = EMPLOYEE_TABLES + (
        LINK_TABLES if case.spec.is_link else ("department_sync", "department_write")
    )
    warehouse = Dataset(spark, str(tables)).trial_warehouse(*required_tables)
    warehouse_args = (
        spark,
        warehouse.namespace.catalog,
        warehouse.namespace.schema,
        warehouse.root.path,
    )
    for part in range(3):
        for name in case.inputs:
            rows = Random(1).sample(tables[name], len(tables[name]))
            (folder / name).mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(FILE_SCHEMAS[name], rows[part::3] + rows[:20]),
                folder / name / f"{part}.parquet",
            )
        streams = [
            stream_files(spark, str(folder / name), FILE_SCHEMAS[name])
            for name in case.inputs
        ]
        if part == 1:
            failing_warehouse = CrashAfterCommit(*warehouse_args)
            failing_warehouse.armed = True
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                case.start(
                    failing_warehouse, case.spec, *streams, every=None
                ).awaitTermination()
            warehouse = Warehouse(*warehouse_args)
        else:
            case.start(warehouse, case.spec, *streams, every=None).awaitTermination()
    return warehouse


@pytest.fixture(scope="module")
def finished(spark, awkward, tmp_path_factory):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "60")
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                run_disorderly, session, awkward, case, tmp_path_factory.mktemp(name)
            )
            for name, case in CASES.items()
        }
    return futures


@pytest.mark.parametrize(
    ("name", "relation"),
    [(name, relation) for name in CASES for relation in CASES[name].results],
)
def test_out_of_order_stream_matches_batch_result(finished, awkward, name, relation):
    result_df = finished[name].result().namespace.table(relation)
    check_result(CASES[name].results[relation], awkward, collect_rows(result_df))


def test_out_of_order_link_stream_matches_batch_result(finished, awkward):
    layer = read_hot_layer(finished["links"].result().snapshot(), ASSIGNMENT)
    check_result("replay_link_actions", awkward, collect_rows(layer.edits))
    check_result(
        "stream_link_actions",
        awkward,
        collect_rows(overlay(layer, f"{ORIGIN} AS link_origin")),
    )


@pytest.mark.parametrize(
    ("name", "outcomes"),
    [
        ("actions", brute_force.action_outcomes),
        ("links", brute_force.link_action_outcomes),
    ],
)
def test_rejections_are_corrected_after_late_requests(
    finished, awkward, name, outcomes
):
    rejected_df = (
        finished[name].result().read(CASES[name].spec.table("refused_requests"))
    )
    assert rejected_df.filter("reason IS NULL").isEmpty()
    expected = [
        row for row in outcomes(awkward) if row["outcome"] not in ACCEPTED_OUTCOMES
    ]
    assert_same_rows(rejected_df.select("seq", "outcome"), expected)


def test_bridge_writes_nothing_for_empty_batch_with_default_trigger(
    spark, awkward, tmp_path
):
    warehouse = Dataset(spark, str(awkward)).trial_warehouse("employee_app_changes")
    initial_version = warehouse.snapshot().version
    pq.write_table(
        create_arrow_table(FILE_SCHEMAS["employee_write_feed"], []),
        tmp_path / "nothing.parquet",
    )
    query = stream_bridge(
        warehouse,
        EMPLOYEE,
        stream_files(spark, str(tmp_path), FILE_SCHEMAS["employee_write_feed"]),
    )
    while query.lastProgress is None:
        query.awaitTermination(0.2)
    assert query.isActive
    query.stop()
    assert warehouse.snapshot().version == initial_version


def test_bridge_ignores_rows_pulled_before_drop_all_edits(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    warehouse = dataset.trial_warehouse(*EMPLOYEE_TABLES)
    dropped_at = at(38_000)
    drop_all_edits(warehouse, EMPLOYEE, dropped_at)
    stream_bridge(
        warehouse, EMPLOYEE, dataset.stream("employee_write_feed"), every=None
    ).awaitTermination()
    expected_keys = {
        row["employee_id"]
        for row in awkward["employee_write_feed"]
        if row["pulled_at"] > dropped_at
    }
    sync_times = collect_by_key(
        warehouse.read("employee_app_changes"), "employee_id", "synced_at"
    )
    assert sync_times.keys() == expected_keys and min(sync_times.values()) > dropped_at


def test_incremental_refresh_records_progress_and_is_idempotent(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    warehouse = dataset.trial_warehouse(*EMPLOYEE_TABLES)
    feeds = dataset.stream("employee_base_feed"), dataset.stream("employee_write_feed")
    assert not refresh_gold(warehouse, EMPLOYEE, *feeds).isEmpty()
    (progress,) = collect_rows(warehouse.read("employee_live_gold_progress"))
    assert progress["commit_version"] == max(
        row["_commit_version"] for row in awkward["employee_base_feed"]
    )
    assert progress["pulled_at"] == max(
        row["pulled_at"] for row in awkward["employee_write_feed"]
    )

    version = warehouse.snapshot().version
    assert refresh_gold(warehouse, EMPLOYEE, *feeds).isEmpty()
    assert warehouse.snapshot().version == version


def test_incremental_refresh_returns_net_changes_across_batches(spark, tmp_path):
    tables = Tables.write(
        tmp_path,
        {"employee_base": [{"employee_id": key, "salary": 100} for key in "ab"]},
    )
    (tmp_path / "pulled").mkdir()
    for batch_id, salaries in enumerate([{"a": 200, "b": 200}, {"a": None, "b": 300}]):
        metadata = {
            "is_new": False,
            "is_deleted": False,
            "updated_at": at(batch_id),
            "pulled_at": at(batch_id),
        }
        rows = [
            metadata | {"employee_id": key, "salary": salary}
            for key, salary in salaries.items()
        ]
        pq.write_table(
            create_arrow_table(FILE_SCHEMAS["employee_write_feed"], rows),
            tmp_path / "pulled" / f"{batch_id}.parquet",
        )
    dataset = Dataset(spark, str(tables))
    edit_stream = stream_files(
        spark,
        str(tmp_path / "pulled"),
        FILE_SCHEMAS["employee_write_feed"],
        files_per_batch=1,
    )
    changes_df = refresh_gold(
        dataset.trial_warehouse(*EMPLOYEE_TABLES),
        EMPLOYEE,
        dataset.stream("employee_base_feed"),
        edit_stream,
    )
    assert changes_df.select("change_type", "employee_id", "salary").collect() == [
        ("update", "b", 300)
    ]


def test_late_request_preserves_writes_from_other_jobs(spark, tmp_path):
    tables = Tables.write(
        tmp_path, {"employee_base": [{"employee_id": key} for key in "abc"]}
    )
    warehouse = Dataset(spark, str(tables)).trial_warehouse(*EMPLOYEE_TABLES)
    (tmp_path / "log").mkdir()

    def run_batch(*edits):
        rows = [
            {"seq": seq, "ts": at(seq), "op": "edit", "employee_id": key, "body": body}
            for seq, key, body in edits
        ]
        pq.write_table(
            create_arrow_table(FILE_SCHEMAS["action_requests"], rows),
            tmp_path / "log" / f"{edits[0][0]}.parquet",
        )
        request_stream = stream_files(
            spark, str(tmp_path / "log"), FILE_SCHEMAS["action_requests"]
        )
        stream_actions(warehouse, EMPLOYEE, request_stream).awaitTermination()

    run_batch(*[(50 + n, key, '{"salary": 100}') for n, key in enumerate("abc")])
    bulk_edit(warehouse, EMPLOYEE, "raise", "true", {"salary": "200"}, "bulk", at(60))
    run_batch((70, "b", '{"status": "active"}'), (71, "c", '{"salary": 300}'))
    run_batch(*[(30 + n, key, '{"status": "on_leave"}') for n, key in enumerate("abc")])
    result_df = warehouse.read("employee_write").select(
        "employee_id", "salary", "status", "updated_at"
    )
    expected = [
        ("a", 200, "on_leave", at(60)),
        ("b", 200, "active", at(70)),
        ("c", 300, "on_leave", at(71)),
    ]
    assert sorted(tuple(row.values()) for row in collect_rows(result_df)) == expected


def test_small_batch_uses_aqe_and_reads_stored_rows_without_shuffle(
    spark, awkward, capsys
):
    dataset = Dataset(spark, str(awkward))

    def explain_read(commit, batch_df):
        keys_df = batch_df.select("employee_id").distinct()
        keys_df.join(
            commit.before.read("employee_write", only=keys_df), "employee_id", "left"
        ).explain()

    warehouse = dataset.trial_warehouse("employee_write")
    start_stream(
        warehouse, "probe", dataset.stream("action_requests"), explain_read, every=None
    ).awaitTermination()
    plan = capsys.readouterr().out
    assert "AdaptiveSparkPlan" in plan and "LeftSemi, BuildRight" in plan
