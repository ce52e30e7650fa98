"""Tests that the write paths avoid redundant reads and still handle null, duplicate and hot keys correctly."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT
from emenda.operators.feeds import presence_as_of, presence_changes
from emenda.operators.graph_writes import link_outcomes_with_cascades
from emenda.operators.outcomes import action_outcomes
from emenda.plans.staging import stage
from emenda.queries.dataset import FILE_SCHEMAS, Dataset
from emenda.sources.folders import Folder
from emenda.sources.schemas import stream_files
from emenda.streaming.requests import stream_actions, stream_live_overlay
from tests.support.expected import check_result
from tests.support.tables import (
    Tables,
    create_arrow_table,
    assert_same_rows,
    at,
    collect_by_key,
    create_dataframe,
    collect_rows,
)

LINKED_TABLES = (
    "employee_base",
    "employee_write",
    "department_sync",
    "department_write",
)
ALL_ACTIONS = EMPLOYEE.actions() + EMPLOYEE.link_actions()


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is staged or written during the test."""
    dfs, original_write = [], Folder.write

    def record_write(folder, df, *args, **kwargs):
        dfs.append(df)
        return original_write(folder, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", record_write)
    return dfs


def count_dataframes_reading(source_df: DataFrame, dfs: list[DataFrame]) -> int:
    return sum(
        not set(source_df.inputFiles()).isdisjoint(df.inputFiles()) for df in dfs
    )


def evaluate_graph_requests(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes of the employee requests and of the assignment requests."""
    links, employees, projects = map(dataset.immediate, (ASSIGNMENT, EMPLOYEE, PROJECT))
    outcomes_df = stage(action_outcomes(employees, dataset.requests()))
    return outcomes_df, link_outcomes_with_cascades(
        links, dataset.requests(), employees, outcomes_df, projects
    )


def test_live_overlay_reads_each_batch_once_per_side(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    inputs = ("action_requests", "employee_base_feed")
    warehouse = dataset.trial_warehouse("employee_base", "employee_write")
    query = stream_live_overlay(warehouse, EMPLOYEE, *map(dataset.stream, inputs))
    query.awaitTermination()
    # Spark counts an input row each time it is read.
    assert sum(batch.numInputRows for batch in query.recentProgress) == 2 * sum(
        len(awkward[name]) for name in inputs
    )
    check_result(
        "stream_live_overlay",
        awkward,
        collect_rows(warehouse.namespace.table("employee_live_overlay")),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_presence_as_of_handles_null_duplicate_and_hot_keys_without_rescanning_requests(
    spark, tmp_path
):
    changes = [
        ("hot", 10, "insert"),
        ("hot", 40, "delete"),
        ("gone", 5, "delete"),
        (None, 1, "insert"),
    ]
    changes += [("unasked", 2, "insert"), ("unchanged", 3, "update_preimage")]
    feed = [
        {
            "employee_id": key,
            "_commit_version": minute,
            "_commit_timestamp": at(minute),
            "_change_type": change_type,
        }
        for key, minute, change_type in changes
    ]
    lookups = [("hot", at(minute)) for minute in range(60)]
    lookups += [
        ("gone", at(4)),
        ("gone", at(5)),
        ("gone", None),
        ("unchanged", at(9)),
        (None, at(9)),
    ]
    requests = [{"employee_id": key, "ts": ts} for key, ts in lookups]
    dataset = Dataset(
        spark,
        str(
            Tables.write(
                tmp_path,
                {"action_requests": requests * 2, "employee_base_feed": feed * 2},
            )
        ),
    )

    presence_df = presence_as_of(
        EMPLOYEE,
        dataset.requests(),
        presence_changes(EMPLOYEE, dataset.read("employee_base_feed")),
    )
    expected = [
        {"employee_id": "hot", "ts": at(minute), "in_source": minute < 40}
        for minute in range(10, 60)
    ]
    assert_same_rows(
        presence_df,
        [*expected, {"employee_id": "gone", "ts": at(5), "in_source": False}],
    )
    assert set(presence_df.inputFiles()).isdisjoint(dataset.requests().inputFiles())
    empty_changes_df = presence_changes(
        EMPLOYEE, dataset.read("employee_base_feed").limit(0)
    )
    assert presence_as_of(EMPLOYEE, dataset.requests(), empty_changes_df).isEmpty()


def test_cascades_and_link_requests_share_one_scan_of_links_and_object_outcomes(
    spark, awkward, written
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    dataset = Dataset(session, str(awkward))
    employee_outcomes_df, link_outcomes_df = evaluate_graph_requests(dataset)
    assert (
        count_dataframes_reading(employee_outcomes_df, [*written, link_outcomes_df])
        == 1
    )
    assert count_dataframes_reading(dataset.read("assignment_base"), written) == 0
    assert any(row.op == "cascade" for row in link_outcomes_df.collect())
    final_plan = (
        link_outcomes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("assignment_base.parquet") == 1


@pytest.mark.usefixtures("tiny_slices")
def test_delete_cascades_once_per_visible_link_with_null_duplicate_and_hot_keys(
    spark, tmp_path
):
    actions = [
        ("link", "a", "stored"),
        ("link", "a", None),
        ("link", None, "new"),
        ("delete", None, None),
    ]
    actions += [("unlink", "a", "new"), ("link", "a", "new")] * 15 + [
        ("delete", "a", None),
        ("delete", "a", None),
    ]
    actions += [("link", "a", "late")]
    requests = [
        {
            "seq": seq,
            "ts": at(seq),
            "op": op,
            "employee_id": employee,
            "project_id": project,
            "body": "{}",
        }
        for seq, (op, employee, project) in enumerate(actions)
    ]
    pairs = [
        ("a", "stored"),
        ("a", "hidden"),
        ("a", None),
        (None, "stored"),
        ("b", "stored"),
    ]
    tombstone = {
        "employee_id": "a",
        "project_id": "hidden",
        "is_new": False,
        "is_deleted": True,
        "tier": "hot",
    }
    tables = {
        "action_requests": requests * 2,
        "employee_base": [{"employee_id": key} for key in "aab"],
        "project_sync": [
            {"project_id": key} for key in ("stored", "hidden", "new", "late")
        ],
        "assignment_base": [dict(zip(ASSIGNMENT.keys, pair)) for pair in pairs * 2],
        "assignment_edits": [tombstone],
    }
    _, link_outcomes_df = evaluate_graph_requests(
        Dataset(spark, str(Tables.write(tmp_path, tables)))
    )
    cascades_df = link_outcomes_df.filter("op = 'cascade'").select(
        "seq", *ASSIGNMENT.keys, "outcome"
    )
    assert sorted(cascades_df.collect()) == [
        (34, "a", "new", "deleted"),
        (34, "a", "stored", "deleted"),
    ]


def test_batch_with_links_stages_requests_and_target_keys_once(spark, awkward, written):
    dataset = Dataset(spark, str(awkward))
    warehouse = dataset.trial_warehouse(*LINKED_TABLES)
    request_stream = dataset.stream("action_requests")
    stream_actions(
        warehouse, EMPLOYEE, request_stream, [DEPARTMENT], actions=ALL_ACTIONS
    ).awaitTermination()
    assert (
        sum("_verb" in df.columns and "_state" not in df.columns for df in written) == 1
    )
    assert sum(df.columns == DEPARTMENT.keys for df in written) == 1


@pytest.mark.usefixtures("tiny_slices")
def test_reevaluated_request_keeps_its_target_with_null_duplicate_and_hot_keys(
    spark, tmp_path
):
    tables = {
        "employee_base": [{"employee_id": key} for key in ("a", "a", None)],
        "departments": [
            {"department_id": key, "is_deleted": key == "opens"}
            for key in ("closes", "opens")
        ],
    }
    warehouse = Dataset(spark, str(Tables.write(tmp_path, tables))).trial_warehouse(
        *LINKED_TABLES
    )
    (tmp_path / "log").mkdir()

    def make_transfer(seq, key, department):
        return seq, "set_department", key, f'{{"departmentId": "{department}"}}'

    def run_batch(*requests):
        rows = [
            {"seq": seq, "ts": at(seq), "op": op, "employee_id": key, "body": body}
            for seq, op, key, body in requests
        ]
        pq.write_table(
            create_arrow_table(FILE_SCHEMAS["action_requests"], rows * 2),
            tmp_path / "log" / f"{requests[0][0]}.parquet",
        )
        request_stream = stream_files(
            spark, str(tmp_path / "log"), FILE_SCHEMAS["action_requests"]
        )
        stream_actions(
            warehouse, EMPLOYEE, request_stream, [DEPARTMENT], actions=ALL_ACTIONS
        ).awaitTermination()

    run_batch(
        *[make_transfer(seq, "a", "closes") for seq in range(10, 40)],
        make_transfer(40, "a", "opens"),
        make_transfer(41, "app-b", "closes"),
    )
    with warehouse.commit() as commit:
        tombstone = {
            "department_id": "closes",
            "is_new": False,
            "is_deleted": True,
            "updated_at": at(42),
        }
        commit.replace(
            "department_write",
            create_dataframe(spark, DEPARTMENT.hot_columns, [tombstone]),
            DEPARTMENT.keys,
        )
    # Synthetic test data, not a real person.
    create_body = '{"firstName": "Kim", "department": "Lab", "hireDate": "2020-01-01"}'
    late_requests = [
        make_transfer(1, "a", "closes"),
        make_transfer(2, "a", "opens"),
        (3, "create", "app-b", create_body),
    ]
    run_batch(
        *late_requests,
        (50, "create", "app-c", create_body),
        make_transfer(51, None, "opens"),
        (52, "set_department", "a", None),
    )

    rejections = collect_by_key(
        warehouse.read("employee_refused_requests"), "seq", "outcome"
    )
    assert rejections == {1: "not_found", 40: "not_found", 51: "invalid", 52: "invalid"}
    department_by_employee = collect_by_key(
        warehouse.read("employee_write"), "employee_id", "department_id"
    )
    assert department_by_employee == {"a": "closes", "app-b": "closes", "app-c": None}
