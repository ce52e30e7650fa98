"""Compare set-based request replay with the sequential reference service. All requests are synthetic."""

import json
from itertools import product

import pytest

from emenda.model.workforce import ASSIGNMENT, EMPLOYEE, PROJECT
from emenda.operators import batches
from emenda.operators.actions import apply_actions
from emenda.operators.layer import Layer
from emenda.operators.reconcile import overlay_with_nulls
from emenda.plans.staging import stage
from emenda.queries.dataset import Dataset
from emenda.sources.schemas import request_columns
from tests.support import brute_force
from tests.support.expected import QUERIES
from tests.support.service import LINK_OPS, OBJECT_OPS
from tests.support.tables import (
    Tables,
    assert_same_rows,
    at,
    create_dataframe,
    collect_rows,
)

# (exists in the source, the stored row's (is_new, is_deleted) flags or None if there is no stored row)
INITIAL_STATES = list(product([False, True], [None, *product([False, True], repeat=2)]))


def body(seq: int) -> str:
    fields = {
        "firstName": "Ada",
        "department": "Lab",
        "hireDate": "2024-01-01",
        "salary": seq,
        "role": f"role {seq}",
    }
    return json.dumps(fields | {"property": "salary"})


def generate_all_histories(ops, length) -> dict[str, list[dict]]:
    """Generate one employee or employee link for each initial state and each sequence of ``length`` operations."""
    uses_link_ops = ops == LINK_OPS
    source_table, edit_table = (
        ("assignment_base", "assignment_edits")
        if uses_link_ops
        else ("employee_base", "employee_write")
    )
    tables = {
        "employee_base": [],
        source_table: [],
        edit_table: [],
        "action_requests": [],
        "project_sync": [{"project_id": "p"}],
    }
    for case_id, ((in_source, flags), history) in enumerate(
        product(INITIAL_STATES, product(ops, repeat=length))
    ):
        key = {"employee_id": f"app-{case_id}", "project_id": "p"}
        if uses_link_ops:
            tables["employee_base"].append(key)
        if in_source:
            tables[source_table].append(key)
        if flags:
            stored_edit = {
                "role": "old",
                "status": "on_leave",
                "updated_at": at(-1),
                "tier": "hot",
            }
            tables[edit_table].append(
                key | stored_edit | {"is_new": flags[0], "is_deleted": flags[1]}
            )
        for op in history:
            seq = len(tables["action_requests"])
            payload = '{"property": "role"}' if op == "revert_link" else body(seq)
            tables["action_requests"].append(
                key | {"seq": seq, "ts": at(-seq), "op": op, "body": payload}
            )
    return tables


@pytest.mark.parametrize(
    ("ops", "names"),
    [
        (OBJECT_OPS, ["action_outcomes", "replay_actions"]),
        (LINK_OPS, ["link_action_outcomes", "replay_link_actions"]),
    ],
    ids=["objects", "links"],
)
def test_replay_matches_reference_for_all_five_request_histories(
    spark, tmp_path, ops, names
):
    tables = Tables.write(tmp_path, generate_all_histories(ops, 5))
    for name in names:
        assert_same_rows(
            QUERIES[name](spark, str(tables)), getattr(brute_force, name)(tables)
        )


@pytest.mark.parametrize(
    ("spec", "ends", "expected"),
    [
        (EMPLOYEE, (), brute_force.replay_actions),
        (ASSIGNMENT, (EMPLOYEE, PROJECT), brute_force.replay_link_actions),
    ],
    ids=["objects", "links"],
)
def test_incremental_replay_matches_full_replay(spark, awkward, spec, ends, expected):
    data = Dataset(spark, str(awkward))
    layer = data.immediate(spec)
    targets = [data.immediate(endpoint) for endpoint in ends]
    for predicate in ("seq < -2500", "seq >= -2500"):
        edits = apply_actions(layer, data.requests().filter(predicate), targets=targets)
        layer = Layer(spec, layer.source, stage(edits))
    assert_same_rows(layer.edits, expected(awkward))


@pytest.fixture
def lane_runs(monkeypatch):
    """Record the block and step count of each lane executed during serial batch processing."""
    runs = []
    original_run_blocks = batches._run_blocks

    def run_blocks_spy(planned, incoming):
        runs.extend(
            planned.groupBy("block", "lane").count().select("block", "count").collect()
        )
        return original_run_blocks(planned, incoming)

    monkeypatch.setattr(batches, "_run_blocks", run_blocks_spy)
    return runs


def test_contended_links_of_one_employee_are_partitioned_across_lanes(
    spark, tmp_path, tiny_slices, lane_runs
):
    create_payload = json.dumps(
        {"firstName": "A", "department": "B", "hireDate": "2024-01-01"}
    )
    link_steps = [("link", f"p-{n}") for n in range(100)]
    create_and_link_steps = [("create", None), *link_steps]
    steps_by_batch = {
        1: [*create_and_link_steps[:-1], ("delete", None), create_and_link_steps[-1]],
        2: create_and_link_steps,
        3: link_steps[:1],
    }
    requests = [
        {
            "seq": 1000 * batch_id + n,
            "ts": at(n),
            "op": op,
            "project_id": project_id,
            "batch_id": batch_id,
        }
        | {"employee_id": "app-1", "body": create_payload}
        for batch_id in steps_by_batch
        for n, (op, project_id) in enumerate(steps_by_batch[batch_id])
    ]
    projects = [{"project_id": key} for _, key in link_steps]
    tables = Tables.write(
        tmp_path, {"project_sync": projects, "action_requests": requests}
    )
    expected = brute_force.edit_batches_serial(tables)
    assert [row["failed_outcome"] for row in expected] == [
        "not_found",
        None,
        "conflict",
    ]
    assert_same_rows(QUERIES["edit_batches_serial"](spark, str(tables)), expected)
    assert max(step_count for _, step_count in lane_runs) <= 2 * 12


def test_long_chain_of_project_lead_reassignments(spark, tmp_path, tiny_slices):
    """Each project requests the lead released by the previous one, until one request precedes that release."""
    projects = [
        {"project_id": f"p-{n}", "lead_employee_id": f"emp-{n}"} for n in range(1, 50)
    ]
    requests = [
        {
            "seq": 0 if n == 40 else n + 1,
            "ts": at(n),
            "op": "set_lead",
            "body": f'{{"leadEmployeeId": "emp-{n}"}}',
        }
        | project
        for n, project in enumerate(projects)
    ]
    employees = [{"employee_id": f"emp-{n}"} for n in range(50)]
    tables = Tables.write(
        tmp_path,
        {
            "project_sync": projects,
            "employee_base": employees,
            "project_requests": requests,
        },
    )
    expected = list(brute_force.set_project_leads(tables))
    assert [row["outcome"] for row in expected] == [
        "conflict",
        *40 * ["ok"],
        *8 * ["conflict"],
    ]
    assert_same_rows(QUERIES["set_project_leads"](spark, str(tables)), expected)


def test_serial_replay_handles_long_dependency_chain_and_large_batches(
    spark, tmp_path, tiny_slices, lane_runs
):
    """Batch n deletes employee n and edits employee n - 1, so batches alternate between committing and failing."""
    chain = [
        (n, op, key)
        for n in range(1, 40)
        for op, key in (("delete", n), ("edit", n - 1))
    ]
    late_failing_batch = [(100, "delete", key) for key in (*range(2, 80, 2), 1)]
    successful_batch = [(101, "delete", key) for key in range(2, 80, 2)]
    requests = [
        {
            "seq": seq,
            "ts": at(seq),
            "op": op,
            "employee_id": f"emp-{key}",
            "batch_id": batch_id,
            "body": body(seq),
        }
        for seq, (batch_id, op, key) in enumerate(
            [*chain, *late_failing_batch, *successful_batch, (102, "edit", 78)]
        )
    ]
    employees = [{"employee_id": f"emp-{n}"} for n in range(80)]
    tables = Tables.write(
        tmp_path, {"employee_base": employees, "action_requests": requests}
    )
    expected = brute_force.edit_batches_serial(tables)
    assert [row["is_committed"] for row in expected] == [
        n % 2 == 1 for n in range(1, 40)
    ] + [False, True, False]
    assert_same_rows(QUERIES["edit_batches_serial"](spark, str(tables)), expected)
    assert sum(step_count for _, step_count in lane_runs) <= (
        2 + batches.GUESSES
    ) * len(requests)


def test_optimistic_lock_replay_across_slices_with_recurring_versions(
    spark, tmp_path, tiny_slices
):
    requests = [
        {
            "seq": n,
            "ts": at(n * n % 23),
            "op": "edit",
            "employee_id": "hot",
            "expected_updated_at": at(n * 7 % 29),
        }
        for n in range(600)
    ]
    stored_edits = [
        {
            "employee_id": "hot",
            "is_new": False,
            "is_deleted": False,
            "updated_at": at(5),
        }
    ]
    tables = Tables.write(
        tmp_path, {"employee_write": stored_edits, "action_requests": requests}
    )
    expected = list(brute_force.optimistic_lock_replay(tables))
    assert sum(row["accepted"] for row in expected) > 25
    assert_same_rows(QUERIES["optimistic_lock_replay"](spark, str(tables)), expected)


def test_cleared_property_is_null_until_edited_or_reverted(spark):
    source_rows = [
        {"project_id": key, "priority": 1, "lead_employee_id": "emp-1"}
        for key in "abcd"
    ]
    stored_edit = {
        "project_id": "d",
        "null_overrides": ["priority"],
        "is_new": False,
        "is_deleted": False,
    }
    layer = Layer(
        PROJECT,
        create_dataframe(spark, PROJECT.source_columns, source_rows),
        create_dataframe(spark, PROJECT.hot_columns, [stored_edit]),
    )
    steps = [(key, "clear", {"property": "priority"}) for key in "abc"] + [
        ("b", "edit", {"priority": 2}),
        ("c", "revert", {"property": "priority"}),
        ("d", "clear", {"property": "leadEmployeeId"}),
    ]
    requests = [
        {
            "seq": seq,
            "ts": at(seq),
            "project_id": key,
            "op": op,
            "body": json.dumps(payload),
        }
        for seq, (key, op, payload) in enumerate(steps)
    ]
    edits = apply_actions(
        layer, create_dataframe(spark, request_columns(PROJECT), requests)
    )
    projects = collect_rows(overlay_with_nulls(Layer(PROJECT, layer.source, edits)))
    actual = {
        row["project_id"]: (row["priority"], row["lead_employee_id"])
        for row in projects
    }
    assert actual == {
        "a": (None, "emp-1"),
        "b": (2, "emp-1"),
        "c": (1, "emp-1"),
        "d": (None, None),
    }
