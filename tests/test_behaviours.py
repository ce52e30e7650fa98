"""Test the editable layer's guarantees end to end on five different object types. All data is synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from emenda.jobs.actions import apply_requests
from emenda.jobs.bridge import run_bridge
from emenda.jobs.ingest import refresh_source
from emenda.jobs.setup import register_hot_store, register_object
from emenda.jobs.tables import read_hot_layer
from emenda.model.spec import VERBS, ObjectType, Property
from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT
from emenda.operators.reconcile import overlay
from emenda.sources.schemas import extract_columns, request_columns
from emenda.sources.warehouse import Warehouse
from tests.support.tables import at, create_dataframe, collect_rows

STOCK = ObjectType(
    "stock",
    (
        Property("depot", "string", "key"),
        Property("shelf", "int", "key"),
        Property("units", "bigint", "editable", bounds=("0", "1000")),
        Property("labels", "map<string,string>", "editable"),
        Property("is_low", "boolean", "computed", expression="units < 5"),
    ),
)


@dataclass(frozen=True)
class Scenario:
    """Test values for ``prop``: ``old`` initially, ``edited`` from user edits and ``fresh`` from a source refresh."""

    spec: ObjectType
    prop: str
    old: object
    edited: object
    fresh: object
    second_key: object = None

    def key(self, name):
        return dict(zip(self.spec.keys, (name, self.second_key)))


SCENARIOS = {
    "employee": Scenario(EMPLOYEE, "status", "active", "on_leave", "terminated"),
    "department": Scenario(DEPARTMENT, "cost_center", "c-1", "c-2", "c-3"),
    "project": Scenario(PROJECT, "tags", ["a"], [], ["b", None]),
    "assignment": Scenario(ASSIGNMENT, "role", "member", "", "lead", second_key="p-1"),
    "stock": Scenario(STOCK, "units", 7, 0, 9, second_key=3),
}
UPSTREAM_ROW_LABELS = ("changed", "reverted", "deleted", "untouched")


def tell(spark, folder, story: Scenario) -> dict:
    """Run a scenario's edit, bridge, refresh and revert steps and return the results captured at each stage."""
    spec = story.spec
    warehouse = Warehouse(spark, "spark_catalog", f"story_{spec.name}", str(folder))
    ops = {verb: spec.actions(verb)[0].op for verb in VERBS}
    field = spec[story.prop].field
    required_fields = {
        "firstName": "A",
        "department": "B",
        "hireDate": "2024-01-01",
        "projectName": "C",
    }
    body = json.dumps(required_fields | {"property": field, field: story.edited})

    def create_source(value):
        return create_dataframe(
            spark,
            spec.source_columns,
            [story.key(name) | {story.prop: value} for name in UPSTREAM_ROW_LABELS],
        )

    def submit_requests(first_seq, *steps):
        requests = [
            story.key(name) | {"seq": seq, "ts": at(seq), "op": ops[verb], "body": body}
            for seq, (verb, name) in enumerate(steps, first_seq)
        ]
        apply_requests(
            warehouse, spec, create_dataframe(spark, request_columns(spec), requests)
        )

    def collect_values(df):
        return {row[spec.keys[0]]: row[story.prop] for row in collect_rows(df)}

    def read_view_values(suffix):
        return collect_values(warehouse.namespace.table(spec.table(suffix)))

    register_object(warehouse, spec, create_source(story.old))
    register_hot_store(warehouse, spec)
    submit_requests(
        0,
        ("edit", "changed"),
        ("edit", "reverted"),
        ("delete", "deleted"),
        ("create", "app-made"),
    )
    results = {
        "at once": read_view_values("overlay"),
        "before the bridge": read_view_values("gold"),
    }
    run_bridge(warehouse, spec)
    results |= {
        "after the bridge": read_view_values("gold"),
        "source": collect_values(warehouse.read(spec.source_table)),
    }
    batch_metadata = {
        "line_id": 1,
        "run_id": "r",
        "run_mode": "refresh",
        "batch_ts": at(5),
    }
    refreshed_values = {story.prop: story.fresh} | (
        {"labels": '{"a": "b"}'} if spec is STOCK else {}
    )
    to_extract_value = (lambda value: value) if spec.mirrored else str
    extract_rows = [
        batch_metadata
        | {
            k: to_extract_value(v)
            for k, v in (story.key(name) | refreshed_values).items()
        }
        for name in UPSTREAM_ROW_LABELS
    ]
    results["report"] = collect_rows(
        refresh_source(
            warehouse,
            spec,
            create_dataframe(spark, extract_columns(spec), extract_rows),
        )
    )
    submit_requests(10, ("revert", "reverted"))
    run_bridge(warehouse, spec)
    layer = read_hot_layer(warehouse.snapshot(), spec)
    return results | {
        "in the end": read_view_values("gold"),
        "as a frame": collect_values(overlay(layer)),
    }


@pytest.fixture(scope="module")
def tellings(spark, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(tell, spark, tmp_path_factory.mktemp(name), scenario)
            for name, scenario in SCENARIOS.items()
        }


@pytest.fixture(params=SCENARIOS)
def told(request, tellings):
    return SCENARIOS[request.param], tellings[request.param].result()


def test_overlay_reflects_edits_creates_and_deletes_immediately(told):
    scenario, results = told
    edited = dict.fromkeys(("changed", "reverted", "app-made"), scenario.edited)
    assert results["at once"] == edited | {"untouched": scenario.old}


def test_gold_reflects_changes_only_after_bridge_runs(told):
    scenario, results = told
    assert results["before the bridge"] == dict.fromkeys(
        UPSTREAM_ROW_LABELS, scenario.old
    )
    assert results["after the bridge"] == results["at once"]


def test_actions_do_not_modify_source(told):
    scenario, results = told
    assert results["source"] == dict.fromkeys(UPSTREAM_ROW_LABELS, scenario.old)


def test_refresh_updates_only_unedited_and_reverted_values(told):
    scenario, results = told
    expected = {
        "changed": scenario.edited,
        "app-made": scenario.edited,
        "reverted": scenario.fresh,
        "untouched": scenario.fresh,
    }
    assert results["in the end"] == results["as a frame"] == expected
    assert results["report"] == [
        {
            "_etl_run_id": "r",
            "row_count": len(UPSTREAM_ROW_LABELS),
            "refreshed_at": at(5),
        }
    ]
