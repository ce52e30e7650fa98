"""Test operator invariants and options that the built-in queries do not exercise."""

import re
from itertools import combinations, pairwise, product

import pytest

from emenda.model.spec import DeclarationError
from emenda.model.workforce import DEPARTMENT, EMPLOYEE
from emenda.operators import bridge, feeds, graph, links, reconcile, search
from emenda.plans.staging import stage
from emenda.queries.dataset import RUN_TIME, Dataset
from emenda.queries.links_sql import TRAVERSE_LINKS
from tests.support.expected import QUERIES, check_result
from tests.support.tables import (
    Tables,
    assert_same_rows,
    create_dataframe,
    collect_rows,
)

TEXTS = [
    "",
    "a",
    "ab",
    "a%b",
    "a_b",
    "a\\b",
    "A\nB",
    "100%",
    "ÉCOLE",
    "x\N{ROCKET}y",
    "[a-z]",
    "a.b",
    "${x}",
    None,
]
SEARCH_TERMS = [
    "",
    "_",
    "%",
    "___",
    "a_b",
    "a\\_b",
    "a\\%",
    "a\\\\b",
    "\\a\\b",
    "100\\",
]
SEARCH_TERMS += ["éc", "x_y", "_\N{ROCKET}", "[a-z]", "${x}"]


def matches_search_term(text, term) -> bool:
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\?.", f"%{term}%".lower())
    pattern = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return (
        text is not None and re.fullmatch(pattern, text.lower(), re.DOTALL) is not None
    )


def test_search_pages_follow_ilike_semantics(spark):
    objects = create_dataframe(
        spark,
        {"id": "int", "text": "string"},
        [{"id": n, "text": text} for n, text in enumerate(TEXTS)],
    )
    terms = create_dataframe(
        spark, {"term": "string"}, [{"term": term} for term in SEARCH_TERMS]
    )
    pages = search.get_search_pages(objects, terms, ["id"], ["text"], limit=3)
    matches = {
        term: [n for n, text in enumerate(TEXTS) if matches_search_term(text, term)]
        for term in SEARCH_TERMS
    }
    expected = [
        {
            "term": term,
            "page_position": position,
            "id": n,
            "text": TEXTS[n],
            "total_matches": len(matching_ids),
        }
        for term, matching_ids in matches.items()
        for position, n in enumerate(matching_ids[:3], 1)
    ]
    assert_same_rows(pages, expected)


def test_console_page_and_run_rows_are_sorted_by_key(spark, sample):
    for df in (
        QUERIES["console_page"](spark, str(sample), term="\t"),
        QUERIES["run_rows"](spark, str(sample)),
    ):
        keys = [row["employee_id"] for row in collect_rows(df)]
        assert len(keys) >= 200 and keys == sorted(keys)


@pytest.mark.parametrize(
    "policy",
    [{"wage": "edit-wins"}, {"is_high_risk": "edit-wins"}, {"salary": "newest-wins"}],
)
def test_reconcile_rejects_unknown_property_or_policy(spark, awkward, policy):
    with pytest.raises(DeclarationError):
        reconcile.reconcile_with_policy(
            Dataset(spark, str(awkward)).durable(EMPLOYEE), policy
        )


def test_merge_edits_is_idempotent(spark, awkward):
    data = Dataset(spark, str(awkward))
    merged_df = bridge.merge_edits(
        EMPLOYEE,
        data.read("employee_app_changes"),
        data.read("employee_write"),
        RUN_TIME,
    )
    check_result(
        "bridge_merge",
        awkward,
        collect_rows(
            bridge.merge_edits(EMPLOYEE, merged_df, data.read("employee_write"))
        ),
    )


def test_apply_changes_handles_out_of_order_and_duplicate_events(spark, awkward):
    data = Dataset(spark, str(awkward))
    feed = data.read("employee_base_feed").filter(feeds.CHANGES_TABLE)
    target = feeds.build_initial_target(EMPLOYEE, data.read("employee_base"))
    sequence_columns = feeds.feed_sequence_columns(EMPLOYEE)
    for predicate in ("_commit_version > 10", "_commit_version < 15"):
        target = feeds.apply_changes(
            target,
            feed.filter(predicate),
            EMPLOYEE.keys,
            sequence_columns,
            feeds.IS_DELETE,
        )
    check_result(
        "stream_mirror",
        awkward,
        collect_rows(target.filter("NOT is_deleted").select(*EMPLOYEE.source_columns)),
    )


def test_diff_snapshots_emits_cdc_records_for_added_and_removed_rows(spark, awkward):
    data = Dataset(spark, str(awkward))
    old_df, new_df = (
        stage(reconcile.overlay(layer))
        for layer in (data.durable(EMPLOYEE), data.immediate(EMPLOYEE))
    )
    changes = stage(feeds.diff_snapshots(old_df, new_df, EMPLOYEE.keys))
    assert changes.select("_change_type").distinct().count() == 4
    removed_df = changes.filter("_change_type IN ('delete', 'update_preimage')").drop(
        "_change_type"
    )
    added_df = changes.filter("_change_type IN ('insert', 'update_postimage')").drop(
        "_change_type"
    )
    assert_same_rows(removed_df, old_df.exceptAll(new_df))
    assert_same_rows(added_df, new_df.exceptAll(old_df))


def test_foreign_key_traversal_does_not_require_view(spark, awkward):
    data = Dataset(spark, str(awkward))
    resolved_df = links.traverse_fk(
        reconcile.gold(data.durable(EMPLOYEE)),
        "department_id",
        data.durable(DEPARTMENT),
    )
    check_result("employee_with_department", awkward, collect_rows(resolved_df))


def test_traverses_links_backward_from_start_keys(spark, awkward):
    start_keys = spark.createDataFrame(
        [("p-0",), ("p-0",), ("nowhere",)], "project_id string"
    )
    hops = QUERIES["traverse_links"](spark, str(awkward), "backward", start_keys)
    assert hops.columns[0] == "project_id"
    assert_same_rows(hops, awkward.sql(f"{TRAVERSE_LINKS} WHERE project_id = 'p-0'"))


def test_hub_pairs_are_generated_in_blocks_for_high_degree_members(spark):
    links = {
        *product(["busy", "also busy"], range(30)),
        ("idle", 3),
        ("idle", 4),
        ("alone", 99),
    }
    overlaps = graph.find_overlapping_hubs(
        spark.createDataFrame(sorted(links), "member string, hub int"), block_size=4
    )
    members_by_hub = {
        hub: {member for member, linked_hub in links if linked_hub == hub}
        for hub in range(30)
    }
    expected = [
        dict(
            zip(
                overlaps.columns,
                (
                    a,
                    b,
                    len(members_by_hub[a] & members_by_hub[b]),
                    len(members_by_hub[a]),
                    len(members_by_hub[b]),
                ),
            )
        )
        for a, b in combinations(range(30), 2)
    ]
    assert_same_rows(overlaps, expected)


def create_cyclic_link_tables(output_dir, num_projects: int) -> Tables:
    """Write a cycle of projects with permuted keys, each sharing one employee with the next. Two are restricted."""
    keys = [f"p-{n * 17 % num_projects:04}" for n in range(num_projects)]
    restricted_keys = keys[1], keys[5]
    links = [
        {"employee_id": pair[0], "project_id": project_id}
        for pair in pairwise([*keys, keys[0]])
        for project_id in pair
    ]
    tables = {
        "project_sync": [
            {
                "project_id": key,
                "tags": ["restricted"] if key in restricted_keys else [],
            }
            for key in keys
        ],
        "employee_base": [{"employee_id": key} for key in keys],
        "assignment_base": links,
    }
    return Tables.write(output_dir, tables)


@pytest.mark.parametrize("name", ["link_components", "link_reachability"])
def test_graph_queries_handle_thousand_hop_paths(spark, tmp_path, name):
    tables = create_cyclic_link_tables(tmp_path, 1000)
    check_result(name, tables, collect_rows(QUERIES[name](spark, str(tables))))


def test_reachability_handles_components_too_large_for_one_task(
    spark, tmp_path, tiny_slices, monkeypatch
):
    monkeypatch.setattr(graph, "PATIENCE", 3)
    tables = create_cyclic_link_tables(tmp_path, 20)
    check_result(
        "link_reachability",
        tables,
        collect_rows(QUERIES["link_reachability"](spark, str(tables))),
    )
