"""Tests for the shared plan helpers: correctness, skew handling, predicate pushdown and column pruning."""

import re
from collections import Counter
from contextlib import closing
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from emenda.jobs.tables import read_layer_for_keys
from emenda.model.workforce import EMPLOYEE
from emenda.operators import feeds
from emenda.operators.graph import Adjacency
from emenda.operators.reconcile import get_provenance
from emenda.operators.search import get_objects
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.pointers import find_terminal_nodes
from emenda.plans.staging import (
    SHUFFLE_CLEANUP_SETTING,
    stage,
    stage_with_cleanup,
    staging_scope,
)
from emenda.plans.timeline import SLICE_ROWS_SETTING, Timeline
from emenda.queries.dataset import Dataset
from tests.support.expected import QUERIES
from tests.support.tables import (
    assert_same_rows,
    collect_by_key,
    create_dataframe,
    collect_rows,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def log(spark):
    """Skewed data: a third of the rows share one key, and the sort values are clustered with extreme outliers."""
    rng = Random(3)
    positions = (
        rng.sample(range(-300, 300), 590)
        + [2**62 + n for n in range(5)]
        + [n - 2**62 for n in range(5)]
    )
    rows = [
        {
            "key": "hot" if n % 3 == 0 else f"key-{n % 70}",
            "place": position,
            "value": rng.choice([None, 1, 5, -2]),
        }
        for n, position in enumerate(positions)
    ]
    return create_dataframe(
        spark, {"key": "string", "place": "bigint", "value": "int"}, rows
    )


def test_hot_key_is_split_into_bounded_slices(log, tiny_slices):
    sizes = Counter(
        (row["key"], row["_slice"])
        for row in collect_rows(Timeline.of(log, ["key"], "place").sliced(log))
    )
    assert max(sizes.values()) <= 2 * 12
    assert {slice_id for key, slice_id in sizes if key != "hot"} == {0}


def test_slice_boundaries_are_computed_per_hot_key(spark, tiny_slices):
    log = spark.range(12_000).selectExpr(
        "IF(id < 2400, -1, id % 400) AS key", "id AS place"
    )
    timeline = Timeline.of(log, ["key"], "place")
    bounds_by_key = collect_by_key(
        timeline.with_cuts(log.select("key").distinct()), "key", "_cuts"
    )
    assert {
        key: len(bounds) + 1 for key, bounds in bounds_by_key.items()
    } == dict.fromkeys(range(400), 2) | {-1: 200}
    assert set(
        Counter(map(tuple, timeline.sliced(log).drop("place").collect())).values()
    ) == {12}


def test_sliced_running_aggregates_match_window_functions(log, tiny_slices):
    timeline = Timeline.of(log, ["key"], "place")
    preceding_aggs = {
        "total": ("sum", "value"),
        "highest": ("max", "value"),
        "previous": ("last", "value"),
    }
    sliced_df = timeline.with_neighbours(
        log, preceding_aggs, later={"following": ("min", "place")}
    )
    window_spec = "PARTITION BY key ORDER BY place"
    expected_df = log.selectExpr(
        "*",
        f"sum(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS total",
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest",
        f"lag(value) IGNORE NULLS OVER ({window_spec}) AS previous",
        f"lead(place) OVER ({window_spec}) AS following",
    )
    assert_same_rows(expected_df, sliced_df)


def test_lookup_on_aggregated_table_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ids_df = session.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_lookup(
        skewed_df, aggregate(skewed_df, ["key"], size="count(*)"), ["key"]
    )
    regrouped_df = aggregate(joined_df, ["key"], best="max(load % size)")
    assert len(regrouped_df.collect()) == 500
    assert "skew=true" in plan_of(regrouped_df)


def test_filtering_requests_by_changed_keys_uses_skew_join(spark, plan_of, monkeypatch):
    session, staged_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    monkeypatch.setattr(feeds, "stage", lambda df: staged_dfs.append(df) or stage(df))
    key_expr = "string(IF(id % 3 = 0, 0, id % 500)) AS employee_id"
    requests_df = session.range(90_000, numPartitions=8).selectExpr(
        key_expr, "timestamp_seconds(id) AS ts"
    )
    cdc_exprs = [
        "id AS _commit_version",
        "timestamp_seconds(id) AS _commit_timestamp",
        "'insert' AS _change_type",
    ]
    changes_df = feeds.presence_changes(
        EMPLOYEE, session.range(100).selectExpr(key_expr, *cdc_exprs)
    )
    feeds.presence_as_of(EMPLOYEE, requests_df, stage(changes_df))
    staged_dfs[0].toArrow()
    assert "SortMergeJoin(skew=true) LeftSemi" in plan_of(staged_dfs[0])


def test_lookup_matches_int_and_bigint_join_keys(spark):
    df = spark.range(3).selectExpr("CAST(id AS int) AS id")
    lookup_df = spark.range(1, 2**32, 2**31)
    assert collect_rows(join_lookup(df, lookup_df, ["id"], "inner")) == [{"id": 1}]


def test_find_terminal_nodes_handles_long_chains_cycles_and_self_loops(spark):
    pointers = (
        {n: n - 1 for n in range(1, 300)}
        | {n: n + 1 for n in range(1000, 1040)}
        | {1040: 1020, 2000: 2000}
    )
    terminals_df = find_terminal_nodes(
        spark.createDataFrame(pointers.items(), "node int, next int")
    )
    expected = [
        {"node": n, "last": 0 if n < 300 else None, "distance": n if n < 300 else None}
        for n in pointers
    ]
    assert_same_rows(terminals_df, expected)


def test_hop_splits_high_degree_nodes_without_shuffling_edges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "10")
    with closing(
        Adjacency(
            stage(session.range(300).selectExpr("id AS member", "id % 3 * id AS hub"))
        )
    ) as adjacency:
        frontier_df = stage(
            adjacency.with_lanes(
                session.sql("SELECT 0L AS hub, 0L AS nearest_start"), "hub"
            )
        )
        assert (
            frontier_df.first().lanes,
            adjacency.hop(frontier_df, "hub").count(),
        ) == (10, 100)
        neighbours_df = adjacency.hop(frontier_df, "hub")
        neighbours_df.collect()
        plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_key_filter_is_pushed_down_to_every_scan(spark, sample, plan_of):
    key_filter = col("employee_id") == "emp-000000001"
    provenance_df = get_provenance(
        Dataset(spark, str(sample)).immediate(EMPLOYEE).only(key_filter)
    )
    view_dfs = [
        QUERIES[view](spark, str(sample)).filter(key_filter)
        for view in ("gold_view", "overlay_view")
    ]
    for df in (provenance_df, *view_dfs):
        plan = plan_of(df)
        assert (
            plan.count("EqualTo(employee_id,emp-000000001)")
            == plan.count("ReadSchema")
            > 1
        )


def check_semi_joins_before_shuffle(df, column: str) -> list[bool]:
    """Return, for each scan of ``column``, whether a semi-join runs before the first downstream shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    stack, has_semi_join = [], []
    for line in lines:
        depth = re.match(r"[ :+-]*", line).end()
        stack = [*(node for node in stack if node[0] < depth), (depth, line[depth:])]
        if "FileScan" in line and column in line:
            nearest = next(
                text
                for _, text in reversed(stack)
                if text.startswith("Exchange") or "LeftSemi" in text
            )
            has_semi_join.append("LeftSemi" in nearest)
    return has_semi_join


def test_key_semi_join_runs_before_source_is_shuffled(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    keys_df = spark.sql("SELECT 'emp-1' AS employee_id")
    snapshot = dataset.trial_warehouse("employee_base", "employee_write").snapshot()
    traversal_df = QUERIES["traverse_links"](spark, str(awkward), "forward", keys_df)
    mirror_df = read_layer_for_keys(
        snapshot, EMPLOYEE, "employee_write", keys_df
    ).mirror()
    for df in (
        get_objects(dataset.immediate(EMPLOYEE), keys_df),
        mirror_df,
        traversal_df,
    ):
        assert set(check_semi_joins_before_shuffle(df, "_etl_ts")) == {True}
    assert set(check_semi_joins_before_shuffle(traversal_df, "project_name")) == {True}


def test_upserted_table_is_read_in_one_scan_with_pushdown_and_pruning(
    spark, warehouse, plan_of
):
    for _ in range(3):
        with warehouse.commit() as commit:
            commit.upsert(
                "things",
                spark.range(9, numPartitions=1).selectExpr("id", "'wide' AS payload"),
                ["id"],
            )
    plan = plan_of(warehouse.read("things").filter("id > 7").select("id"))
    assert plan.count("GreaterThan(id,7)") == plan.count("ReadSchema") == 1
    assert "payload" not in plan


def test_action_outcomes_prunes_source_to_keys_and_uses_no_python_udfs(
    spark, sample, plan_of
):
    plan = plan_of(QUERIES["action_outcomes"](spark, str(sample)))
    assert re.search(
        r"employee_base.parquet]\n(PushedFilters.*\n)?ReadSchema: struct<employee_id:string>",
        plan,
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_page_limits_are_applied_before_shuffle(spark, sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["console_page"](spark, str(sample))
    )
    assert "row_number(), 200, Partial" in plan_of(
        QUERIES["search_request_pages"](spark, str(sample))
    )


def test_stage_with_cleanup_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    intermediate_files = []

    def get_input_files(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    def build():
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        ids_df = stage(spark.range(5))
        intermediate_files.extend(get_input_files(ids_df))
        return ids_df.filter("id > 2")

    with staging_scope():
        result_df = stage_with_cleanup(spark, build)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        assert intermediate_files and not any(
            file.exists() for file in intermediate_files
        )
        assert sorted(row.id for row in result_df.collect()) == [3, 4]
        result_files = get_input_files(result_df)
    assert result_files and not any(file.exists() for file in result_files)
