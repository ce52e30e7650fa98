"""Link queries: employee to department, project to parent and lead, and employee-project assignments."""

from pyspark.sql import DataFrame, SparkSession

from emenda.functions.logic import first_matching_label
from emenda.jobs import cascade, setup
from emenda.jobs.actions import apply_batches, apply_requests
from emenda.jobs.bridge import run_bridge
from emenda.jobs.cycle import graph_requests_to_gold
from emenda.jobs.tables import declared_columns, read_durable_layer, read_hot_layer
from emenda.jobs.upkeep import run_edit_store_maintenance
from emenda.model.spec import ObjectType
from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT, WORKFORCE
from emenda.operators import graph, hierarchy, links
from emenda.operators.outcomes import action_outcomes
from emenda.operators.reconcile import ORIGIN, overlay
from emenda.queries.dataset import RUN_TIME, Dataset
from emenda.sources.warehouse import Warehouse
from emenda.streaming.requests import stream_actions

ENDPOINT_TYPES = (EMPLOYEE, PROJECT)

_GRAPH_NODE = ["IF(is_hub, 'project', 'employee') AS object_type", "id AS object_id"]


def set_department_links(spark: SparkSession, folder: str) -> DataFrame:
    """Apply requests that set or revert department links and return the employee hot store."""
    data = Dataset(spark, folder)
    warehouse = _create_edit_warehouse(data, EMPLOYEE, DEPARTMENT)
    apply_requests(
        warehouse, EMPLOYEE, data.requests(), EMPLOYEE.link_actions(), [DEPARTMENT]
    )
    return warehouse.read("employee_write")


def stream_department_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all employee and department link requests, then return employees joined to their departments."""
    data = Dataset(spark, folder)
    warehouse = _create_edit_warehouse(data, EMPLOYEE, DEPARTMENT)
    actions = EMPLOYEE.actions() + EMPLOYEE.link_actions()
    requests = data.stream("action_requests")
    stream_actions(
        warehouse, EMPLOYEE, requests, [DEPARTMENT], actions=actions
    ).awaitTermination()
    employees, departments = (
        read_hot_layer(warehouse.snapshot(), spec) for spec in (EMPLOYEE, DEPARTMENT)
    )
    joined = links.traverse_fk(
        overlay(employees, "edit.editor", "edit.updated_at"),
        "department_id",
        departments,
    )
    return joined.select(
        *EMPLOYEE.object_columns, *DEPARTMENT.values, "editor", "updated_at"
    )


def employee_with_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the view that left-joins employees to their live departments."""
    tables = (
        "employee_base",
        "employee_app_changes",
        "department_sync",
        "department_app_changes",
    )
    warehouse = Dataset(spark, folder).trial_warehouse(*tables)
    return warehouse.namespace.table(
        setup.register_link_view(warehouse, EMPLOYEE, "department_id", DEPARTMENT)
    )


def link_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``assignment_gold`` view: source assignments overlaid with durable link edits."""
    warehouse = Dataset(spark, folder).trial_warehouse(
        "assignment_base", "assignment_app_changes"
    )
    return warehouse.namespace.table(setup.register_object(warehouse, ASSIGNMENT))


def link_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-facing ``assignment_overlay`` view: source assignments overlaid with hot link edits."""
    warehouse = _create_edit_warehouse(Dataset(spark, folder), ASSIGNMENT)
    return warehouse.namespace.table(setup.register_hot_store(warehouse, ASSIGNMENT))


def live_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return reconciled assignments whose employee and project are both live."""
    data = Dataset(spark, folder)
    return links.live_links(
        ASSIGNMENT,
        overlay(data.durable(ASSIGNMENT)),
        [data.durable(spec) for spec in ENDPOINT_TYPES],
    )


def traverse_links(
    spark: SparkSession,
    folder: str,
    direction: str = "forward",
    start_nodes: DataFrame | None = None,
) -> DataFrame:
    """Join assignments to both endpoints, traversing from employees to projects, or in reverse for ``backward``."""
    data = Dataset(spark, folder)
    joined = links.traverse_links(
        data.durable(ASSIGNMENT),
        *map(data.durable, ENDPOINT_TYPES),
        direction,
        start_nodes,
    )
    output_columns = {
        *ASSIGNMENT.object_columns,
        "first_name",
        "status",
        "project_name",
        "priority",
    }
    return joined.select(*[name for name in joined.columns if name in output_columns])


def link_action_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each request to link, edit, revert or unlink an assignment."""
    data = Dataset(spark, folder)
    outcomes = action_outcomes(
        data.immediate(ASSIGNMENT),
        data.requests(),
        targets=[data.immediate(spec) for spec in ENDPOINT_TYPES],
    )
    return outcomes.selectExpr("seq", "op", *ASSIGNMENT.keys, "outcome")


def replay_link_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all link requests and return the hot link store."""
    data = Dataset(spark, folder)
    warehouse = _create_edit_warehouse(data, ASSIGNMENT, *ENDPOINT_TYPES)
    apply_requests(warehouse, ASSIGNMENT, data.requests(), targets=ENDPOINT_TYPES)
    return warehouse.read("assignment_write")


def stream_link_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all link requests and return the user-facing assignment overlay."""
    data = Dataset(spark, folder)
    warehouse = _create_edit_warehouse(data, ASSIGNMENT, *ENDPOINT_TYPES)
    stream_actions(
        warehouse, ASSIGNMENT, data.stream("action_requests"), ENDPOINT_TYPES
    ).awaitTermination()
    return overlay(
        read_hot_layer(warehouse.snapshot(), ASSIGNMENT), f"{ORIGIN} AS link_origin"
    )


def graph_write_path(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate employee and link requests to gold and label each assignment ``live``, ``dangling`` or ``unlinked``."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(
        *[
            table
            for spec in (ASSIGNMENT, *ENDPOINT_TYPES)
            for table in declared_columns(spec)
        ]
    )
    live_assignments = graph_requests_to_gold(
        warehouse, data.requests(), EMPLOYEE, ASSIGNMENT, PROJECT, RUN_TIME
    )
    assignments = read_durable_layer(warehouse.snapshot(), ASSIGNMENT).side_by_side()
    return assignments.join(
        live_assignments.selectExpr(*ASSIGNMENT.keys, "true AS is_live"),
        ASSIGNMENT.keys,
        "left",
    ).selectExpr(
        *ASSIGNMENT.keys,
        f"{first_matching_label({'unlinked': 'is_deleted', 'live': 'is_live'}, 'dangling')} AS state",
        *[
            f"IF(is_deleted, NULL, coalesce(edit.{name}, source.{name})) AS {name}"
            for name in ASSIGNMENT.values
        ],
        "editor",
        "src_updated_at",
    )


def link_purge_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hot and durable state, purge decision and expected recovery result for each edited assignment."""
    warehouse = Dataset(spark, folder).trial_warehouse(*declared_columns(ASSIGNMENT))
    keep_state_decisions = ["keep_tombstone", "keep_created", "keep_override"]
    return run_edit_store_maintenance(warehouse, ASSIGNMENT).replace(
        keep_state_decisions, "keep_state", "decision"
    )


def link_bridge_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bridge once and return the durable link table."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("assignment_app_changes")
    run_bridge(warehouse, ASSIGNMENT, RUN_TIME, hot=data.read("assignment_write"))
    return warehouse.read("assignment_app_changes")


def apply_edit_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all edit batches concurrently and return the result of each."""
    data = Dataset(spark, folder)
    return apply_batches(
        _create_edit_warehouse(data, ASSIGNMENT, *ENDPOINT_TYPES),
        data.requests(),
        EMPLOYEE,
        ASSIGNMENT,
        PROJECT,
    )


def edit_batches_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edit batches serially and return whether each one committed."""
    data = Dataset(spark, folder)
    warehouse = _create_edit_warehouse(data, ASSIGNMENT, *ENDPOINT_TYPES)
    batch_results = apply_batches(
        warehouse, data.requests(), EMPLOYEE, ASSIGNMENT, PROJECT, serial=True
    )
    return batch_results.selectExpr(
        "batch_id",
        "first_seq",
        "requests",
        "verdict = 'committed' AS is_committed",
        "failed_seq",
        "failed_outcome",
    )


def check_link_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of the employee and project endpoints for each link request."""
    data = Dataset(spark, folder)
    return links.check_link_endpoints(
        ASSIGNMENT, data.requests(), [data.immediate(spec) for spec in ENDPOINT_TYPES]
    )


def check_link_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return projects that share their lead with another project."""
    violations = links.check_link_cardinality(
        Dataset(spark, folder).durable(PROJECT), "lead_employee_id"
    )
    return violations.withColumnRenamed("referrers", "projects")


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return deleted or missing objects that are still referenced by a link of any type."""
    data = Dataset(spark, folder)
    return links.dangling_references(
        [data.durable(spec) for spec in WORKFORCE.values()]
    )


def cascade_delete_links(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstone the assignments of deleted employees and projects and return the hot link store."""
    warehouse = _create_edit_warehouse(
        Dataset(spark, folder), ASSIGNMENT, *ENDPOINT_TYPES
    )
    cascade.cascade_to_links(warehouse, ASSIGNMENT, ENDPOINT_TYPES, RUN_TIME)
    return warehouse.read("assignment_write")


def cascade_delete_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete descendants of deleted projects and return each with its count of removed assignments."""
    warehouse = _create_edit_warehouse(Dataset(spark, folder), ASSIGNMENT, PROJECT)
    return cascade.cascade_to_descendants(
        warehouse, PROJECT, "parent_project_id", ASSIGNMENT, RUN_TIME
    )


def project_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's top-level ancestor and depth, flagging dangling parent references and cycles."""
    ancestry = hierarchy.resolve_ancestry(
        Dataset(spark, folder).durable(PROJECT), "parent_project_id"
    )
    return ancestry.withColumnRenamed("top", "top_project_id")


def projects_sharing_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of projects that share employees, with the shared employee count."""
    overlaps = graph.find_overlapping_hubs(_get_active_edges(Dataset(spark, folder)))
    return overlaps.toDF("project_a", "project_b", "shared_staff", "staff_a", "staff_b")


def colleague_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of colleagues each employee shares a project with."""
    return graph.estimate_co_member_counts(
        _get_active_edges(Dataset(spark, folder))
    ).toDF("employee_id", "projects", "colleagues")


def link_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees and projects reachable from a restricted project through assignments, with hop counts."""
    data = Dataset(spark, folder)
    restricted = (
        overlay(data.durable(PROJECT))
        .filter("array_contains(tags, 'restricted')")
        .selectExpr("project_id")
    )
    return graph.find_reachable_nodes(_get_active_edges(data), restricted).selectExpr(
        *_GRAPH_NODE, "hops", "nearest_start"
    )


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the employee-project assignment graph."""
    return graph.find_connected_components(
        _get_active_edges(Dataset(spark, folder))
    ).selectExpr(
        *_GRAPH_NODE,
        "component_id",
        "members AS component_employees",
        "hubs AS component_projects",
    )


def _create_edit_warehouse(data: Dataset, *specs: ObjectType) -> Warehouse:
    return data.trial_warehouse(
        *[table for spec in specs for table in (spec.source_table, spec.hot_table)]
    )


def _get_active_edges(data: Dataset) -> DataFrame:
    return links.get_active_edges(
        data.durable(ASSIGNMENT), [data.durable(spec) for spec in ENDPOINT_TYPES]
    )
