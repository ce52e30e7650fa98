"""Multi-hop graph algorithms over a many-to-many link.

``pairs`` is the distinct, two-column edge list of a bipartite graph. The two sides are called ``member`` and ``hub``,
for example employees and projects. The data may be heavily skewed: a single hub can hold a large share of all edges.
"""

from collections import defaultdict
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame

from emenda.plans.components import remap_values, smallest_connected
from emenda.plans.keyed import aggregate, join_lookup, union_all
from emenda.plans.staging import StagedSeries, stage, stage_with_metrics
from emenda.plans.timeline import get_rows_per_slice

# After this many BFS iterations, each small component of the remaining graph is searched within a single task.
PATIENCE = 20

# The hubs of a member with a higher degree than this are split into blocks of roughly this size.
BLOCK_SIZE = 256

# 2^12 HyperLogLog registers give a standard error of 1.6%.
SKETCH_BITS = 12

_OTHER_END = {"hub": "member", "member": "hub"}


def find_reachable_nodes(pairs: DataFrame, start_hubs: DataFrame) -> DataFrame:
    """Return ``is_hub``, ``id``, ``hops`` and ``nearest_start`` for every node reachable from ``start_hubs``.

    ``start_hubs`` must be distinct. Runs a hub-to-hub breadth-first search through the members that have multiple
    hubs, breaking ties by the smallest start hub. Member distances are computed once, at the end.
    """
    pairs = stage(pairs.toDF("member", "hub"))
    shared_members = (
        aggregate(pairs, ["member"], hubs="count(*)").filter("hubs > 1").drop("hubs")
    )
    hubs = _find_reachable_hubs(
        join_lookup(pairs, shared_members, ["member"], "inner"), start_hubs.toDF("hub")
    )
    members = aggregate(
        join_lookup(pairs, hubs, ["hub"], "inner"),
        ["member"],
        via="min(struct(hops, nearest_start))",
    )
    return hubs.selectExpr(
        "true AS is_hub", "hub AS id", "hops", "nearest_start"
    ).union(members.selectExpr("false", "member", "via.hops + 1", "via.nearest_start"))


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return every linked node with its ``component_id`` (the smallest connected hub) and the component's size.

    Members are eliminated first by connecting each member's hubs to its smallest hub, leaving a hub graph to contract.
    """
    pairs = stage(pairs.toDF("member", "hub"))
    anchors = stage(aggregate(pairs, ["member"], anchor="min(hub)"))
    component_map = smallest_connected(
        join_lookup(pairs, anchors, ["member"]).select("hub", "anchor")
    )
    labels = remap_values(
        pairs.selectExpr("hub AS node", "hub AS last").distinct(), "last", component_map
    )
    nodes = labels.selectExpr(
        "true AS is_hub", "node AS id", "last AS component_id"
    ).union(
        remap_values(anchors, "anchor", component_map).selectExpr(
            "false", "member", "anchor"
        )
    )
    sizes = aggregate(
        nodes, ["component_id"], members="count_if(NOT is_hub)", hubs="count_if(is_hub)"
    )
    return join_lookup(nodes, sizes, ["component_id"])


def find_overlapping_hubs(pairs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the hub pairs that share members: ``hub_a``, ``hub_b``, ``shared``, ``size_a`` and ``size_b``.

    The self-join never pairs the members of a hub, so large hubs add no extra cost and every generated row
    contributes to the result. High-degree members are split into blocks and distributed across tasks.
    """
    pairs = stage(pairs.toDF("member", "hub"))
    hot_keys = aggregate(
        pairs, ["member"], blocks=f"CAST(ceil(count(*) / {block_size}) AS int)"
    ).filter("blocks > 1")
    bucketed = join_lookup(pairs, hot_keys, ["member"]).selectExpr(
        "member",
        "hub",
        "coalesce(blocks, 1) AS blocks",
        "pmod(hash(hub), coalesce(blocks, 1)) AS block",
    )
    # Each hub pair matches in exactly one cell of the member's block grid: hub_a's row and hub_b's column.
    all_blocks = "explode(sequence(0, blocks - 1))"
    left = bucketed.selectExpr(
        "member", "block AS grid_row", f"{all_blocks} AS grid_column", "hub AS hub_a"
    )
    right = bucketed.selectExpr(
        "member", f"{all_blocks} AS grid_row", "block AS grid_column", "hub AS hub_b"
    )
    # The join's output is far larger than its input, so pin the partition count to stop AQE from coalescing.
    join_keys = ["member", "grid_row", "grid_column"]
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hub_pairs = (
        left.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(right, join_keys)
        .filter("hub_a < hub_b")
    )
    overlaps = aggregate(hub_pairs, ["hub_a", "hub_b"], shared="count(*)")
    sizes = aggregate(pairs, ["hub"], size="count(*)")
    return join_lookup(
        join_lookup(overlaps, sizes.toDF("hub_a", "size_a"), ["hub_a"]),
        sizes.toDF("hub_b", "size_b"),
        ["hub_b"],
    )


def estimate_co_member_counts(pairs: DataFrame) -> DataFrame:
    """Return each ``member`` with its number of ``hubs`` and ``fellows``, an estimated count of others sharing a hub.

    The estimate comes from the union of the hubs' HyperLogLog sketches, clamped between the largest hub size and the
    sum of hub sizes. The union is computed once per distinct set of hubs, identified by a 128-bit digest.
    """
    pairs = stage(pairs.toDF("member", "hub"))
    sketch = f"hll_sketch_agg(xxhash64(member), {SKETCH_BITS})"
    hubs = stage(aggregate(pairs, ["hub"], others="count(*) - 1", sketch=sketch))
    digest = "struct(bit_xor(xxhash64(0, hub)), bit_xor(xxhash64(1, hub)))"
    members = stage(aggregate(pairs, ["member"], hubs="count(*)", hub_set=digest))
    hub_sets = join_lookup(
        pairs,
        aggregate(members, ["hub_set"], member="min(member)"),
        ["member"],
        "inner",
    )
    estimate_expr = "least(sum(others), greatest(max(others), hll_sketch_estimate(hll_union_agg(sketch)) - 1))"
    estimates = aggregate(
        join_lookup(hub_sets, hubs, ["hub"]), ["hub_set"], fellows=estimate_expr
    )
    return join_lookup(members, estimates, ["hub_set"]).drop("hub_set")


class Adjacency:
    """Edges, pre-partitioned and cached for each direction so that a hop only shuffles the frontier.

    The edges of a high-degree node are salted across several buckets (``lanes``). Each edge stores its destination's
    bucket count, which one hop passes on to the next. Lost cache partitions are recomputed from the staged edges.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        lanes_expr = f"int(ceil(count(*) / {get_rows_per_slice(spark)}))"
        self._busy = {
            end: stage(aggregate(edges, [end], lanes=lanes_expr).filter("lanes > 1"))
            for end in _OTHER_END
        }
        for end in _OTHER_END:
            edges = self.with_lanes(edges, end).withColumnRenamed(
                "lanes", f"{end}_lanes"
            )
        self._from = {
            src: edges.selectExpr(
                src,
                f"pmod(hash({dst}), {src}_lanes) AS lane",
                dst,
                f"{dst}_lanes AS far_lanes",
            )
            .repartition(
                int(spark.conf.get("spark.sql.shuffle.partitions")), src, "lane"
            )
            .sortWithinPartitions(src, "lane")
            .persist()
            for src, dst in _OTHER_END.items()
        }

    def with_lanes(self, nodes: DataFrame, end: str) -> DataFrame:
        return join_lookup(nodes, self._busy[end], [end]).fillna(1, "lanes")

    def hop(self, frontier: DataFrame, src: str) -> DataFrame:
        """Return the neighbours of ``frontier``, each with its smallest ``nearest_start`` and its ``lanes``."""
        salted = frontier.selectExpr(
            src, "nearest_start", "explode(sequence(0, lanes - 1)) AS lane"
        )
        joined = self._from[src].join(salted, [src, "lane"])
        return aggregate(
            joined,
            [_OTHER_END[src]],
            nearest_start="min(nearest_start)",
            lanes="max(far_lanes)",
        )

    def close(self) -> None:
        for edges in self._from.values():
            edges.unpersist()


def _find_reachable_hubs(edges: DataFrame, start_hubs: DataFrame) -> DataFrame:
    """Run a breadth-first search in which each level holds the hubs two hops beyond the previous level."""
    edges = stage(edges)
    levels = StagedSeries()
    local_results = []
    while True:
        with closing(Adjacency(edges)) as adjacency:
            if not levels:
                first_level = adjacency.with_lanes(
                    start_hubs.selectExpr("hub", "hub AS nearest_start"), "hub"
                )
                levels.add(first_level.selectExpr("*", "0 AS hops"))
            for _ in range(PATIENCE):
                neighbours = adjacency.hop(
                    adjacency.hop(levels.read(latest=1), "hub"), "member"
                )
                # The graph is undirected, so any previously visited neighbour is in one of the last two levels.
                unvisited, hops = neighbours.join(
                    levels.read(latest=2), "hub", "left_anti"
                ), 2 * len(levels)
                if not levels.add(
                    unvisited.selectExpr("*", f"{hops} AS hops"), hubs="count(*)"
                )["hubs"]:
                    return union_all([levels.read().drop("lanes"), *local_results])
        remaining_edges = join_lookup(
            edges, levels.read().filter(f"hops < {hops}"), ["hub"], "left_anti"
        )
        reached_hubs, edges = _search_small_components(
            remaining_edges, levels.read(latest=1).drop("lanes")
        )
        local_results.append(reached_hubs)


def _search_small_components(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Finish the search locally in every connected component that fits in one task, regardless of path length.

    Returns the hubs found beyond ``frontier`` and the edges of the larger components that contain a frontier hub.
    """
    components = (
        find_connected_components(edges)
        .filter("is_hub")
        .selectExpr("id AS hub", "component_id AS part")
    )
    labelled_edges = stage(
        join_lookup(edges, components.join(frontier, "hub", "left"), ["hub"])
    )
    is_small = f"count(*) <= {get_rows_per_slice(edges.sparkSession)}"
    reachable = aggregate(
        labelled_edges, ["part"], is_small=is_small, entered_at="min(hops)"
    ).filter("entered_at IS NOT NULL")
    labelled_edges = join_lookup(labelled_edges, reachable, ["part"], "inner")

    def run_local_bfs(component: pa.Table) -> pa.Table:
        members_by_hub = defaultdict(list)
        hubs_by_member = defaultdict(list)
        visited = {}
        for edge in component.to_pylist():
            members_by_hub[edge["hub"]].append(edge["member"])
            hubs_by_member[edge["member"]].append(edge["hub"])
            if edge["hops"] is not None:
                visited[edge["hub"]] = edge
        # Sorting the initial queue ensures that each hub is first reached from the smallest of its nearest starts.
        queue = sorted(visited.values(), key=lambda row: row["nearest_start"])
        frontier_size = len(queue)
        for row in queue:
            for hub in (
                hub
                for member in members_by_hub[row["hub"]]
                for hub in hubs_by_member.pop(member, ())
            ):
                if hub not in visited:
                    visited[hub] = row | {"hub": hub, "hops": row["hops"] + 2}
                    queue.append(visited[hub])
        return pa.Table.from_pylist(queue[frontier_size:], component.schema)

    reached = (
        labelled_edges.filter("is_small")
        .groupBy("part")
        .applyInArrow(run_local_bfs, labelled_edges.schema)
    )
    return stage(reached.select(*frontier.columns)), labelled_edges.filter(
        "NOT is_small"
    ).select(*edges.columns)
