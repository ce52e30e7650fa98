"""Chain traversal by pointer jumping. The number of iterations is logarithmic in the chain length.

``pointers`` has the columns ``node`` and ``next``, with at most one row per node and no nulls.
"""

from pyspark.sql import DataFrame

from emenda.plans.keyed import join_lookup, union_all
from emenda.plans.staging import StagedSeries, stage

# Three jumps quadruple the distance covered in each iteration and reuse one shuffle of the lookup table.
JUMPS_PER_PASS = 3


def find_terminal_nodes(pointers: DataFrame) -> DataFrame:
    """Return the terminal node (``last``) and the ``distance`` to it for every node with a pointer.

    Both are null if the chain leads into a cycle. Each iteration resolves at least the pending chain closest to its
    terminal node, so an iteration that resolves none means only cycles remain.
    """
    jump_table = pending = stage(
        pointers.selectExpr("node", "next AS last", "1L AS distance", "false AS done")
    )
    iterations = StagedSeries()
    while True:
        lookup_table = jump_table.selectExpr(
            "node AS last", "struct(last, distance, done) AS ahead"
        )
        for _ in range(JUMPS_PER_PASS):
            pending = join_lookup(pending, lookup_table, ["last"]).selectExpr(
                "node",
                "coalesce(ahead.last, last) AS last",
                "distance + coalesce(ahead.distance, 0) AS distance",
                "coalesce(ahead.done, true) AS done",
            )
        counts = iterations.add(
            pending, done="count_if(done)", walking="count_if(NOT done)"
        )
        resolved = iterations.read().filter("done")
        pending = iterations.read(latest=1).filter("NOT done")
        if not counts["done"] or not counts["walking"]:
            return union_all([resolved, pending.select("node")]).drop("done")
        jump_table = resolved.unionByName(pending)


def find_reachable_nodes(start_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and every ``node`` reachable from them. The paths must be disjoint and acyclic."""
    reachable = start_nodes
    discovered = StagedSeries()
    while True:
        counts = discovered.add(
            pointers.join(reachable, "node", "left_semi").selectExpr("next AS node"),
            nodes="count(*)",
        )
        if not counts["nodes"]:
            return reachable
        reachable = start_nodes.unionByName(discovered.read())
        successors = pointers.selectExpr("node AS next", "next AS after_next")
        pointers = stage(
            join_lookup(pointers, successors, ["next"], "inner").selectExpr(
                "node", "after_next AS next"
            )
        )
