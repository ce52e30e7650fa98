"""Connected components by graph contraction. The number of iterations is logarithmic in the component size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.pointers import find_terminal_nodes
from emenda.plans.staging import stage, stage_with_metrics


def smallest_connected(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``smallest`` node in its component, omitting the smallest node itself.

    ``edges`` must have two columns and no nulls. Each node is merged into its smallest neighbour until no edges
    remain; the node count at least halves every two iterations. Every step is a partial aggregation or a join that
    supports skew splitting, so a single node can safely have most of the edges.
    """
    edges = edges.toDF("high", "low")
    labels = edges.toDF("node", "smallest").limit(0)
    while True:
        edges = edges.filter("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        edges, counts = stage_with_metrics(edges.distinct(), edges="count(*)")
        if not counts["edges"]:
            return stage(labels)
        root_mapping = find_terminal_nodes(
            aggregate(edges, ["high"], next="min(low)").toDF("node", "next")
        )
        root_mapping = root_mapping.selectExpr("node", "last AS smallest")
        labels = remap_values(labels, "smallest", root_mapping).unionByName(
            root_mapping
        )
        edges = remap_values(
            remap_values(edges, "high", root_mapping), "low", root_mapping
        )


def remap_values(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a two-column (old, new) ``mapping``. Unmatched values are unchanged."""
    joined = join_lookup(rows, mapping.toDF(column, "_into"), [column])
    return joined.withColumn(column, expr(f"coalesce(_into, {column})")).drop("_into")
