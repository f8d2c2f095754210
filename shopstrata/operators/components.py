"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and path lengths roughly halve in each iteration. Each node's minimum
neighbour is found by aggregation, so no task has to hold all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame

from shopstrata.operators.frames import observe_metrics, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, materialize


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's neighbourhood minimum (including itself) and counts of smaller and larger neighbours."""
    endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, least)")
    return summarize(
        endpoints,
        ["node"],
        smallest="min(least)",
        below="count_if(least < node)",
        above="count_if(least = node)",
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    edges_with_min = lookup_join(
        edges, project(nodes, "smallest", low="node"), "low", "inner"
    )
    return project(edges_with_min, "high", low="smallest").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(
        edges, summarize(edges, ["high"], smallest="min(low)"), "high", "inner"
    )
    return project(
        edges_with_min, high="IF(low = smallest, high, low)", low="smallest"
    ).distinct()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` connected to another; ``component`` is the smallest node in its component."""
    endpoint_cols = f"{src_col}, {dst_col}"
    edges = project(
        df, high=f"greatest({endpoint_cols})", low=f"least({endpoint_cols})"
    )
    edges = edges.filter("high <> low").distinct()
    with ScratchSpace(df.sparkSession) as scratch:
        while True:
            edges = scratch.keep(edges)
            # At convergence the graph is a star forest: every node is a root or a leaf with one edge.
            nodes, observation = observe_metrics(
                _summarize_neighbourhoods(edges),
                unsettled="count_if(below > 0 AND below + above > 1)",
            )
            nodes = scratch.keep(nodes)
            if not observation.get["unsettled"]:
                return materialize(project(nodes, "node", component="smallest"))
            edges = _small_star(_large_star(edges, nodes))
