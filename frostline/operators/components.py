"""Connected components of a graph that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import join_lookup
from frostline.sources.scratch import materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node in its component, as ``root``. ``edges`` holds
    undirected (``node``, ``neighbour``) pairs, and each value of ``keys`` is a separate graph.

    Uses the alternating large-star and small-star algorithm of Kiveris et al. (2014), which takes
    about log n iterations even for one long chain and never increases the edge count.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    root = F.col("root")
    node_keys = [*keys, "node"]
    edges = edges.filter(node != neighbour).select(
        *keys,
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("neighbour"),
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        symmetric_edges = edges.union(edges.select(*keys, neighbour, node))
        # At convergence, a node with a smaller neighbour has no other neighbours.
        not_converged = (F.min(neighbour) < node) & (F.count("*") > 1)
        roots = materialize(
            symmetric_edges.groupBy(*node_keys).agg(
                F.least(F.min(neighbour), node).alias("root"),
                not_converged.alias("unsettled"),
            ),
            "roots",
        )
        if roots.filter("unsettled").isEmpty():
            return roots.drop("unsettled")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        joined = join_lookup(symmetric_edges.filter(neighbour > node), roots, node_keys)
        edges = joined.select(
            *keys, neighbour.alias("node"), root.alias("neighbour")
        ).distinct()
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = edges.groupBy(*node_keys).agg(F.min(neighbour).alias("root"))
        joined = edges.join(min_neighbours, node_keys).filter(neighbour != root)
        edges = min_neighbours.withColumnRenamed("root", "neighbour").union(
            joined.select(*keys, neighbour, root)
        )
