"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the smallest hash within two hops. A star
or clique collapses in one iteration. Any other graph loses a constant fraction of its nodes, so
even a long chain needs only O(log n) iterations, each on a smaller graph.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.joins import lookup_join
from coinstrata.session import checkpoint


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops, then checkpoint to truncate the lineage."""
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    canonical = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(canonical.distinct())


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each non-isolated ``node`` to its representative (``into``) for this iteration."""
    adjacency = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    seed = F.lit(iteration)
    hashed_nodes = [
        F.struct(F.xxhash64(c, seed), F.col(c).alias("into")) for c in adjacency.columns
    ]
    local_minima = adjacency.groupBy("neighbour").agg(
        F.min(F.least(*hashed_nodes)).alias("offer")
    )
    candidates = lookup_join(adjacency, local_minima, ["neighbour"], "inner")
    return checkpoint(
        candidates.groupBy("node").agg(F.min("offer")["into"].alias("into"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = lookup_join(
            edges, representatives.toDF(endpoint, "into"), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("into", endpoint)
    return _deduplicate_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` must have two columns of the same type, the endpoints of an undirected edge.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while edges.count():
        mappings.append(_choose_representatives(edges, len(mappings)))
        edges = _contract_edges(edges, mappings[-1])

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        propagated = lookup_join(
            mapping, labels.toDF("into", "component"), ["into"], "left"
        )
        labels = checkpoint(
            propagated.select(
                "node", F.coalesce("component", "into").alias("component")
            )
        )
    return labels


def with_component_aggregates(
    nodes: DataFrame, id_col: str, edges: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add per-component ``aggregations`` to each node. Isolated nodes are singleton components."""
    labels = connected_components(edges).toDF(id_col, "_component")
    labelled = checkpoint(
        nodes.join(labels, id_col, "left").withColumn(
            "_component", F.coalesce("_component", id_col)
        )
    )
    summary = labelled.groupBy("_component").agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    )
    return lookup_join(labelled, summary, ["_component"], "inner").select(
        *nodes.columns, *aggregations
    )
