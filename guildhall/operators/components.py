"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes on average, so even long chains converge in
a logarithmic number of iterations, each over a smaller graph; converged components are dropped. See
Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).

The first iteration orders by node id instead of by hash. This immediately resolves components whose
nodes are all adjacent to the smallest, which is typical of edges built with ``min``. In every second
iteration, leaf nodes merge into their only neighbour, so a star graph of any size takes three iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.skew import HotKeys
from guildhall.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``(node, other)`` with a ``component``.

    The label is one of the component's node ids. Nodes with only self-loops are excluded.
    Node ids are integers, which Spark aggregates without sorting and hashes without collisions.
    """
    symmetric_edges = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    graph = materialize(
        edges.where(col("node") != col("other")).select(symmetric_edges)
    )

    is_unmerged = col("parent") != col("other_parent")
    parent_mappings = []
    while True:
        contracted, metrics = materialize_with_metrics(
            _contract(graph, seed=len(parent_mappings)), edges=count_if(is_unmerged)
        )
        parent_mappings.append(contracted.where("is_first").select("node", "parent"))
        if not metrics["edges"]:
            break
        graph = (
            contracted.where(is_unmerged)
            .select("parent", "other_parent")
            .toDF("node", "other")
        )

    labels = parent_mappings.pop().withColumnRenamed("parent", "component")
    for parents in reversed(parent_mappings):
        label_lookup = Lookup(
            labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        component = coalesce("component", "parent").alias("component")
        labels = join_lookups(parents, label_lookup).select("node", component)
    return labels


def _contract(graph: DataFrame, seed: int) -> DataFrame:
    """Return the distinct edges with the parents of both endpoints; ``is_first`` flags one edge per node."""

    def sort_key(endpoint: str) -> Column:
        return xxhash64(lit(seed), endpoint) if seed else col(endpoint)

    should_merge = F.min(sort_key("other")) < sort_key("node")
    # Only force leaf merges on odd iterations, or an isolated pair of nodes would swap labels forever.
    if seed % 2:
        should_merge |= F.min("other") == F.max("other")
    parent = when(should_merge, min_by("other", sort_key("other"))).otherwise(
        col("node")
    )
    parents = graph.groupBy("node").agg(
        parent.alias("parent"), F.min("other").alias("first_other")
    )
    edges = join_lookups(
        graph.distinct(),
        Lookup(parents, ["node"]),
        Lookup(
            parents.select("node", "parent").toDF("other", "other_parent"), ["other"]
        ),
        spread=["node", "other"],
        hot_keys=HotKeys(graph),
    )
    is_first = col("other") == col("first_other")
    return edges.select("node", "parent", "other_parent", is_first.alias("is_first"))
