"""Connected components of a graph, computed by randomized contraction.

Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.scratch import materialize


def build_edges_by_shared_key(nodes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build edges (`a`, `b`) that connect all values of `node` that share a key.

    Each node is linked to the smallest node for its key, so n nodes need n - 1 edges, not all pairs.
    """
    hubs = (
        nodes.groupBy(*key_cols)
        .agg(F.min("node").alias("b"), F.max("node").alias("greatest"))
        .filter(col("b") != col("greatest"))
    )
    return join_group_aggregates(nodes, hubs, key_cols).select(
        col("node").alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` that has an edge (`a`, `b`) to another node.

    The label is one of the component's nodes. In each iteration, every node merges into the node
    with the lowest hash in its neighborhood. This shrinks any graph by a constant factor on average,
    so even a long chain takes a logarithmic number of iterations, each smaller than the last.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors.

    Seed 0 picks the smallest node instead, which contracts each star from
    `build_edges_by_shared_key` in the first iteration.
    """

    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    return (
        edges.withColumn("lowest", least(sort_key("a"), sort_key("b")))
        .withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving nodes without a label unchanged."""
    labels = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = join_group_aggregates(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
