"""Compute the connected components of a graph of any size by iterative contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from heliotrip.llm.tasks import Batches, map_batches
from heliotrip.sources.scratch import Materialise


def connected_components(edges: DataFrame, checkpoint: Materialise) -> DataFrame:
    """Return each non-isolated `node` and its `component` (a representative node), given edges of longs `a` and `b`.

    In each iteration, every node merges into the minimum of itself and its neighbours. The node ordering is rehashed
    every second iteration, so a star converges in two iterations and a chain in O(log n). No task has to hold a node's
    full adjacency list, and every iteration is checkpointed, so losing an executor costs at most one iteration.
    """
    merges = []
    while not merges or not edges.isEmpty():
        edges = checkpoint(
            map_batches(
                edges.select("a", "b").hint("rebalance"),
                _contract_to_star_edges,
                "a long, b long",
            ),
            "stars",
        )
        merges.append(
            checkpoint(_pick_min_neighbours(edges, len(merges) // 2), "merges")
        )
        edges = relabel(relabel(edges, "a", merges[-1]), "b", merges[-1]).where(
            "a != b"
        )
        edges = checkpoint(
            edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct(),
            "edges",
        )

    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = checkpoint(relabel(previous_labels, "component", labels), "labels")
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids. Nodes without a label are left unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: Column) -> Column:
        return xxhash64(node, lit(seed)) if seed else node

    min_node = when(sort_key(col("a")) < sort_key(col("b")), col("a")).otherwise(
        col("b")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", sort_key(col("first"))).alias("component")
    )


def _contract_to_star_edges(batches: Batches) -> Batches:
    """Replace each batch of edges with star edges that link every node to the minimum of its batch-local component."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]),
            return_inverse=True,
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})
