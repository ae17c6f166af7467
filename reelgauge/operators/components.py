"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.joins import skew_aware_join
from reelgauge.sizing import fits_one_task
from reelgauge.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative of its ``component``, ignoring self-loops.

    Each round merges every node into whichever of itself and its neighbours has the smallest hash. This shrinks any
    graph, including long chains, by a constant factor on average, so the number of rounds is logarithmic and each is
    cheaper than the last. High-degree nodes are handled by partial aggregation and salted joins. Once the graph fits in
    a single task (one megabyte by default), it is solved there, which saves roughly the last dozen rounds.
    """
    mappings = []
    edges = checkpoint(_simple_graph(edges))
    while not fits_one_task(edges):
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        )
        edges = materialize(_simple_graph(contracted), "edges")

    remaining_edges = edges.coalesce(1).withColumn("part", F.lit(0)).groupBy("part")
    labels = checkpoint(
        remaining_edges.applyInArrow(
            _label_components_locally, "node long, component long"
        )
    )
    for mapping in reversed(mappings):
        # Relabel via the distinct representatives, whose node counts tell the join which keys are skewed.
        representatives = mapping.groupBy(F.col("component").alias("node")).agg(
            F.count("*").alias("load")
        )
        representative_labels = materialize(
            representatives.join(labels, "node", "left"), "labels"
        )
        labels = _relabel_nodes(
            mapping.drop("load"), "component", "node", representative_labels
        )
    return labels


def _simple_graph(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into, with the node's degree as ``load``."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    node_hash = F.xxhash64(F.lit(seed), node)
    neighbour_hash = F.xxhash64(F.lit(seed), neighbour)
    mapping = (
        edges.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
        .groupBy("node")
        .agg(
            F.min_by(neighbour, neighbour_hash).alias("neighbour"),
            F.count("*").alias("load"),
        )
        .select(
            "node",
            F.when(neighbour_hash < node_hash, neighbour)
            .otherwise(node)
            .alias("component"),
            "load",
        )
    )
    return materialize(mapping, "merges")


def _relabel_nodes(
    df: DataFrame, node_col: str, salt_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component`` from ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(node_col), F.col("component").alias("mapped"), "load"
    )
    joined = skew_aware_join(
        df, lookup, [node_col], load="load", spread_by=salt_col, how="left"
    )
    return joined.withColumn(node_col, F.coalesce("mapped", node_col)).select(
        *df.columns
    )


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the edges ``(a, b)`` in place into the union-find array ``root``, which maps indices to their set's minimum."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root[:] = root[root]


def _label_components_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    root = np.arange(len(nodes))
    union_edges(root, *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[root]})
