"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from lodgelens.llm.corpus import checkpoint
from lodgelens.operators.joins import lookup_join

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(node, root)`` edges so each node points to the minimum node in its component.

    The minimum node has no row of its own. Each iteration contracts the edges within every
    partition, then redirects each edge to its root's minimum parent (pointer jumping), similar
    to the small-star and large-star steps of Kiveris et al. (2014). Edges are partitioned by
    their larger endpoint, and each node has few such edges, so giant components do not cause skew.
    """
    while True:
        stars = checkpoint(
            edges.repartition("node").mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _has_converged(stars):
            return stars
        min_parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = lookup_join(stars, checkpoint(min_parents), "root")
        edges = joined.select("node", coalesce("above", "root").alias("root"))


def _has_converged(stars: DataFrame) -> bool:
    """Check whether every node with a parent appears in exactly one edge."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND n > 1").count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield pa.record_batch(
            list(contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]
