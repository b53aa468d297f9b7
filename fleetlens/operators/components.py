"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count grows with the logarithm of a component's size rather than
with its diameter. Before each iteration, edges are contracted within each partition, which saves most iterations.
Throughout this module, an edge points from a `node` to a `parent` with a smaller ID.
"""

import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint
from fleetlens.sources.folders import staging_folder
from fleetlens.sources.results import store

# Pickle this module's functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches contracted at a time. This bounds task memory regardless of partition size.
_BATCHES_PER_CONTRACTION = 200


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest node ID in the connected component of `node_col`.

    `edges` has two columns, the endpoints in either order. Node IDs are non-null integers, strings or binary.
    """
    roots = _build_star_forest(edges).toDF(node_col, "component")
    return df.join(roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def edges_by_shared_key(df: DataFrame, node_col: str, keys: Column) -> DataFrame:
    """Return edges connecting all nodes that share an element of the `keys` array.

    Each node is connected only to the smallest node for that key, rather than pairwise. Intended for keys that
    few nodes can share by construction, such as the corners of grid cells.
    """
    keyed = df.select(node_col, explode(keys).alias("_key"))
    return keyed.select(
        node_col, F.min(node_col).over(Window.partitionBy("_key")).alias("_least")
    )


def compute_star_edges(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots (smallest connected node) for an in-memory, zero-indexed graph."""
    root = np.arange(n_nodes)
    # Union-find: attach each edge's larger root to the smaller and compress paths until no edge spans two trees.
    while not np.array_equal(left, right):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        left, right = root[left], root[right]
    children = np.flatnonzero(root != np.arange(n_nodes))
    return children, root[children]


def _build_star_forest(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    with staging_folder(edges.sparkSession) as staging_dir:
        for iteration in count():
            edges = checkpoint(_contract_partitions(_orient_edges(edges)))
            if _is_star_forest(edges):
                return edges
            # Write a table because a checkpoint would retain Spark's size estimate. Every join multiplies that
            # estimate, and after ten iterations it has so many digits that planning takes minutes.
            edges = _small_star(
                store(
                    _orient_edges(_large_star(edges)), f"{staging_dir}/pass-{iteration}"
                )
            )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).distinct()


def _min_parent_lookup(edges: DataFrame, key: str) -> Lookup:
    return Lookup(edges.groupBy("node").agg(F.min("parent")).toDF(key, "least"), [key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent."""
    return (
        _min_parent_lookup(edges, "parent")
        .join(edges, "left")
        .select("node", coalesce("least", "parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and connect its other parents to that parent."""
    new_child = when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _min_parent_lookup(edges, "node").join(edges).select(new_child, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), bool_or(F.col("side") == 0).alias("is_child")
    )
    return degrees.filter(F.col("is_child") & (F.col("links") > 1)).isEmpty()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, preserving connectivity."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
            ).sort()
            children, roots = compute_star_edges(
                *(pc.index_in(col, nodes).to_numpy() for col in endpoints), len(nodes)
            )
            yield pa.record_batch(
                {"node": nodes.take(children), "parent": nodes.take(roots)}
            )

    return edges.mapInArrow(contract, edges.schema)
