"""Near-duplicate document detection using SimHash fingerprints, BK-tree search and connected components.

Fingerprints are sharded by subsets of their bits so that any two within the Hamming radius share at least one shard
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each fingerprint therefore only probes the trees
in its own few shards. The trees are built on the executors and broadcast if their total size is within a threshold.
Otherwise a sort-merge join pairs each tree with its shard's probes. Both join strategies produce the same edges.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from fleetlens.llm import bk_tree, simhash
from fleetlens.llm.documents import DOC_KEY, to_doc_id, with_doc_key, unwrap_row
from fleetlens.llm.storage import Materialiser, materialise, staging
from fleetlens.llm.workers import arrow_function
from fleetlens.operators.components import compute_star_edges, with_component
from fleetlens.operators.joins import Lookup, salted_join

TREE_SIZE = 1024

# Broadcast threshold in nodes: 8 MiB at one fingerprint and one edge per node.
BROADCAST_NODES = 2**19


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Add each row's `fingerprint`, a signed 64-bit integer, and the `component_id` of its near-duplicate group.

    Documents are connected if their fingerprints differ in at most `radius` bits, and each connected component is a
    group. `component_id` is the group's minimum `doc_id`, and is null only if all its ids are null.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Long texts are not truncated,
    and duplicate rows are preserved. Output columns overwrite input columns of the same name, and empty input
    produces empty output.
    """
    joined = with_doc_key(docs).join(
        _assign_groups(docs, shingle_words, radius), DOC_KEY
    )
    return unwrap_row(joined, "fingerprint", component_id=to_doc_id(col("leader.doc")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the first document of each `group_near_duplicates` group unchanged, dropping exact duplicates too."""
    canonical_docs = _assign_groups(docs, shingle_words, radius).filter(
        struct(*DOC_KEY) == col("leader")
    )
    return unwrap_row(
        with_doc_key(docs)
        .drop("text")
        .dropDuplicates(DOC_KEY)
        .join(canonical_docs, DOC_KEY, "left_semi")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    stage: Materialiser,
    tree_size: int = TREE_SIZE,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values such that a path connects any two within `radius` bits."""
    forest = stage(_build_bk_trees(fingerprints, radius, tree_size))
    n_nodes = forest.agg(F.sum(size("nodes"))).first()[0] or 0
    trees = broadcast(forest) if n_nodes <= broadcast_nodes else forest.hint("merge")
    # Each tree probes itself and the earlier trees in its shard, so every pair of trees is compared once.
    target_trees = explode(sequence(lit(0), "tree"))
    probes = forest.select(
        "shard", target_trees.alias("tree"), col("nodes").alias("probes")
    )
    search_udf = arrow_function(
        partial(_find_spanning_edges, radius), "left array<bigint>, right array<bigint>"
    )
    matches = probes.join(trees, ["shard", "tree"]).select(
        search_udf("nodes", "edges", "probes").alias("links")
    )
    return matches.select(inline(arrays_zip("links.left", "links.right")))


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each document's key and `fingerprint`, and the key of its group's canonical document (`leader`)."""
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingle_words must be positive, and radius can't be negative")
    simhash_udf = arrow_function(
        partial(simhash.fingerprint, shingle_words=shingle_words), "bigint"
    )
    with staging(docs.sparkSession) as stage:
        hashed = with_doc_key(docs).select(
            *DOC_KEY, simhash_udf(col("text").cast("binary")).alias("fingerprint")
        )
        doc_fingerprints = stage(hashed.distinct())
        vertices = stage(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY)).alias("first")
            )
        )
        members = stage(
            with_component(
                vertices, "fingerprint", find_similarity_edges(vertices, radius, stage)
            )
        )
        canonical_docs = stage(
            members.groupBy("component").agg(F.min("first").alias("leader"))
        )
        canonical_by_fingerprint = salted_join(
            members, canonical_docs, ["component"]
        ).select("fingerprint", "leader")
        return materialise(
            salted_join(doc_fingerprints, canonical_by_fingerprint, ["fingerprint"])
        )


def _build_bk_trees(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Build `nodes` and `edges` per `shard` and `tree`, splitting large shards into trees of about `tree_size`."""
    # Any two fingerprints within the radius agree on at least two of the radius + 2 blocks.
    masks = [int(a | b) for a, b in combinations(simhash.block_masks(radius + 2), 2)]
    n_shards = max(1, math.ceil(2 * len(masks) * fingerprints.count() / tree_size))
    shards = (
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), n_shards)
        for mask in masks
    )
    sharded = fingerprints.select(
        "fingerprint", explode(array_distinct(array(*shards))).alias("shard")
    )

    large_shards = (
        sharded.groupBy("shard")
        .agg(ceil(count("*") / tree_size).alias("trees"))
        .filter(col("trees") > 1)
    )
    tree_id = pmod(xxhash64("fingerprint"), coalesce("trees", lit(1))).alias("tree")
    assignments = (
        Lookup(large_shards, ["shard"])
        .join(sharded, "left")
        .select("shard", tree_id, "fingerprint")
    )
    trees = assignments.groupBy("shard", "tree").agg(
        collect_list("fingerprint").alias("nodes")
    )
    return trees.withColumn(
        "edges", arrow_function(bk_tree.build, "array<bigint>")("nodes")
    )


def _find_spanning_edges(
    radius: int, nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Search one tree and reduce the matches to at most one edge per fingerprint, preserving connectivity."""
    probe_idx, node_idx = bk_tree.search(nodes, edges, probes, radius)
    vertices, vertex_ids = np.unique(
        np.concatenate([nodes, probes]), return_inverse=True
    )
    return tuple(
        vertices[ids]
        for ids in compute_star_edges(
            vertex_ids[node_idx], vertex_ids[len(nodes) + probe_idx], len(vertices)
        )
    )
