"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import bk_tree, queries
from fleetlens.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similarity_edges,
)
from fleetlens.llm.storage import materialise
from fleetlens.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    make_skewed_documents,
)
from tests.support import final_plan, rows_of

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def brute_force_components(nodes, edges):
    """Return the smallest node in each node's connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def brute_force_near_dedup(texts):
    fingerprints = [fingerprint(text) for text in texts]
    ids = range(len(fingerprints))
    edges = [
        (src, dst)
        for src, dst in combinations(ids, 2)
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 2
    ]
    return fingerprints, brute_force_components(ids, edges)


@given(
    st.sets(st.integers(-200, 200) | st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.integers(0, 4),
)
def test_bk_tree_finds_exactly_the_fingerprints_within_radius(values, radius):
    nodes = list(values)
    probes = [0, -1, 77, *(value ^ 5 for value in values)]
    actual = bk_tree.search(
        np.array(nodes), bk_tree.build(np.array(nodes)), np.array(probes), radius
    )
    expected = [
        [p, n]
        for p, probe in enumerate(probes)
        for n, node in enumerate(nodes)
        if hamming_distance(probe, node) <= radius
    ]
    assert sorted(actual.T.tolist()) == expected


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints, component_ids = brute_force_near_dedup(sample_texts)
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, (value, component_id) in enumerate(zip(fingerprints, component_ids))
    ]
    assert sorted(rows_of(queries.near_duplicate_groups(spark, sample_dir))) == expected


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_text(1, 50_000),
        generate_text(1, 50_000) + " more",
    ]
    grouped_df = group_near_duplicates(make_documents(spark, texts))
    fingerprints = [value & ALL_BITS for value in column(grouped_df, "fingerprint")]
    assert (fingerprints, column(grouped_df, "component_id")) == brute_force_near_dedup(
        texts
    )


@pytest.mark.parametrize("radius, tree_size", [(0, 8), (2, 8), (2, 1024), (3, 32)])
def test_preserves_connectivity_with_skewed_shards_and_long_chains(
    spark, as_if_huge, radius, tree_size
):
    rng = random.Random(radius)
    random_walk = [rng.getrandbits(63)]
    for _ in range(400):
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        )
    nodes = sorted({*random_walk, *(-1 - rng.getrandbits(15) for _ in range(300))})
    fingerprints_df = literal_table(
        spark, [[node] for node in nodes], "fingerprint bigint"
    )

    edges = rows_of(
        find_similarity_edges(fingerprints_df, radius, materialise, tree_size)
    )
    reference_edges = [
        (src, dst)
        for src in nodes
        for dst in nodes
        if hamming_distance(src, dst) <= radius
    ]
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, reference_edges
    )


@pytest.mark.parametrize(
    "broadcast_nodes, join", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcasts_bk_trees_only_within_node_limit(spark, broadcast_nodes, join):
    nodes = [0b0, 0b11, 0b1111, 0b111 << 40, 0b1111 << 40]
    fingerprints_df = literal_table(
        spark, [[node] for node in nodes], "fingerprint bigint"
    )
    edges_df = find_similarity_edges(
        fingerprints_df, 2, materialise, broadcast_nodes=broadcast_nodes
    )
    assert join in final_plan(edges_df)
    assert brute_force_components(nodes, rows_of(edges_df)) == [
        0,
        0,
        0,
        nodes[3],
        nodes[3],
    ]


def test_handles_skewed_group_sizes(spark, as_if_huge):
    component_ids = column(
        group_near_duplicates(make_skewed_documents(spark, 1500)), "component_id"
    )
    assert component_ids == [doc_id if doc_id % 3 else 0 for doc_id in range(1500)]


def test_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1, 99),
        generate_text(1, 99),
        generate_text(1, 99).replace(" ", "\n"),
        None,
        " ",
        generate_text(2, 99),
        generate_text(1, 99),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, [4, 4, 9, 6, 5, None, None])
    )
    assert column(deduplicated_df, "doc_id") == [4, 5, None]
    assert column(deduplicated_df, "text") == [
        generate_text(1, 99),
        " ",
        generate_text(2, 99),
    ]
