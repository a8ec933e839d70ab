"""Test SimHash grouping and vantage-point trees against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lacuna.llm.clusters import clusters
from lacuna.llm.queries import simhash_groups
from lacuna.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from lacuna.llm.vantage_trees import (
    VantagePointTree,
    find_near_links,
    find_near_pairs,
    build_bit_bands,
)
from tests.llm.texts import make_edge_case_rows
from tests.support import frame, read_table, collect_row_counts


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(points, max_distance):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(left.tolist(), right.tolist()))


def find_connected_components(edges):
    """Map each node that has an edge to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        if src not in components or dst not in components[src]:
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_groups(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        find_pairs_within_distance(np.array(fingerprints, np.uint64), 4)
    )
    member_ids = [
        {rows[member][0] for member in components.get(i, [i])} - {None}
        for i in range(len(rows))
    ]
    return Counter(
        (row[0], value, min(ids, default=None))
        for row, value, ids in zip(rows, fingerprints, member_ids)
    )


def generate_fingerprints(seed):
    """Generate random walks from random values, flipping one to six bits per step, plus one dense cluster."""
    rng, values = random.Random(seed), set()
    for _ in range(500):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    values |= {value ^ rng.getrandbits(64) & 0x00F0_0000_000F_F0F3 for _ in range(400)}
    return np.array(sorted(values), np.uint64)


@pytest.mark.parametrize(
    "text",
    ["", " \t", "One", "one TWO  three", "a b c d", "a b c d e", "É é\x1cx\x0by " * 9],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) == compute_reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_tree_search_matches_brute_force_pairs(distance):
    points = generate_fingerprints(distance)
    actual = {
        (min(pair), max(pair))
        for band in build_bit_bands(distance)
        for left, right in find_near_pairs(points, len(points), band)
        for pair in zip(left.tolist(), right.tolist())
        if pair[0] != pair[1]
    }
    assert actual == find_pairs_within_distance(points, distance)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 2**15, np.uint64)
    tree = VantagePointTree(points, 12, build_bit_bands(4)[0])
    assert (
        sum(len(leaves) for _, leaves in tree.visits(points[:1000])) / 1000
        < 0.02 * 2**12
    )


def test_connectivity_is_preserved_across_shard_boundaries(spark):
    points = generate_fingerprints("shards")
    signed = points.view(np.int64).tolist()
    edges = find_near_links(
        frame(spark, "fingerprint bigint", zip(signed)), 4, shard_size=100
    ).collect()
    pairs = find_pairs_within_distance(points, 4)
    assert find_connected_components(edges) == find_connected_components(
        (signed[left], signed[right]) for left, right in pairs
    )


def test_clusters_are_contracted_until_they_fit_in_one_task(spark):
    edges = [(node, node + 1) for node in range(60) if node != 30] + [
        (100, node) for node in range(101, 140)
    ]
    labels = clusters(
        frame(spark, "one bigint, other bigint", edges), links_per_task=20
    ).collect()
    assert find_connected_components(labels) == find_connected_components(edges)


def test_assigns_groups_to_all_edge_case_rows(awkward):
    actual = Counter(
        (row[0], row[1] % 2**64, row[2])
        for row in near_duplicate_groups(awkward).collect()
    )
    assert actual == compute_expected_groups([row[:2] for row in make_edge_case_rows()])


def test_deduplication_keeps_exactly_one_row_per_group(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([1, None, 4, 5, 5, -(2**63), 2**63 - 1])
    )


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).isEmpty()


def test_query_matches_brute_force_comparison(spark, sample):
    expected = compute_expected_groups(
        [(doc.doc_id, doc.text) for doc in read_table(sample, "documents")]
    )
    assert collect_row_counts(simhash_groups(spark, sample)) == Counter(
        (row[0], f"{row[1]:016x}", row[2]) for row in expected
    )
