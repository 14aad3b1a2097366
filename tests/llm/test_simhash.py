from itertools import product

import numpy as np
import pytest
import xxhash

from riskloom.llm import components, hamming, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import create_df


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate fingerprints clustered around a few centres, with little variation in the low 16 bits."""
    rng = np.random.default_rng(seed)
    fingerprints = np.repeat(rng.integers(-(2**63), 2**63, 12) & ~0xFFFF, 50)
    for _ in range(3):
        fingerprints ^= rng.integers(0, 2, len(fingerprints)) << rng.integers(
            0, 64, len(fingerprints)
        )
    return np.unique(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, either_size):
    base_words = generate_text(1, 400).split()
    variants = [
        " ".join(generate_text(2, 60).split()[:n_replaced] + base_words[n_replaced:])
        for n_replaced in range(0, 60, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(generate_text(seed, 60) for seed in range(10, 30)),
        *[generate_text(5, 80)] * 30,
        "a b " * 9000,
    ]
    fingerprints = [compute_expected_fingerprint(text) for text in texts]
    ids = list(range(len(texts)))
    roots = compute_expected_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in range(a)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 2
        for i, root in roots.items()
    )
    rows = sort_by_id(simhash.find_near_duplicates(documents(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, roots.values())
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "crowded"), [(2, 2, 8192), (3, 5, 8192), (2, None, 20)]
)
def test_finds_all_pairs_within_distance_for_any_partitioning(
    spark, distance, partitions, crowded
):
    fingerprints = generate_clustered_fingerprints(distance)
    nodes_df = create_df(
        spark, enumerate(fingerprints.tolist()), "node long, fingerprint long"
    )
    within_distance = np.tril(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance,
        -1,
    )
    pairs = hamming.find_pairs_within_distance(
        nodes_df, distance, partitions, crowded
    ).collect()
    assert set(map(tuple, pairs)) == set(
        map(tuple, np.argwhere(within_distance).tolist())
    )


def test_threshold_allocation_is_valid_and_minimises_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 50, 4)).cumsum(axis=2)
    thresholds, totals = hamming.allocate_thresholds(list(costs))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=4)
        if sum(allocation) == 3 - 4 + 1
    ]
    for query in range(50):
        allocation_costs = {
            allocation: sum(
                costs[p, query, t] for p, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(thresholds[:, query])]
            == pytest.approx(min(allocation_costs.values()))
            == totals[query]
        )


def test_correlated_bits_are_grouped_into_a_skipped_partition(spark):
    rng = np.random.default_rng(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = (
        rng.integers(-(2**63), 2**63, 5000) & ~correlated_mask
        | rng.integers(0, 2, 5000) * correlated_mask
    )
    plan = hamming.plan_search(
        create_df(
            spark, enumerate(fingerprints.tolist()), "node long, fingerprint long"
        ),
        2,
    )
    assert sorted(plan.partitions[0].bits) == list(range(0, 63, 3))
    assert {tuple(sorted(row)) for row in plan.thresholds(fingerprints).T.tolist()} == {
        (-1, 0, 1)
    }


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        hamming.choose_partition_count(n_fingerprints, 2)
        for n_fingerprints in (10**6, 10**10)
    ] == [3, 2]


def test_finds_connected_components_in_chain_and_star_graphs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 16)
    chain = np.random.default_rng(2).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    roots = compute_expected_components(
        [node for edge in edges for node in edge], edges
    )
    rows = components.find_connected_components(
        create_df(spark, edges, "a long, b long").repartition(8)
    ).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
