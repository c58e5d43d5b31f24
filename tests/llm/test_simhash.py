import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from formcheck.llm.simhash import (
    chain_distance_limits,
    chain_masks,
    group_by_simhash,
    link_fingerprints,
    find_ring_candidates,
    simhash,
    simhash_groups,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    words_of,
)

UINT64_MAX = np.uint64(2**64 - 1)


def reference_simhash(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_sample_with_near_duplicates_matches_brute_force(spark, sample_dir, tmp_path):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    rows += [(-n, f"{random_text(1, 900)} {random_text(n, n)}") for n in range(2, 40)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {n: reference_simhash(text) for n, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", c, n == c)
        for n, c in connected_components(fingerprints, edges).items()
    ]
    assert sorted(simhash_groups(spark, str(tmp_path)).collect()) == sorted(expected)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two\x0bWORDS",
        "É é x \x1c y",
        "a b c d",
        "a b c " * 30_000 + "d",
    ],
    ids=range(7),
)
def test_fingerprints_match_reference_on_edge_cases(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_near_pair_meets_all_chain_limits_for_some_start(max_distance):
    limits = chain_distance_limits(max_distance)
    chains = chain_masks(
        np.full(len(limits), UINT64_MAX), np.arange(len(limits)), len(limits)
    )
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_distance)
    ]
    distances = np.bitwise_count(
        np.array(flip_masks, np.uint64)[:, None, None] & chains
    )
    assert (distances <= limits).all(axis=2).any(axis=1).all()


def test_chains_prune_candidates_before_full_distance_check():
    limits = chain_distance_limits(2)
    zeros = np.zeros(500, int)
    chains = chain_masks(np.full(500, UINT64_MAX), zeros, len(limits))
    fingerprints = np.random.default_rng(1).integers(2**64, size=500, dtype=np.uint64)
    fingerprints &= ~chains[0, 1]
    fingerprints[499] = fingerprints[7] ^ np.uint64(1 << 30 | 1 << 63)
    candidates = find_ring_candidates(zeros, fingerprints, chains, limits)
    pairs = [pair for a, b in candidates for pair in zip(a, b)]
    assert (7, 499) in pairs and len(pairs) < 5


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(2, 256), (2, 16), (1, 4), (3, 256)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, settings, max_distance, max_bucket
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(max_distance)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, 4 + n % 2))
        for n in range(900)
    }
    values = [
        value - 2**63 for value in cluster | {rng.getrandbits(64) for _ in range(50)}
    ]
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = link_fingerprints(df, max_distance, max_bucket).collect()
    expected = connected_components(values, near_pairs)
    assert connected_components(values, edges) == expected
    assert 50 < len(set(expected.values())) < len(values)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    # The 4,096 12-bit values form 159,744 pairs within Hamming distance 2.
    edges = link_fingerprints(spark.range(4096).toDF("fingerprint"), 2, 4096).collect()
    assert set(connected_components(range(4096), edges).values()) == {0}
    assert len(edges) < 5 * 4096


def test_edge_case_rows(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (3, text.upper().replace("É", "é")),
        (None, text),
        (5, other_text),
    ]
    rows += [(9, None), (8, ""), (10, " \t"), (None, "nameless")]
    result = group_by_simhash(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.component_id, row.kept) for row in result]
    assert sorted(actual, key=str) == sorted(
        [(5, 3, False), (5, 3, False), (3, 3, True), (None, 3, False), (5, 5, True)]
        + [(9, 8, False), (8, 8, True), (10, 8, False), (None, None, True)],
        key=str,
    )
    assert group_by_simhash(make_documents(spark, [])).collect() == []
