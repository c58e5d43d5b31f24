import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formcheck.llm import groups
from formcheck.llm.near_dedup import (
    group_near_duplicates,
    minhash_signatures,
    near_duplicate_report,
    shingle_sets,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    words_of,
)


def brute_force(rows, shingle_size):
    sets = {}
    for doc_id, text in rows:
        words = tuple(word.encode().lower() for word in words_of(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets[doc_id] = {hash(words[n : n + shingle_size]) for n in starts}
    components = {doc_id: doc_id for doc_id in sets}
    for (a, a_set), (b, b_set) in combinations(sets.items(), 2):
        if (
            a_set
            and 0.79 < len(b_set) / len(a_set) < 1.26
            and not a_set.isdisjoint(b_set)
        ):
            if 100 * len(a_set & b_set) >= 80 * len(a_set | b_set):
                low, high = sorted((components[a], components[b]))
                components = {
                    n: low if label == high else label
                    for n, label in components.items()
                }
    return [(n, len(sets[n]), components[n], components[n] == n) for n in sorted(sets)]


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force(sample_rows(sample_dir, "documents", "doc_id", "text"), 4)
    assert sorted(near_duplicate_report(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("tile_shingles", [4_000, 10**6])
def test_finds_pairs_dissimilar_to_bucket_center(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(groups, "TILE_HASHES", tile_shingles)
    rng = random.Random(1)
    passage = random_text(0, 100)
    # A shared passage puts these pairs in large LSH buckets, where they match no other member.
    texts = [passage]
    for pair in range(1, 150):
        texts += [
            f"{passage} {random_text(pair, 14)} {random_text(1000 * side + pair, 14)}"
            for side in (1, 2)
        ]
    # Add edited copies near the similarity threshold, then a long chain of overlapping texts.
    for _ in range(100):
        words = random_text(-5000, 60).split()
        for index in rng.sample(range(60), rng.randrange(3, 9)):
            words[index] = str(rng.random())
        texts.append(" ".join(words))
    texts += [
        " ".join(random_text(6000, 400).split()[n : n + 100]) for n in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = group_near_duplicates(
        make_documents(spark, rows), shingle_words=1, bands=10, band_bins=1
    )
    assert sorted(result.collect()) == brute_force(rows, 1)


def test_templated_pages_are_compared_once_using_only_deviations(spark, monkeypatch):
    rng = random.Random(2)
    template = random_text(1, 400).split()
    rows = []
    for doc_id in range(400):
        template[10:385:25] = [f"slot{slot}-{rng.randrange(30)}" for slot in range(15)]
        rows.append((doc_id, " ".join(template)))
    captured_tiles, build_tiles = [], groups._tiles
    monkeypatch.setattr(groups, "TILE_MEMBERS", 100)
    monkeypatch.setattr(
        groups,
        "_tiles",
        lambda df: captured_tiles.append(build_tiles(df)) or captured_tiles[-1],
    )
    expected = brute_force(rows, 4)
    assert (
        sorted(group_near_duplicates(make_documents(spark, rows), 4).collect())
        == expected
    )
    assert 200 < sum(is_kept for *_, is_kept in expected) < 380

    tile_rows = captured_tiles[0].collect()
    assert len({row.family for row in tile_rows}) == 1 and len(tile_rows) <= 5 * len(
        rows
    )
    assert max(len(row.deviations) for row in tile_rows) == 15 * 4


def test_buckets_with_low_overlap_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(groups, "TILE_MEMBERS", 2)
    chained_buckets = [
        (bucket, node, node) for bucket in range(3) for node in (bucket, bucket + 1)
    ]
    identical_buckets = [
        (bucket, node, node) for bucket in (10, 11) for node in (10, 11, 12)
    ]
    members = spark.createDataFrame(
        chained_buckets + identical_buckets, "bucket long, node long, component long"
    )
    sizes = Counter(
        row.family for row in groups._group_overlapping_buckets(members).collect()
    )
    assert sorted(sizes.values()) == [2, 2, 2, 3]


@pytest.mark.parametrize("max_words", [1, 10_000])
def test_bitmap_filter_keeps_all_matches_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(groups, "MAX_BITMAP_WORDS", max_words)
    nodes = spark.range(-3000, 3000).toDF("node")
    result = groups.filter_by_nodes(nodes, nodes.filter("node % 3 = 0")).collect()
    assert sorted(node for (node,) in result) == list(range(-3000, 3000, 3))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, random_text(1, 104)),
        (2, random_text(1, 84)),
        (3, random_text(2, 104)),
        (4, random_text(2, 83)),
    ]
    result = group_near_duplicates(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in result} == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.parametrize("n_words", [5, 50, 2000])
def test_minhash_agreement_estimates_jaccard_similarity(n_words):
    texts = [
        random_text(seed, size)
        for seed in range(100)
        for size in (n_words, n_words * 4 // 5)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 128)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.02)
    assert not np.any(signatures[:-2] == signatures[2:])


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two WORDS"),
        (4, "Two WORDS"),
        (5, "two\nwords"),
        (5, "É"),
        (6, "é"),
        (None, "two words"),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert Counter(map(tuple, result)) == {
        (1, 0, 1, True): 1,
        (2, 0, 2, True): 1,
        (3, 0, 3, True): 1,
        (4, 1, 4, True): 2,
        (5, 1, 4, False): 2,
        (6, 1, 6, True): 1,
        (None, 1, None, True): 1,
        (7, 199_996, 7, True): 1,
        (8, 199_997, 7, False): 1,
    }


def test_empty_table(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
