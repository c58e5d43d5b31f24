import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from formcheck.llm import groups
from formcheck.llm.fingerprints import (
    ANCHOR_WORDS,
    compare_fingerprints,
    fingerprint_classes,
    match_fingerprints,
    pruned_jaccard,
    spot_signatures,
)
from formcheck.llm.neighbors import with_next_text
from formcheck.llm.words import split_terms
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)


def chains(text, length=3, distance=1):
    words = text.split()
    hashes = split_terms(pa.array([text])).hashes

    def is_fallback_anchor(n):
        is_local_min = 0 < n < len(words) - 1 and hashes[n] < min(
            hashes[n - 1], hashes[n + 1]
        )
        return (n == 0 or is_local_min) and set(ANCHOR_WORDS).isdisjoint(
            words[max(0, n - 8) : n + 9]
        )

    anchor_indices = [
        n
        for n, word in enumerate(words)
        if word in ANCHOR_WORDS or is_fallback_anchor(n)
    ]
    result = set()
    for index in anchor_indices:
        content_words = [
            word for word in words[index + 1 :] if word not in ANCHOR_WORDS
        ]
        result.add((words[index], *content_words[distance - 1 :: distance][:length]))
    return frozenset(result)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force(sets, min_percent):
    classes = {doc_id: doc_id for doc_id in sets}
    for (a, a_set), (b, b_set) in combinations(sets.items(), 2):
        overlap = len(a_set & b_set)
        if overlap and 100 * overlap >= min_percent * len(a_set | b_set):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                n: low if label == high else label for n, label in classes.items()
            }
    return [(n, len(sets[n]), classes[n]) for n in sorted(sets)]


def edited_articles():
    rng = random.Random(1)
    vocabulary = ["the", "the", "a", "is", "of", "and", *random_text(1, 8).split()]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randrange(2, 150))
        for _ in range(8):
            texts.append(" ".join(words))
            words = words[: max(1, len(words) - rng.randrange(8))]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return texts


@pytest.mark.parametrize(("length", "distance"), [(3, 1), (2, 2)])
def test_signature_similarity_matches_word_chain_jaccard(spark, length, distance):
    texts = edited_articles()
    pairs = list(zip(texts, texts[1:]))
    a, b = (spot_signatures(col(name), length, distance)["signatures"] for name in "ab")
    result = spark.createDataFrame(pairs, "a string, b string").select(
        pruned_jaccard(a, b)
    )
    expected = [
        jaccard(*(chains(text, length, distance) for text in pair)) for pair in pairs
    ]
    assert [similarity for (similarity,) in result.collect()] == expected


@pytest.mark.parametrize(("min_percent", "tile_hashes"), [(50, 10**6), (80, 100)])
def test_matching_links_all_similar_pairs(spark, monkeypatch, min_percent, tile_hashes):
    monkeypatch.setattr(groups, "TILE_HASHES", tile_hashes)
    # With the edit chains shuffled, a text's lowest-id candidate is often too dissimilar to match.
    texts = edited_articles()
    random.Random(2).shuffle(texts)
    result = match_fingerprints(
        make_documents(spark, list(enumerate(texts))), min_percent
    )
    assert sorted(result.collect()) == brute_force(
        dict(enumerate(map(chains, texts))), min_percent
    )


def test_classes_match_brute_force(spark, sample_dir):
    documents = make_documents(
        spark, sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    signature_rows = documents.select(
        "doc_id", spot_signatures(col("text"))["signatures"]
    ).collect()
    expected = brute_force(
        {doc_id: set(signatures) for doc_id, signatures in signature_rows}, 80
    )
    assert any(doc_id != class_id for doc_id, _, class_id in expected)
    assert sorted(fingerprint_classes(spark, sample_dir).collect()) == expected


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = "The council approved new buses. A driver praised quiet engines"
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}!!\nShare Print",
        None,
        "",
        "?",
    ]
    result = make_documents(spark, list(enumerate(texts))).select(
        spot_signatures(col("text"))
    )
    original, with_boilerplate, *blank = (
        row[0].fingerprint for row in result.collect()
    )
    assert original == with_boilerplate != ""
    assert blank == ["", "", ""]


def test_lists_do_not_match_on_shared_footer_alone(spark):
    footer = "Subscribe to the newsletter"
    lists = [random_text(1, 60), random_text(2, 60), f"{random_text(1, 60)} extra"]
    lists += [f"{random_text(seed, 60)} {'the ' * 40}" for seed in (3, 4)]
    rows = [(n, f"{entries}\n{footer}") for n, entries in enumerate(lists)]
    result = sorted(match_fingerprints(make_documents(spark, rows)).collect())
    assert [row.class_id for row in result] == [0, 1, 0, 3, 4]


def test_word_insertion_changes_few_signatures_at_any_anchor_density(spark):
    rng, pairs = random.Random(3), []
    for words_per_anchor in (2, 5, 9, 10, 11, 17, 18, 19, 40, 1000):
        words = random_text(words_per_anchor, 500).split()
        words[1::words_per_anchor] = ["the"] * len(words[1::words_per_anchor])
        for index, word in (
            (0, "x"),
            (500, "x"),
            (rng.randrange(500), "x"),
            (250, "the"),
        ):
            pairs.append(
                (" ".join(words), " ".join([*words[:index], word, *words[index:]]))
            )
    pairs_df = spark.createDataFrame(pairs, "text string, longer string")
    result = compare_fingerprints(pairs_df, {"longer": "longer"}, 0.8).collect()
    for row, (a, b) in zip(result, (map(chains, pair) for pair in pairs)):
        assert (
            row.near_longer == jaccard(a, b) and len(a ^ b) <= 10 and row.matches_longer
        )


def test_compares_each_document_with_next_including_edge_cases(spark):
    rows = [
        *enumerate(edited_articles()),
        (5, "the same id"),
        (None, "no id"),
        (7, None),
        (7, ""),
    ]
    neighbors = with_next_text(with_conflicting_columns(make_documents(spark, rows)))
    neighbors = with_conflicting_columns(neighbors).withColumn(
        "fingerprint", lit("extra")
    )
    result = compare_fingerprints(neighbors, {"next": "next_text"}, 0.8).collect()

    ordered = sorted(
        (-1 if doc_id is None else doc_id, text or "") for doc_id, text in rows
    )
    expected = [
        (
            text,
            next_text,
            jaccard(chains(text), chains(next_text)) if text or next_text else 1.0,
        )
        for (_, text), (_, next_text) in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert sorted((row.text, row.next_text, row.near_next) for row in result) == sorted(
        expected
    )
    assert all(row.matches_next == (row.near_next >= 0.8) for row in result)
    assert with_next_text(make_documents(spark, [])).collect() == []


def test_empty_sets_match_only_other_empty_sets(spark):
    sets = spark.createDataFrame([([], []), ([], [1])], "a array<long>, b array<long>")
    assert sets.select(pruned_jaccard(col("a"), col("b"))).collect() == [(1.0,), (0.0,)]


def test_edge_case_rows(spark):
    long_text = random_text(1, 100_000).replace(" a", " the a")
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "x"),
        (3, "x"),
        (4, long_text),
        (5, f"{long_text} the end"),
    ]
    # Add two texts with the same id, and a pair that shares exactly four of five signatures.
    four_chains = " ".join(f"the {random_text(n, 3)}" for n in range(4))
    rows += [
        (6, "x"),
        (6, "y"),
        (7, "Y!"),
        (8, four_chains),
        (9, f"{four_chains} the fifth"),
    ]
    result = match_fingerprints(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.class_id) for row in result) == Counter(
        [(1, 1), (2, 2), (None, None), (3, 3), (3, 3), (4, 4), (5, 4)]
        + [(6, 3), (6, 3), (7, 3), (8, 8), (9, 8)]
    )


def test_empty_table(spark):
    assert match_fingerprints(make_documents(spark, [])).collect() == []
