import random
import re
from collections import Counter

import numpy as np
import pytest

from formcheck.llm import divergence
from formcheck.llm.divergence import (
    audit_sources,
    smoothed_probabilities,
    source_divergence,
)
from formcheck.llm.divergence_sql import SOURCE_DIVERGENCE
from formcheck.llm.vocabulary import build_vocabulary, count_terms
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

SCHEMA = "lang string, source string, text string"
# Includes terms that differ only in case and terms that sort differently in UTF-8 and UTF-16.
WORDS = ["the", "The", "THE", "É", "é", "a", "ab", "abc", "b", "￮", "😀", "x y", "zz"]


def edge_case_corpus():
    rng = random.Random(3)

    def make_text():
        words = rng.choices(WORDS[: rng.randint(1, len(WORDS))], k=rng.randint(0, 30))
        return "".join(
            word + rng.choice([" ", "\n", "_", "7", "\x00", "[", "`"]) for word in words
        )

    sources = ["web", "books", "😀", "￮", "", None]
    rows = [
        (rng.choice(["en", "e", "", None]), rng.choice(sources), make_text())
        for _ in range(300)
    ]
    return [
        *rows,
        *[("en", "twin a", "tie knot"), ("en", "twin b", "knot tie")] * 5,
        *[("en", "web", "almost")] * 9,
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("en", "long", "zz " * 500_000 + "q" * 100_000),
        ("rare", "web", "the"),
        ("rare", "books", ""),
        ("alone", "web", "the"),
    ]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("divergence")
    documents = with_conflicting_columns(
        spark.createDataFrame(edge_case_corpus(), SCHEMA).coalesce(3)
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_audit_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = source_divergence(spark, data_dir)
    assert_matches_sql(result, SOURCE_DIVERGENCE, data_dir, "documents")
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


def test_audit_matches_sql_with_many_shards_blocks_and_bands(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(divergence, "BAND_SOURCES", 3)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = audit_sources(documents, shard_bytes=20, block_terms=4)
    assert_matches_sql(result, SOURCE_DIVERGENCE, odd_dir, "documents")


def test_ordinals_are_sorted_and_counts_match_with_and_without_broadcast(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [tuple(value or "" for value in row) for row in edge_case_corpus()]
    documents = spark.createDataFrame(rows, SCHEMA)
    vocabulary = build_vocabulary(documents, min_documents=10, shard_bytes=30)
    terms = sorted(vocabulary.terms.collect(), key=lambda row: row.ordinal)
    keys = [row.lang.encode() + b"\xff" + row.term.encode() for row in terms]
    assert [row.ordinal for row in terms] == list(range(len(terms))) and keys == sorted(
        set(keys)
    )
    assert len(vocabulary.first_keys) > 3

    ordinals = {(row.lang, row.term): row.ordinal for row in terms}
    assert ("en", "tie") in ordinals and ("en", "almost") not in ordinals
    expected = Counter(
        (source, ordinals[lang, term])
        for lang, source, text in rows
        for term in re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        if (lang, term) in ordinals
    )
    for max_broadcast_bytes in (vocabulary.n_bytes, vocabulary.n_bytes - 1):
        counts = [
            ((row.source, 5 * row.block + offset), n)
            for row in count_terms(
                documents, vocabulary, max_broadcast_bytes, 5
            ).collect()
            for offset, n in zip(row.places, row.counts)
        ]
        assert sorted(counts) == sorted(expected.items())


def test_audit_matches_hand_computed_example(spark):
    documents = spark.createDataFrame(
        [("en", "x", "a a a b"), ("en", "y", "b, b; b A")], SCHEMA
    )
    # Smoothed probabilities are 5/8 and 3/8 in source x, the reverse in y, and 1/2 language-wide.
    assert sorted(audit_sources(documents, min_documents=2).collect()) == [
        ("en", "x", "pair", "y", 124_999_998, 1),
        ("en", "x", "term", "a", 13_888_888, 1),
        ("en", "y", "pair", "x", 124_999_998, 1),
        ("en", "y", "term", "b", 13_888_888, 1),
    ]


def test_empty_table_or_vocabulary(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    documents = spark.createDataFrame([(None, None, None), (None, "x", "word")], SCHEMA)
    assert sorted(audit_sources(documents).collect()) == [
        ("", "", "pair", "x", 0, 1),
        ("", "x", "pair", "", 0, 1),
    ]


def test_smoothed_probabilities_are_exact_for_large_counts():
    n, total = 3 * 10**12 + 1, 10**13 + 7
    assert (
        smoothed_probabilities(np.array(n), np.array(total))
        == 1 + 10**9 * (n + 2) // total
    )
