import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from formcheck.llm.language import (
    compute_code_lengths,
    is_typical_of_language,
    identify_languages,
    language_predictions,
    train_language_models,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = (
    "the weather is nice and the children are playing in the garden with their friends"
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden im großen garten"
)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        ("en", ENGLISH),
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "x"),
        ("fr", None),
        ("es", ""),
    ]
    return train_language_models(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def reference_code_length(training: bytes, text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    training = b" " * order + training
    text = b" " * order + text
    for pos in range(order, len(training)):
        for length in range(order + 1):
            context_counts[training[pos - length : pos]][training[pos]] += 1
    bits = 0
    for pos in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts[text[pos - length : pos]]:
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits += math.log2(total / counts.get(text[pos], len(counts)))
                if text[pos] in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(models):
    texts = [
        text.encode()
        for text in ("the garden", "", "schöne kinder", "日本語 zq", ENGLISH)
    ]
    expected = [
        [reference_code_length(training.encode(), text, 3) for text in texts]
        for training in (GERMAN, ENGLISH)
    ]
    assert list(models) == ["de", "en"]
    assert compute_code_lengths(models, texts) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(models):
    extended_bits = compute_code_lengths(
        models, [b"in the" + bytes([byte]) for byte in range(256)]
    )
    assert np.exp2(compute_code_lengths(models, [b"in the"]) - extended_bits).sum(
        axis=1
    ) == pytest.approx(1)


def test_long_text_is_encoded_without_truncation(models):
    bits_once, bits_twice, bits_many = compute_code_lengths(
        models, [b"the kinder " * n for n in (1, 2, 300_001)]
    ).T
    assert bits_many == pytest.approx(
        bits_once + 300_000 * (bits_twice - bits_once), rel=1e-10
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    result = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_mixed_and_unknown_languages_are_atypical_despite_high_scores(
    spark, sample_dir
):
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet")
    models = train_language_models(sample.filter("doc_id % 2 = 0"))
    is_typical = is_typical_of_language(sample.filter("doc_id % 4 = 1"), models).alias(
        "fits"
    )
    held_out_flags = (
        identify_languages(sample.filter("doc_id % 4 = 3"), models)
        .select(is_typical)
        .collect()
    )
    assert np.mean(held_out_flags) > 0.99

    long_texts = {
        lang: t
        for lang, t in sample_rows(sample_dir, "documents", "lang", "text")
        if t[900:]
    }
    mixed = f"{long_texts['en'][:900]} {long_texts['de'][:900]}"
    italian = "Questa mattina sono andato al mercato per comprare della frutta fresca"
    result = identify_languages(
        make_documents(spark, [(1, mixed), (2, italian), (3, None)]), models
    )
    assert [
        (round(row.score), row.fits)
        for row in result.select("score", is_typical).collect()
    ] == [
        (1, False),
        (1, False),
        (0, False),
    ]


def test_training_respects_byte_limit_and_covers_all_languages(spark):
    rows = [("big", random_text(n, 100)) for n in range(200)] + [
        ("one", random_text(-1, 5000))
    ]
    models = train_language_models(
        spark.createDataFrame(rows, LABELLED_SCHEMA), training_bytes=4000
    )
    assert list(models) == ["big", "one"]
    assert all(500 < len(tree[-1][2]) <= 2000 for tree in models.values())


def test_edge_case_rows(spark, models):
    mostly_german = f"{ENGLISH} " * 5_000 + f"{GERMAN} " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "THE CHILDREN"),
        (5, mostly_german),
    ] * 2
    result = identify_languages(
        with_conflicting_columns(make_documents(spark, rows)), models
    ).collect()
    assert [(row.lang_pred, round(row.score)) for row in result] == (
        [("und", 0)] * 3 + [("en", 1), ("de", 1)]
    ) * 2
    assert_extra_columns_preserved(result, {"score"})


def test_ties_resolve_to_first_language_alphabetically(spark):
    identical_texts = spark.createDataFrame(
        [("b", ENGLISH), ("a", ENGLISH)], LABELLED_SCHEMA
    )
    row = identify_languages(
        identical_texts, train_language_models(identical_texts)
    ).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_tables(spark, models):
    empty_models = train_language_models(spark.createDataFrame([], LABELLED_SCHEMA))
    result = identify_languages(
        make_documents(spark, [(1, "a"), (2, "b")]).coalesce(1), empty_models
    )
    assert [row[2:] for row in result.collect()] == [("und", 0.0, None, None)] * 2
    assert identify_languages(make_documents(spark, []), models).collect() == []
