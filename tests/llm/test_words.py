import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit

from formcheck.llm.groups import with_group_aggregates
from formcheck.llm.words import (
    SLICE_BYTES,
    hash_ngrams,
    iter_batch_slices,
    split_terms,
    split_words,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aaaab\0é😀\xa0 \t\n\x1c", max_size=60), min_size=1
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    words = split_words(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    ngrams = [
        tuple(doc_words[n : n + ngram_size])
        for doc_words in expected
        for n in range(len(doc_words))
    ]
    hashes = hash_ngrams(words, np.arange(len(ngrams)), ngram_size).tolist()
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * n + "y" + "x" * (39 - n) for n in range(40)] + [
        "x" * n for n in range(1, 41)
    ]
    assert len(set(split_words(pa.array(variants)).hashes)) == len(variants)


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["«Ça—VA», don't!", "ça va don t"]))
    assert terms.hashes[:4].tolist() == terms.hashes[4:].tolist()


def test_slices_cover_every_row_once():
    texts = pa.array([None, "x" * 3 * SLICE_BYTES, *["", "y" * 5000] * 2000])
    slices = list(iter_batch_slices(texts))
    assert [
        n for row_slice in slices for n in range(row_slice.start, row_slice.stop)
    ] == list(range(len(texts)))
    assert len(slices) > 8


def test_group_aggregates_are_added_to_every_row_of_a_hot_key(spark):
    df = spark.range(30_000).withColumn("key", greatest(col("id") - 9_999, lit(0)))
    result = with_group_aggregates(
        df, "key", col("id"), [count("*").alias("n")], having=col("n") > 1
    )
    assert sorted(result.select("id", "n").collect()) == [
        (n, 10_000) for n in range(10_000)
    ]
