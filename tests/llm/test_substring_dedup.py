import random
from collections import Counter

import pytest

from formcheck.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    repeated_passage_report,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    sample_rows,
    sha256,
    with_conflicting_columns,
    words_of,
)


def brute_force(rows, size):
    tokenized_docs = [tuple(words_of(text)) for _, text in rows]
    ngram_counts = Counter(
        words[n : n + size]
        for words in tokenized_docs
        for n in range(len(words) - size + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            n
            for n in range(len(words) - size + 1)
            if ngram_counts[words[n : n + size]] > 1
        ]
        removed_indices = {start + n for start in starts for n in range(size)}
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped_text


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert (
        len(
            {
                (a - b) % period
                for a in DIFFERENCE_COVERS[period]
                for b in DIFFERENCE_COVERS[period]
            }
        )
        == period
    )


def test_report_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*fields, sha256(deduped_text))
        for *fields, deduped_text in brute_force(rows, 35)
    ]
    assert sorted(repeated_passage_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_removes_window_length_repeats_but_not_shorter_ones_at_all_offsets(spark):
    rows = []
    for pair_index in range(2 * 21 * 21):
        passage = random_text(pair_index, 35 - pair_index % 2)
        for offset in divmod(pair_index // 2, 21):
            rows.append(
                (len(rows), f"{random_text(10_000 + len(rows), offset)} {passage}")
            )
    result = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert {(row.doc_id // 2 % 2, row.n_removed) for row in result} == {(0, 35), (1, 0)}


@pytest.mark.parametrize("size", [1, 6, 12])
def test_overlapping_repeats_match_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = [str(n) for n in range({1: 3000, 6: 4, 12: 2}[size])]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for n in range(40)
    ]
    result = remove_repeated_passages(make_documents(spark, rows), size).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in result
    ]
    assert sorted(actual) == list(brute_force(rows, size))


def test_edge_case_rows(spark):
    passage = random_text(1, 40)
    duplicate_text = random_text(2, 50)
    long_text = random_text(3, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, "another text under that id"),
        (None, f"first\tline\n{passage}\nlast  line"),
        (5, f"{long_text} {passage}"),
        (6, "la " * 36),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result
    ) == {
        (1, None, 0, 0): 1,
        (2, "", 0, 0): 1,
        (3, " \n", 0, 0): 1,
        (4, "", 50, 50): 2,
        (4, "another text under that id", 5, 0): 1,
        (None, "first\tline\nlast  line", 44, 40): 1,
        (5, f"{long_text} ", 300_040, 40): 1,
        (6, "", 36, 36): 1,
    }
    assert_extra_columns_preserved(result, {"n_words", "n_removed"})


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
