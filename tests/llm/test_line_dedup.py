import random
from collections import Counter

import pytest

from formcheck.llm.line_dedup import deduplicated_lines, remove_repeated_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)


def line_windows(lines, size):
    nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
    for length in range(1, size + 1):
        for start in range(len(nonblank_indices) - length + 1):
            indices = nonblank_indices[start : start + length]
            yield tuple(
                lines[n].strip() for n in indices
            ), indices, indices == nonblank_indices


def brute_force(rows, size, min_chars=30, min_count=10):
    doc_lines = [
        (doc_id, text.split("\n") if text else []) for doc_id, text in sorted(rows)
    ]
    doc_freq = Counter(
        window
        for _, lines in doc_lines
        for window in {window for window, *_ in line_windows(lines, 1)}
    )
    seen_windows, seen_docs = set(), set()
    for doc_id, lines in doc_lines:
        removed_indices = set()
        for window, indices, is_whole_doc in line_windows(lines, size):
            is_long = len(window) == size or len("".join(window)) >= min_chars
            is_duplicate_doc = is_whole_doc and window in seen_docs
            is_frequent = doc_freq[window] >= max(min_count, len(rows) / 100)
            has_word = any(character.isalnum() for character in "".join(window))
            if window in seen_windows and (
                is_duplicate_doc or has_word and (is_long or is_frequent)
            ):
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
            if is_whole_doc:
                seen_docs.add(window)
        kept_lines = [line for n, line in enumerate(lines) if n not in removed_indices]
        yield doc_id, "\n".join(kept_lines), len(lines), len(removed_indices)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = list(
        brute_force(sample_rows(sample_dir, "documents", "doc_id", "text"), 3)
    )
    assert sorted(deduplicated_lines(spark, sample_dir).collect()) == expected
    assert any(n_removed for *_, n_removed in expected)


# No line reaches the larger min_count, so the frequency rule cannot mask a winnowing miss.
@pytest.mark.parametrize("min_count", [10, 10**6])
@pytest.mark.parametrize("size", [1, 2, 5])
def test_windows_of_frequent_lines_match_brute_force(spark, size, min_count):
    rng = random.Random(size)
    lines = ["", " ", "a", " a\r", *map(str, range({1: 900, 2: 40, 5: 3}[size]))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(60)]
    result = remove_repeated_lines(
        make_documents(spark, rows), size, min_count=min_count
    )
    assert sorted(result.collect()) == list(
        brute_force(rows, size, min_count=min_count)
    )


def test_removes_one_or_two_line_duplicates_unless_possibly_coincidental(spark):
    paragraph = random_text(1, 150)
    line_pair = f"{random_text(2, 3)}\n\n{random_text(3, 3)}"
    original = f"{paragraph}\nYes.\n{line_pair}\n{'x' * 29}\n{'y' * 30}"
    cases = [
        (original, original),
        (paragraph, ""),
        (f"a\n{paragraph}\nYes.\nb", "a\nb"),
        (f"c\n{line_pair}\nd", "c\nd"),
        (f"{'x' * 29}\nYes.\n{'y' * 30}", f"{'x' * 29}\nYes."),
        ("Yes.", "Yes."),
        ("Yes.", ""),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    result = sorted(remove_repeated_lines(make_documents(spark, rows)).collect())
    assert [row.text for row in result] == [cleaned for _, cleaned in cases]


def test_removes_short_line_at_frequency_threshold(spark):
    frequent = [(n, f"{random_text(n, 9)}\nLog in") for n in range(10)]
    rare = [(n, f"{random_text(n, 9)}\nThanks") for n in range(10, 19)]
    # Duplicate rows count as one document, so they do not inflate line frequencies.
    result = remove_repeated_lines(make_documents(spark, frequent + rare * 2))
    expected = (
        frequent[:1] + [(n, random_text(n, 9)) for n in range(1, 10)] + sorted(rare * 2)
    )
    assert sorted(result.select("doc_id", "text").collect()) == expected


def test_frequency_threshold_scales_with_corpus_size(spark):
    rows = [
        (n, f"{random_text(n, 9)}\n{'Log in' if n < 20 else 'Thanks'}")
        for n in range(39)
    ]
    rows += [(n, random_text(n, 9)) for n in range(39, 2000)]
    result = remove_repeated_lines(make_documents(spark, rows)).filter("n_removed > 0")
    assert sorted(row.doc_id for row in result.collect()) == list(range(1, 20))


def test_keeps_punctuation_only_lines_regardless_of_frequency(spark):
    code = "/{2}/\nint f{0}(int x)\n{{\n    if (x > {0}) {{\n        return {1};\n    }}\n}}\n;"
    rows = [(n, code.format(n, 7 * n, "*" * 40)) for n in range(30)]
    result = remove_repeated_lines(make_documents(spark, rows))
    assert sorted(result.select("doc_id", "text").collect()) == rows


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb\nc"),
        (3, "top\n\na\n\n b\nc\n"),
        (4, "x\ny\nz"),
        (4, "x\ny\nz"),
        (5, f"{long_text}\n{long_text}\nend"),
        (6, "p\nq\nr"),
        (6, "p\nq\nr "),
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(make_documents(spark, rows))
    )
    result = cleaned.filter(
        ~cleaned["text"].eqNullSafe("a filter on the new text")
    ).collect()
    assert Counter(
        (r.doc_id, r.text and r.text.strip(" "), r.n_removed) for r in result
    ) == {
        (1, None, 0): 1,
        (2, "", 0): 1,
        (None, "a\nb\nc", 0): 1,
        (3, "top\n\n", 4): 1,
        (4, "x\ny\nz", 0): 2,
        (5, f"{long_text}\nend", 60_000): 1,
        (6, "p\nq\nr", 0): 1,
        (6, "", 3): 1,
    }
    assert_extra_columns_preserved(result, {"n_removed"})


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
