"""All keys and passwords in this file are synthetic test data."""

import math
import random
import re
import string

import numpy as np
import pytest

from formcheck.llm.secret_scan import (
    build_training_samples,
    scan_secrets,
    secret_report,
    train_secret_model,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    sample_rows,
    sha256,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
REFERENCE_PATTERNS += [("hex", "[0-9a-f]+", 0, 24)]


def known_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    corpus = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return train_secret_model(build_training_samples(corpus))


def scan(spark, model, texts):
    rows = scan_secrets(make_documents(spark, list(enumerate(texts))), model).collect()
    return [[span[:3] for span in row.spans] for row in rows]


def test_report_matches_reference_patterns_without_flagging_prose(spark, sample_dir):
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    result = secret_report(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = known_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row[1:] == (*counts, sha256(serialized_spans), serialized_spans, 0)


def test_report_includes_random_key_matching_no_known_pattern(spark, tmp_path):
    text = "send q7Zx0Lw9vKj3RbT8yNc2Hd5MfUe1 with token=abcdef"
    make_documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_report(spark, str(tmp_path)).collect()
    assert row == (1, 1, 0, 0, sha256("assign:39:51"), "random:5:33,assign:39:51", 1)


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    texts = [
        f'😀 API_KEY = "AKIA{"Z" * 16}"',
        f"{'0' * 23}api_key:abcdef",
        "token=short",
        None,
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [
        row[1:5] for row in sorted(secret_report(spark, str(tmp_path)).collect())
    ] == [
        (1, 1, 0, sha256("assign:2:33,access:13:33")),
        (1, 0, 1, sha256("hex:0:24,assign:23:37")),
        (0, 0, 0, sha256("")),
        (0, 0, 0, sha256("")),
    ]


def test_likelihood_ratios_match_reference_implementation(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=30))
        for _ in range(40)
    ]
    samples_by_label = {
        True: keys[1:],
        False: ["readFileName", "write_file", "fileSize", "a"] * 10,
    }

    def log2_probability(token, samples):
        training_trigrams = [
            f"  {sample}"[n : n + 3] for sample in samples for n in range(len(sample))
        ]
        bits = 0
        for trigram in (f"  {token}"[n : n + 3] for n in range(len(token))):
            probability = 1 / 66
            for start, weight in ((2, 0.99), (1, 0.9), (0, 0.7)):
                next_chars = [
                    other[2]
                    for other in training_trigrams
                    if other[start:2] == trigram[start:2]
                ]
                weight_per_count = weight / (len(next_chars) + 66)
                probability *= 1 - weight_per_count * len(next_chars)
                probability += weight_per_count * next_chars.count(trigram[2])
            bits += math.log2(probability)
        return bits

    rows = [
        (sample, label)
        for label, samples in samples_by_label.items()
        for sample in samples
    ]
    model = train_secret_model(
        spark.createDataFrame(rows, "sample string, is_secret boolean")
    )
    (span,) = scan_secrets(make_documents(spark, [(1, keys[0])]), model).first().spans
    expected = log2_probability(keys[0], samples_by_label[True]) - log2_probability(
        keys[0], samples_by_label[False]
    )
    assert span.bits == pytest.approx(expected, abs=0.01)


def test_known_patterns_match_reference_on_fuzzed_text(spark, model):
    rng = random.Random(1)
    fragments = [
        "ToKeN",
        "api_key",
        "ſecret",
        "to\u212aen",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    fragments += ["AKIA", "ABCD0123", "0123456789ab", "abc"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan(spark, model, texts)
    ]
    assert actual == [known_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + string.digits, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(24, 48)))
        for alphabet in alphabets * 60
    ]
    actual = scan(spark, model, [f"é use {key} here" for key in keys])
    assert (
        np.mean(
            [spans == [("random", 6, 6 + len(key))] for spans, key in zip(actual, keys)]
        )
        > 0.97
    )

    identifiers = """
        calculateMonthlyInterest InvalidCredentialsWarning maximum_retry_attempts_2024
        KEYBOARD_SHORTCUT_MAPPING usr/share/fonts/truetype internationalization 4111222233334444
        how-to-bake-sourdough-bread Donaudampfschifffahrtsgesellschaft convertUtf8ToUtf16Bytes
        ---------------------------- 2023-11-30_quarterly_summary
    """.split()
    assert scan(spark, model, identifiers) == [[]] * len(identifiers)


def test_training_labels_determine_which_tokens_are_flagged(spark):
    rows = [("xyz" * 50, True), ("abc" * 50, False), (None, True), ("abc", None)]
    model = train_secret_model(
        spark.createDataFrame(rows, "sample string, is_secret boolean")
    )
    assert scan(spark, model, ["xyz" * 6, "abc" * 6]) == [[("random", 0, 18)], []]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "token=abcdef"),
        (4, "é " * 10**6 + "secret: hunter22"),
    ] * 2
    df = with_conflicting_columns(make_documents(spark, rows))
    result = scan_secrets(df, train_secret_model(build_training_samples(df))).collect()
    expected = [[], [], [("assign", 6, 12)], [("assign", 2_000_008, 2_000_016)]]
    assert [[span[:3] for span in row.spans] for row in result] == expected * 2
    assert_extra_columns_preserved(result, {"spans"})


def test_empty_table(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_secrets(
            empty_df, train_secret_model(build_training_samples(empty_df))
        ).collect()
        == []
    )
    assert not train_secret_model(build_training_samples(empty_df).limit(0)).any()
