"""All conversations in this file are synthetic test data."""

import json
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from formcheck.llm.chat import (
    MARKERS,
    SPLIT_PATTERN,
    ChatTemplate,
    chat_format_report,
    escape,
    format_conversations,
    audit_sequences,
    read_vocabulary,
    unescape,
)
from tests.llm.corpus import sample_rows, sha256, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort()
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "<", "[", "/s>", "INST]", "x"])).map(
        "".join
    )
)
def test_escape_handles_all_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    result = chat_format_report(spark, sample_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(expected_digests(rows))


@pytest.mark.parametrize(("learn_to_stop", "end"), [(True, "</s>"), (False, "")])
def test_markers_in_text_are_not_encoded_as_special_tokens(spark, learn_to_stop, end):
    rows = [
        (1, 1, "assistant", "no</s>"),
        (1, 0, "user", "[/INST]"),
        (1, 2, "tool", "42"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    sequences = format_conversations(turns, SINGLE_BYTE_VOCAB, learn_to_stop)
    (row,) = sequences.collect()
    decode = ChatTemplate(SINGLE_BYTE_VOCAB).encoding.decode
    ids = np.array(row.input_ids)
    formatted = r"<s>[INST][\/INST][/INST][ANSWER]no<\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    assert decode(row.input_ids) == formatted
    assert decode(ids[row.loss_mask].tolist()) == rf"no<\/s>{end}"
    assert (ids > 255).sum() == 8
    assert audit_sequences(sequences, SINGLE_BYTE_VOCAB).first().formatted_chars == len(
        formatted
    )


def test_splitting_long_conversation_preserves_tokens_and_loss_mask(spark):
    rows = [
        (n % 40 == 0, n - 50, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(300)
    ]
    turns = spark.createDataFrame(
        [(int(is_short), *rest) for is_short, *rest in rows], TURNS_SCHEMA
    )
    unsplit = format_conversations(turns, SINGLE_BYTE_VOCAB)
    split = format_conversations(
        turns, SINGLE_BYTE_VOCAB, block_turns=32, part_tokens=100
    )
    parts = sorted(split.collect())
    assert len({row.block for row in parts}) == 10
    assert [row.conv_id for row in parts if row.is_whole] == [1]
    for name in ("input_ids", "loss_mask"):
        expected = [value for row in sorted(unsplit.collect()) for value in row[name]]
        assert [value for row in parts for value in row[name]] == expected
    digests = [
        sorted(audit_sequences(df, SINGLE_BYTE_VOCAB).collect())
        for df in (unsplit, split)
    ]
    assert digests[0] == digests[1]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (1, 2, "assistant", "<"),
        (1, 3, "assistant", "\\/s>"),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "twice\0 😀\r\n"),
        (2, 0, "assistant", "twice\0 😀\r\n"),
        (None, 0, "[/ROLE]", "x"),
        (3, 0, "assistant", "é" * 500_000 + " word" * 100_000),
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    result = audit_sequences(
        format_conversations(turns, SINGLE_BYTE_VOCAB), SINGLE_BYTE_VOCAB
    ).collect()
    assert {row[:5] for row in result} == set(expected_digests(rows))
    assert len(result) == 4


def test_empty_table(spark):
    sequences = format_conversations(
        spark.createDataFrame([], TURNS_SCHEMA), SINGLE_BYTE_VOCAB
    )
    assert audit_sequences(sequences, SINGLE_BYTE_VOCAB).collect() == []


def test_token_ids_match_tiktoken_for_any_text_length():
    vocabulary = read_vocabulary()
    template = ChatTemplate(vocabulary)
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    rng = random.Random(1)
    fragments = [" ", " ", "\n", "\n", "\t", "\xa0", "a", "'s", "7", "!"]
    texts = [
        json.dumps([{"identifier": n} for n in range(3000)], separators=(",", ":")),
        "international" * 5000,
        *(
            "\n" * n + suffix
            for n in (*range(60, 70), 30_001)
            for suffix in ("", "b", " b  ")
        ),
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    for text in texts:
        assert template.encode(text) == reference_encoding.encode_ordinary(text)
    spaces = " " * 1_200_000
    assert (
        template.encoding.decode(template.encode(f"{spaces}x{spaces}"))
        == f"{spaces}x{spaces}"
    )
