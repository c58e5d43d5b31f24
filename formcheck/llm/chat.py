"""Encode conversations as token sequences with loss masks, and decode them for auditing.

    <s>[SYS]be brief[/SYS][INST]a question[/INST][ANSWER]the answer</s>[ROLE]tool[/ROLE]42[/TURN]

Sequences are built from token ids rather than a rendered string: each text is tokenized separately
and joined with markers, special tokens that ordinary text cannot produce. As a result, no token
spans two turns and the mask can be derived from the segment lengths. A literal marker in a text is
escaped with a backslash after its first character, so the decoded sequence is also unambiguous.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    lower,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE_START and ROLE_END.
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
MARKERS = [BOS_TOKEN, *sum(ROLE_MARKERS.values(), ()), ROLE_START, ROLE_END, TURN_END]

# Matches the first character of a marker, even if it is already escaped with backslashes.
ESCAPE_PATTERN = "|".join(
    rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in MARKERS
)
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that matches long whitespace runs in chunks to avoid a stack overflow.
ROBUST_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{64}(?=\s\s))*+\s+(?!\S)"
)

MAX_SPLIT_CONVERSATIONS = 10_000
FLUSH_TOKENS = 1 << 20

SEQUENCE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def chat_format_report(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize all conversations and report counts and digests for each one."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    vocabulary = read_vocabulary(vocabulary_path)
    return audit_sequences(format_conversations(turns, vocabulary), vocabulary)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read a byte-level BPE rank file, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


def escape(text: str) -> str:
    return re.sub(f"({ESCAPE_PATTERN})", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(rf"({ESCAPE_PATTERN})\\", r"\1", text)


class ChatTemplate:
    """Chat template for a vocabulary. Marker ids start after the highest vocabulary id."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.first_reserved = max(vocabulary.values()) + 1
        self.ids = {marker: self.first_reserved + i for i, marker in enumerate(MARKERS)}
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=ROBUST_SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens=self.ids,
        )

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def segments(
        self, role: str, text: str, train_on_eos: bool
    ) -> list[tuple[list[int], bool]]:
        """Encode a turn as a list of (token ids, include in loss) segments."""
        if role in ROLE_MARKERS:
            prefix, suffix = ([self.ids[marker]] for marker in ROLE_MARKERS[role])
        else:
            prefix = [self.ids[ROLE_START], *self.encode(role), self.ids[ROLE_END]]
            suffix = [self.ids[TURN_END]]
        in_loss = role == "assistant"
        return [
            (prefix, False),
            (self.encode(text), in_loss),
            (suffix, in_loss and train_on_eos),
        ]

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode a sequence into (role, text) pairs, splitting only on marker ids."""
        roles = {end_marker: role for role, (_, end_marker) in ROLE_MARKERS.items()}
        marker_positions = np.flatnonzero(ids >= self.first_reserved).tolist()
        turns = []
        for start, end in zip(marker_positions, marker_positions[1:]):
            marker = MARKERS[ids[end] - self.first_reserved]
            text = unescape(self.encoding.decode(ids[start + 1 : end].tolist()))
            if marker == ROLE_END:
                roles[TURN_END] = text
            elif marker in roles:
                turns.append((roles[marker], text))
        return turns

    def masked_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the tokens where ``mask`` is true, excluding markers."""
        edges = np.flatnonzero(
            np.diff(np.r_[False, mask & (ids < self.first_reserved), False])
        )
        spans = (ids[start:stop].tolist() for start, stop in edges.reshape(-1, 2))
        return "".join(unescape(self.encoding.decode(span)) for span in spans)


def format_conversations(
    turns: DataFrame,
    vocabulary: dict[bytes, int],
    train_on_eos: bool = True,
    block_turns: int = 4096,
    part_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize ``turns`` (conv_id, turn, role, text) into ``input_ids`` and a ``loss_mask``.

    The mask is true for assistant text and, with ``train_on_eos``, for the EOS token after it.

    Most conversations produce a single row with ``is_whole`` set. Those with over ``block_turns``
    turns are partitioned into blocks by turn number, and a new part starts at the first turn
    boundary after ``part_tokens`` tokens. Concatenating the rows in ``block``, ``part`` order gives
    the full sequence.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocabulary = turns.sparkSession.sparkContext.broadcast(vocabulary)
    conv_id = col("conv_id")
    turns = turns.select(
        conv_id.cast("long"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )

    # Only the longest conversations are split. Any beyond the limit has under 1/10,000 of all turns.
    block = floor(col("turn") / block_turns)
    longest_conversations = (
        turns.groupBy(conv_id.alias("long_id"))
        .agg(count("*").alias("n_turns"), F.min(block).alias("first_block"))
        .where(col("n_turns") > block_turns)
        .orderBy(desc("n_turns"), "long_id")
        .limit(MAX_SPLIT_CONVERSATIONS)
    )
    sorted_turns = (
        turns.join(
            broadcast(longest_conversations), conv_id.eqNullSafe(col("long_id")), "left"
        )
        .withColumn("block", coalesce(block - col("first_block"), lit(0)))
        .select(
            *turns.columns, "block", col("first_block").isNotNull().alias("is_split")
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(broadcast_vocabulary.value)
        rows, n_buffered_tokens = [], 0
        for row, segments in _encode_parts(
            batches, template, train_on_eos, part_tokens
        ):
            ids = np.array(
                [token for tokens, _ in segments for token in tokens], np.int32
            )
            # Build the mask as a prefix sum of the loss flag's deltas at each segment offset.
            offsets = np.cumsum([0, *(len(tokens) for tokens, _ in segments)])
            deltas = np.diff([0, *(int(in_loss) for _, in_loss in segments), 0])
            mask = np.cumsum(np.bincount(offsets, deltas))[:-1] > 0
            rows.append({**row, "input_ids": ids, "loss_mask": mask})
            n_buffered_tokens += len(ids)
            if n_buffered_tokens >= FLUSH_TOKENS:
                yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)
                rows, n_buffered_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)

    return sorted_turns.mapInArrow(build_sequences, from_arrow_schema(SEQUENCE_SCHEMA))


def _encode_parts(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    train_on_eos: bool,
    part_tokens: int,
) -> Iterator[tuple[dict, list]]:
    """Encode a stream of sorted turns, yielding each part's metadata and segments."""
    turns = (turn for batch in batches for turn in batch.to_pylist())
    blocks = groupby(turns, itemgetter("conv_id", "block", "is_split"))
    for (conv_id, block, is_split), group in blocks:
        row = {"conv_id": conv_id, "block": block, "part": 0, "is_whole": not is_split}
        segments = [([template.ids[BOS_TOKEN]], False)] if block == 0 else []
        n_tokens = 0
        for turn in group:
            if n_tokens >= part_tokens:
                row["is_whole"] = False
                yield row, segments
                row = {**row, "part": row["part"] + 1}
                segments = []
                n_tokens = 0
            turn_segments = template.segments(turn["role"], turn["text"], train_on_eos)
            segments += turn_segments
            n_tokens += sum(len(tokens) for tokens, _ in turn_segments)
        yield row, segments


def audit_sequences(sequences: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Decode formatted sequences and compute audit counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` use the unescaped text selected by the loss mask. ``formatted_chars`` counts
    the code points in the decoded sequence, including markers and escapes.
    """
    broadcast_vocabulary = sequences.sparkSession.sparkContext.broadcast(vocabulary)
    count_cols = [
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_tokens",
        "n_loss_tokens",
    ]
    metadata_cols = ["conv_id", "block", "part", "is_whole"]
    decoded_schema = pa.schema(
        [
            *map(SEQUENCE_SCHEMA.field, metadata_cols),
            ("turns", pa.binary()),
            ("loss", pa.binary()),
        ]
        + [(name, pa.int64()) for name in count_cols]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode rows, emitting digests for whole conversations and text for split ones."""
        template = ChatTemplate(broadcast_vocabulary.value)
        for batch in batches:
            rows = batch.select(metadata_cols).to_pylist()
            for row, ids, mask in zip(rows, batch["input_ids"], batch["loss_mask"]):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                turns, loss_text = template.turns(ids), template.masked_text(ids, mask)
                formatted = template.encoding.decode(ids.tolist())
                row.update(
                    zip(
                        count_cols,
                        (*map(len, (turns, loss_text, formatted, ids)), mask.sum()),
                    )
                )
                transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
                for name, content in (
                    ("turns", transcript.encode()),
                    ("loss", loss_text.encode()),
                ):
                    row[name] = (
                        hashlib.sha256(content).digest() if row["is_whole"] else content
                    )
            yield pa.RecordBatch.from_pylist(rows, decoded_schema)

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum counts and hash each conversation's parts in order, as digests cannot be merged."""
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = []
        for conv_id, group in groupby(parts, itemgetter("conv_id")):
            row = {"conv_id": conv_id, **dict.fromkeys(count_cols, 0)}
            hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
            for part in group:
                row.update({name: row[name] + part[name] for name in count_cols})
                for name, hasher in hashers.items():
                    hasher.update(part[name])
                    row[name] = part[name] if part["is_whole"] else hasher.digest()
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, decoded_schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, decoded_schema)

    return (
        sequences.mapInArrow(decode, from_arrow_schema(decoded_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(aggregate_parts, from_arrow_schema(decoded_schema))
        .select(
            "conv_id",
            "n_turns",
            lower(F.hex("turns")).alias("turns_sha256"),
            "loss_chars",
            lower(F.hex("loss")).alias("loss_sha256"),
            *count_cols[2:],
        )
    )
