"""Build per-language vocabularies as transducers and use them to count terms in a corpus.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Its *key* consists
of its language, a separator and the term. The retained keys are sorted and numbered, so each
language's terms have consecutive ordinals in UTF-8 byte order. A vocabulary grows with its corpus,
so the sorted keys are split into shards of bounded size, and tasks build one transducer per shard.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from formcheck.llm.transducer import TRANSDUCER_SCHEMA, Transducer
from formcheck.llm.words import iter_batch_slices
from formcheck.sources.folders import new_run_folder

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
# Number of rows a task buffers for map-side aggregation before the shuffle.
BUFFERED_ROWS = 1_000_000
NUM_SALTS = 16
SHARD_SCHEMA = (
    f"first_key binary, keys array<binary>, n_bytes long, {TRANSDUCER_SCHEMA}"
)

# Counts are shuffled as *count blocks*: one source's counts for a block of consecutive ordinals.
BLOCK_TERMS = 2048
COUNT_BLOCK_KEYS = ["lang", "source", "block"]
COUNT_BLOCK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "block": pa.int64(),
        "places": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int64()),
    }
)
# Number of terms to buffer. Each distinct term in the buffer needs only one transducer lookup.
BUFFERED_TERMS = 4_000_000
# A large source has count blocks from every task, so pre-aggregate in groups of this many tasks.
TASKS_PER_SUM = 256


class Vocabulary(NamedTuple):
    terms: DataFrame  # One row per retained term: lang, term and ordinal.
    shards: DataFrame  # One row per shard: its index and transducer.
    first_keys: (
        np.ndarray
    )  # Minimum key of each shard; first_ordinals holds its ordinal.
    first_ordinals: np.ndarray
    n_bytes: int  # Total size of all transducers.


def build_vocabulary(
    texts: DataFrame, min_documents: int, shard_bytes: int = 1 << 20
) -> Vocabulary:
    """Build a vocabulary of terms with a document frequency of at least ``min_documents``.

    Terms are read from ``text`` and counted per ``lang``. Columns must not contain nulls. A shard
    holds at most ``shard_bytes`` of keys plus one extra key. Only one row per shard is collected
    to the driver.
    """
    spark = texts.sparkSession
    run_dir = new_run_folder(spark, "vocabulary")
    (
        texts.select("lang", "text")
        .mapInArrow(
            lambda batches: _sum_by_key(_document_frequencies(batches)),
            "key binary, n long",
        )
        # Counts are already summed per task, so repartition first to skip map-side aggregation.
        .repartition("key")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_documents)
        .write.parquet(f"{run_dir}/keys")
    )
    keys = spark.read.schema("key binary").parquet(f"{run_dir}/keys")
    (key_bytes,) = keys.agg(F.sum(length("key"))).first()
    (
        keys.repartitionByRange((key_bytes or 0) // shard_bytes + 1, "key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_build_shards, shard_bytes=shard_bytes), SHARD_SCHEMA)
        .write.parquet(f"{run_dir}/shards")
    )
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{run_dir}/shards")

    index = shards.select(
        "first_key", size("keys").alias("n_keys"), "n_bytes"
    ).toArrow()
    index = index.sort_by("first_key")
    n_keys = index["n_keys"].to_numpy().astype(np.int64)
    first_ordinals = np.cumsum(n_keys) - n_keys
    shard_offsets = pa.table(
        [index["first_key"], np.arange(len(index)), first_ordinals],
        ["first_key", "shard", "first_ordinal"],
    )
    shards = shards.join(spark.createDataFrame(shard_offsets), "first_key")

    @arrow_udf("lang string, term string")
    def split_keys(keys: pa.Array) -> pa.Array:
        parts = pc.split_pattern(keys, SEPARATOR).cast(pa.list_(pa.string()))
        fields = [pc.list_element(parts, 0), pc.list_element(parts, 1)]
        return pa.StructArray.from_arrays(fields, ["lang", "term"])

    terms = (
        shards.select("first_ordinal", posexplode("keys").alias("rank", "key"))
        .withColumn("parts", split_keys("key"))
        .select("parts.*", (col("first_ordinal") + col("rank")).alias("ordinal"))
    )
    return Vocabulary(
        terms,
        shards.select("shard", *Transducer._fields),
        index["first_key"].to_numpy(),
        first_ordinals,
        int(index["n_bytes"].to_numpy().sum()),
    )


def count_terms(
    texts: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the nonzero term ``counts`` for each ``lang``, ``source`` and ``block``.

    A term's ordinal is ``block * block_terms`` plus its offset in ``places``. If the transducers
    total at most ``max_broadcast_bytes``, they are broadcast and only count blocks are shuffled.
    Otherwise, terms are shuffled to their shards. Both strategies produce the same counts.
    """
    if vocabulary.n_bytes > max_broadcast_bytes:
        return sum_count_blocks(_count_with_shuffle(texts, vocabulary, block_terms))
    count_blocks = _count_with_broadcast(texts, vocabulary, block_terms)
    return sum_count_blocks(
        sum_count_blocks(count_blocks, floor(spark_partition_id() / TASKS_PER_SUM))
    )


def sum_count_blocks(count_blocks: DataFrame, salt: Column | None = None) -> DataFrame:
    """Sum count blocks by language, source and block. With a ``salt``, return partial sums."""

    def sum_sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row for batch in batches for row in zip(*(c.to_numpy(False) for c in batch))
        )
        for block_key, block_rows in groupby(rows, lambda row: row[:3]):
            total = np.zeros(0, np.int64)
            for *_, offsets, counts in block_rows:
                if offsets[-1] >= len(total):
                    total = np.pad(total, (0, int(offsets[-1]) + 1 - len(total)))
                total[offsets] += counts
            yield *block_key, np.flatnonzero(total).astype(np.int16), total[total > 0]

    return (
        count_blocks.withColumn("salt", lit(0) if salt is None else salt)
        .repartition(*COUNT_BLOCK_KEYS, "salt")
        .select(COUNT_BLOCK_SCHEMA.names)
        .sortWithinPartitions(COUNT_BLOCK_KEYS)
        .mapInArrow(
            lambda batches: _to_record_batches(sum_sorted_blocks(batches)),
            from_arrow_schema(COUNT_BLOCK_SCHEMA),
        )
    )


def _count_with_broadcast(
    texts: DataFrame, vocabulary: Vocabulary, block_terms: int
) -> DataFrame:
    first_keys = vocabulary.first_keys
    first_ordinals = vocabulary.first_ordinals
    shards = texts.sparkSession.sparkContext.broadcast(
        vocabulary.shards.toArrow().sort_by("shard")
    )

    def lookup_ordinals(keys: pa.Array, transducers: list[Transducer]) -> np.ndarray:
        # Sorting makes each shard's keys contiguous and improves the locality of arc lookups.
        order = pc.sort_indices(keys).to_numpy()
        keys, ordinals = keys.take(order), np.full(len(keys), -1)
        shard_starts = [
            bisect_left(keys, first, key=pa.BinaryScalar.as_py) for first in first_keys
        ]
        for shard, (start, stop) in enumerate(pairwise([*shard_starts, len(keys)])):
            ranks = transducers[shard].ordinals(keys[start:stop])
            ordinals[order[start:stop][ranks >= 0]] = (
                first_ordinals[shard] + ranks[ranks >= 0]
            )
        return ordinals

    def build_count_blocks(
        slices: list[tuple], transducers: list[Transducer]
    ) -> Iterator[tuple]:
        all_keys = pa.concat_arrays(
            [keys for _, keys, _, _ in slices]
        ).dictionary_encode()
        all_ordinals = lookup_ordinals(all_keys.dictionary, transducers)[
            all_keys.indices
        ]
        ordinals_by_group = defaultdict(list)
        for groups, keys, key_idx, bounds in slices:
            ordinals, all_ordinals = np.split(all_ordinals, [len(keys)])
            for group, (start, stop) in zip(groups, pairwise(bounds.tolist())):
                ordinals_by_group[group].append(ordinals[key_idx[start:stop]])
        for group, ordinal_arrays in ordinals_by_group.items():
            ordinals, counts = np.unique(
                np.concatenate(ordinal_arrays), return_counts=True
            )
            blocks, offsets = np.divmod(ordinals[ordinals >= 0], block_terms)
            offsets = offsets.astype(np.int16)
            counts = counts[ordinals >= 0]
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for start, stop in pairwise([*starts, len(blocks)]):
                yield *group, blocks[start], offsets[start:stop], counts[start:stop]

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        transducers = [
            Transducer.from_row(shards.value, n) for n in range(len(first_keys))
        ]
        slices, n_buffered = [], 0
        for rows, keys, key_idx, bounds in _iter_term_occurrences(batches):
            groups = zip(rows["lang"].to_pylist(), rows["source"].to_pylist())
            slices.append((groups, keys, key_idx, bounds))
            # Also account for the memory used by very long terms and by texts with no terms.
            n_buffered += 30 * len(rows) + max(len(key_idx), keys.nbytes // 16)
            if n_buffered >= BUFFERED_TERMS:
                yield from build_count_blocks(slices, transducers)
                slices, n_buffered = [], 0
        if slices:
            yield from build_count_blocks(slices, transducers)

    return texts.mapInArrow(
        lambda batches: _to_record_batches(count_partition_terms(batches)),
        from_arrow_schema(COUNT_BLOCK_SCHEMA),
    )


def _count_with_shuffle(
    texts: DataFrame, vocabulary: Vocabulary, block_terms: int
) -> DataFrame:
    first_keys = vocabulary.first_keys
    first_ordinals = vocabulary.first_ordinals

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for rows, keys, key_idx, bounds in _iter_term_occurrences(batches):
            key_idx, text_idx, n = _term_frequencies(key_idx, bounds)
            shards = _find_shards(keys, first_keys)[key_idx]
            groups = {name: rows[name].take(text_idx) for name in ("lang", "source")}
            counts = pa.table(
                {"shard": shards, "key": keys.take(key_idx), **groups, "n": n}
            )
            yield counts.filter(shards >= 0)

    # A shard's transducer row has a null key, so it sorts before the terms to look up in it.
    def map_keys_to_ordinals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducer = None
        for batch in batches:
            shards, starts = np.unique(batch["shard"], return_index=True)
            for shard, start, stop in zip(shards, starts, [*starts[1:], len(batch)]):
                if not batch["key"][start].is_valid:
                    transducer = Transducer.from_row(batch, start)
                terms = (
                    batch[start:stop].select(["key", "lang", "source", "n"]).drop_null()
                )
                ranks = transducer.ordinals(terms["key"])
                ordinals = pa.array(first_ordinals[shard] + ranks)
                yield terms.set_column(0, "ordinal", ordinals).filter(ranks >= 0)

    terms = texts.mapInArrow(
        lambda batches: _sum_by_key(assign_shards(batches)),
        "shard long, key binary, lang string, source string, n long",
    )
    salts = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    offset = (col("ordinal") % block_terms).cast("short").alias("places")
    return (
        terms.groupBy("shard", "key", "lang", "source")
        .agg(F.sum("n").alias("n"))
        .withColumn("salt", pmod(F.hash("key", "source"), lit(NUM_SALTS)))
        .unionByName(
            vocabulary.shards.withColumn("salt", salts), allowMissingColumns=True
        )
        .repartition("shard", "salt")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(
            map_keys_to_ordinals, "ordinal long, lang string, source string, n long"
        )
        .groupBy("lang", "source", floor(col("ordinal") / block_terms).alias("block"))
        .agg(
            sort_array(collect_list(struct(offset, col("n").alias("counts")))).alias(
                "all"
            )
        )
        .select(*COUNT_BLOCK_KEYS, "all.places", "all.counts")
    )


def _to_record_batches(count_blocks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(count_blocks, 512)):
        yield pa.record_batch(list(map(list, zip(*rows))), COUNT_BLOCK_SCHEMA)


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_shard(keys: list[bytes]) -> pa.RecordBatch:
        transducer = Transducer.build(keys)
        row = {
            "first_key": keys[0],
            "keys": keys,
            "n_bytes": sum(a.nbytes for a in transducer),
        }
        return pa.RecordBatch.from_pylist([row | transducer._asdict()])

    keys, n_bytes = [], 0
    for batch in batches:
        for key in batch["key"].to_pylist():
            keys.append(key)
            n_bytes += len(key)
            if n_bytes >= shard_bytes:
                yield build_shard(keys)
                keys, n_bytes = [], 0
    if keys:
        yield build_shard(keys)


def _find_shards(keys: pa.Array, first_keys: np.ndarray) -> np.ndarray:
    """Return the shard whose range covers each key, or -1 if the key sorts before all shards."""
    return (
        np.searchsorted(first_keys, keys.to_numpy(zero_copy_only=False), side="right")
        - 1
    )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for _, keys, key_idx, bounds in _iter_term_occurrences(batches):
        key_idx, _, _ = _term_frequencies(key_idx, bounds)
        yield pa.table({"key": keys, "n": np.bincount(key_idx, minlength=len(keys))})


def _iter_term_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (rows, distinct keys, key index of each term, text boundaries) for each batch slice."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            rows = batch[batch_slice]
            texts = rows["text"].cast(pa.large_binary()).to_pylist()
            data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
            in_term = (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))
            edges = np.flatnonzero(in_term[1:] != in_term[:-1])
            offsets = np.r_[0, np.cumsum(edges[1::2] - edges[::2])].astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_term])]
            terms = pa.Array.from_buffers(
                pa.binary(), len(edges) // 2, buffers
            ).dictionary_encode()
            bounds = np.searchsorted(
                edges[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
            )

            langs = rows["lang"].cast(pa.binary()).dictionary_encode()
            lang_idx = np.repeat(
                langs.indices.to_numpy().astype(np.int64), np.diff(bounds)
            )
            pairs = pa.array(
                lang_idx << 32 | terms.indices.to_numpy()
            ).dictionary_encode()
            lang_idx, term_idx = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            keys = pc.binary_join_element_wise(
                langs.dictionary.take(lang_idx),
                terms.dictionary.take(term_idx),
                SEPARATOR,
            )
            yield rows, keys, pairs.indices.to_numpy(), bounds


def _term_frequencies(
    key_idx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of key index, text index and the key's frequency in that text."""
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, counts = np.unique(
        key_idx.astype(np.int64) << 32 | text_idx, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _sum_by_key(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the last column, ``n``, grouped by the others, in bounded memory."""

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        *keys, _ = names = buffer[0].column_names
        sums = (
            pa.concat_tables(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns(names).to_batches()

    buffer, n_rows = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= BUFFERED_ROWS:
            yield from aggregate_buffer(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)
