"""Group near-duplicate documents by 64-bit SimHash, using the pigeonring filter to find pairs.

The bits are split into m segments that form a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * t / m differing bits (Qin and Xiao, 2018). The shortest chains have a distance limit of zero, so
their segments must match exactly and serve as the bucket key. Longer chains prune the bucket's
candidate pairs, and the full Hamming distance is computed only for those that remain.

Near duplicates cause bucket skew. Oversized buckets are split recursively, using a new ring over
the bits that still vary among their members. This loses no matches and bounds the work per task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    lpad,
    pmod,
)
from xxhash import xxh64_digest

from formcheck.llm.groups import NUM_SALTS, with_group_aggregates
from formcheck.llm.words import mix64
from formcheck.operators.matching import connected_components
from formcheck.sources.folders import ensure_checkpoint_dir, new_run_folder

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535
ALL_BITS = -1
# A bucketed fingerprint, with the bitmask of the bucket's ring and the chain's starting segment.
ENTRY_SCHEMA = "bucket long, ring long, start int, fingerprint long"


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = group_by_simhash(documents, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``kept`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, and that document is kept.
    ``max_bucket_size`` affects only performance, not the result.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    fingerprint zero and is linked like any other. Texts are not truncated. Each row is linked by
    its own text, even if its id is duplicated or null; a component with only null ids has a null
    id, and its rows are kept. Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    fingerprints = documents.select(
        "doc_id",
        compute_fingerprints(col("text").cast("binary")).alias("fingerprint"),
        pmod(F.hash("doc_id"), lit(NUM_SALTS)).alias("salt"),
    ).checkpoint()
    # Deduplicate fingerprints before searching. Results are joined back on a salt to avoid skew.
    deduplicated = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), collect_set("salt").alias("salts"))
        .checkpoint()
    )

    roots = connected_components(
        link_fingerprints(deduplicated, max_distance, max_bucket_size)
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    components = with_group_aggregates(
        members.join(deduplicated.drop("salts"), "fingerprint"),
        "root",
        spread_by=col("fingerprint"),
        aggregates=[F.min("first_id").alias("least_id")],
        having=lit(True),
    ).select("fingerprint", "least_id")
    salted_components = deduplicated.join(components, "fingerprint", "left").select(
        "fingerprint",
        explode("salts").alias("salt"),
        coalesce("least_id", "first_id").alias("component_id"),
    )
    return fingerprints.join(
        salted_components.hint("merge"), ["fingerprint", "salt"]
    ).select(
        "doc_id",
        "fingerprint",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer."""
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shifted_words = [
        islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as the full set of matching pairs, but each bucket
    emits fewer edges than it has members, no matter how many of its pairs match.
    """
    if max_distance < 0:
        raise ValueError("A distance cannot be negative.")
    spark = fingerprints.sparkSession
    fingerprint = col("fingerprint")
    run_dir = new_run_folder(spark, "rings")
    # Buckets above this size vary in at least one bit per segment, so every split fixes more bits.
    is_oversized = col("n") > max(max_bucket_size, 4**max_distance)
    varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")

    oversized = fingerprints.select(
        lit(0).cast("long").alias("bucket"), lit(ALL_BITS).cast("long"), fingerprint
    )
    searchable = []
    for depth in count():
        entries = oversized.toDF("bucket", "ring", "fingerprint").mapInArrow(
            partial(_assign_buckets, max_distance=max_distance), ENTRY_SCHEMA
        )
        candidates = with_group_aggregates(
            entries,
            "bucket",
            fingerprint,
            [F.count("*").alias("n"), varying_bits],
            col("n") > 1,
        )
        candidates.write.parquet(f"{run_dir}/depth_{depth}")
        candidates = spark.read.schema(candidates.schema).parquet(
            f"{run_dir}/depth_{depth}"
        )
        searchable.append(candidates.filter(~is_oversized).select(entries.columns))
        oversized = candidates.filter(is_oversized).select(
            "bucket", "varying", fingerprint
        )
        if oversized.isEmpty():
            break

    return (
        reduce(DataFrame.union, searchable)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_search_buckets, max_distance=max_distance), "a long, b long"
        )
    )


def chain_distance_limits(max_distance: int) -> list[int]:
    """Return the Hamming distance limit for chains of 1, 2, ... segments, up to the full ring."""
    n_segments = 2 * max_distance + 1
    return [length * max_distance // n_segments for length in range(1, n_segments + 1)]


def chain_masks(rings: np.ndarray, starts: np.ndarray, n_segments: int) -> np.ndarray:
    """Return bitmasks for chains of 1, 2, ... segments, with one row per (ring, start) pair."""
    rings, ring_idx = np.unique(rings, return_inverse=True)
    bits = rings[:, None] & (np.uint64(1) << np.arange(64, dtype=np.uint64))
    ranks = np.cumsum(bits > 0, axis=1)
    segment_idx = (ranks - 1) * n_segments // ranks[:, -1:]
    masks = np.stack(
        [(bits * (segment_idx == n)).sum(axis=1) for n in range(n_segments)], axis=1
    )
    segment_order = (starts[:, None] + np.arange(n_segments)) % n_segments
    return np.bitwise_or.accumulate(masks[ring_idx[:, None], segment_order], axis=1)


def find_ring_candidates(
    buckets: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray, limits: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket row pairs that pass the chain limits. Rows must be sorted by bucket."""
    rows = np.arange(len(buckets))
    for offset in count(1):
        rows = rows[rows + offset < len(buckets)]
        rows = rows[buckets[rows] == buckets[rows + offset]]
        if not len(rows):
            return
        candidates = rows
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        for chain in range(limits.count(0), len(limits) - 1):
            within_limit = (
                np.bitwise_count(diff_bits & masks[candidates, chain]) <= limits[chain]
            )
            candidates = candidates[within_limit]
            diff_bits = diff_bits[within_limit]
        yield candidates, candidates + offset


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint one bucket per starting segment, keyed by bits that must match."""
    limits = chain_distance_limits(max_distance)
    for batch in batches:
        parents, rings, fingerprints = (
            column.to_numpy().view(np.uint64) for column in batch
        )
        for start in range(len(limits)):
            starts = np.full(len(batch), start, np.int32)
            key_mask = chain_masks(rings, starts, len(limits))[:, limits.count(0) - 1]
            buckets = mix64(
                mix64(parents + np.uint64(start + 1)) + (fingerprints & key_mask)
            )
            yield pa.record_batch(
                [buckets.view(np.int64), batch["ring"], starts, batch["fingerprint"]],
                ["bucket", "ring", "start", "fingerprint"],
            )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    limits = chain_distance_limits(max_distance)
    for entries in _rebatch_by_bucket(batches):
        buckets, rings, starts, signed = (column.to_numpy() for column in entries)
        fingerprints = signed.view(np.uint64)
        masks = chain_masks(rings.view(np.uint64), starts, len(limits))
        roots = np.arange(len(entries))
        for a, b in find_ring_candidates(buckets, fingerprints, masks, limits):
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            roots = _union_components(roots, a[is_match], b[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(entries)))
        yield pa.record_batch({"a": signed[non_roots], "b": signed[roots[non_roots]]})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        split_idx = np.searchsorted(buckets, buckets[-1])
        pending = [batch[split_idx:]]
        yield batch[:split_idx]
    yield from pending


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of rows ``a`` and ``b``, mapping each row to its component's minimum."""
    while (roots[a] != roots[b]).any():
        edge_roots = roots[a], roots[b]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
