"""Group near-duplicate documents with MinHash LSH, verifying matches by exact Jaccard similarity.

Signatures use one-permutation hashing: each shingle is hashed once and assigned to one bin, and
each bin keeps its minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017).
Documents that match on a band of bins share a bucket. Each bucket is searched as a star graph,
comparing a center with the other members, so a million copies cost only a million comparisons.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode

from formcheck.llm.groups import (
    complete_components,
    filter_by_nodes,
    with_group_aggregates,
)
from formcheck.llm.words import (
    hash_ngrams,
    mix64,
    iter_batch_slices,
    build_sorted_sets,
    split_words,
)
from formcheck.session import clean_up_shuffle_files
from formcheck.sources.folders import ensure_checkpoint_dir

PROBE_BATCH_SIZE = 8


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents, shingle_words)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_bins: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their
    shingle sets have a Jaccard similarity of at least ``min_percent``. ``component_id`` is the
    minimum id in the connected component, and that document is kept. With the default bands, a pair
    at exactly 80% has a 1 in 20 million chance of sharing no bucket; no match within a bucket is
    missed.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    no shingles and matches nothing. Rows that share an id are treated as one document, linked
    through any of its texts, and get the same result. A row with a null id cannot be referenced, so
    it is kept with a null component. Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("node"), "text")
    sketch = partial(
        _compute_lsh_buckets,
        shingle_words=shingle_words,
        bands=bands,
        band_bins=band_bins,
    )
    sketches = texts.mapInArrow(
        sketch, "node long, n_shingles long, digest binary, buckets array<long>"
    ).checkpoint()
    node = col("node")
    n_shingles = col("n_shingles")
    valid_sketches = sketches.filter(node.isNotNull() & (n_shingles > 0))

    # Link documents with identical shingle sets directly; only the lowest id enters the LSH search.
    duplicates = (
        with_group_aggregates(
            valid_sketches.select("digest", "node"),
            "digest",
            spread_by=node,
            aggregates=[F.min(node).alias("first"), F.max(node).alias("last")],
            having=col("first") < col("last"),
        )
        .filter(node != col("first"))
        .select("node", "digest", "first")
        .checkpoint()
    )
    key_cols = ["node", "digest"]
    deduplicated = valid_sketches.dropDuplicates(key_cols).join(
        duplicates, key_cols, "left_anti"
    )

    bucket_members = with_group_aggregates(
        deduplicated.select(explode("buckets").alias("bucket"), "node"),
        "bucket",
        spread_by=node,
        aggregates=[F.min(node).alias("center"), F.max(node).alias("last")],
        having=col("center") < col("last"),
    ).checkpoint()
    candidates = filter_by_nodes(texts, bucket_members).distinct().checkpoint()
    clean_up_shuffle_files(documents.sparkSession)

    @arrow_udf("boolean")
    def are_similar(texts: pa.Array, others: pa.Array) -> pa.Array:
        results = []
        for pair in zip(
            shingle_sets(texts, shingle_words), shingle_sets(others, shingle_words)
        ):
            a, b = (shingles.values.to_numpy() for shingles in pair)
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            results.append(
                100 * overlap >= min_percent * max(1, len(a) + len(b) - overlap)
            )
        return pa.array(results, pa.bool_())

    # Shuffle texts rather than shingle sets, which are twice as large. Join the center last so that
    # rows already carry their text and AQE can detect and split skewed partitions by their size.
    candidate_edges = bucket_members.filter(node != col("center"))
    edges = (
        candidate_edges.select("node", "center")
        .distinct()
        .join(candidates.hint("merge"), "node")
        .join(candidates.toDF("center", "center_text").hint("merge"), "center")
        .filter(are_similar("text", "center_text"))
        .select("node", "center")
        .union(duplicates.select("node", "first"))
    )

    # Two bucket members can be similar even if neither is similar to the center.
    shingle_fn = partial(shingle_sets, shingle_words=shingle_words)
    components = complete_components(
        edges, candidate_edges, candidates, shingle_fn, min_percent
    )
    return sketches.join(components, "node", "left").select(
        node.alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_bins: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, shingle set digest and one LSH bucket per band."""
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            sets = shingle_sets(batch["text"][rows], shingle_words)
            bins = minhash_signatures(sets, bands * band_bins).reshape(
                -1, bands, band_bins
            )
            buckets = np.arange(bands, dtype=np.uint64)
            for bin_idx in range(band_bins):
                buckets = mix64(buckets + bins[:, :, bin_idx])
            set_arrays = np.split(sets.values.to_numpy(), sets.offsets.to_numpy()[1:-1])
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
            yield pa.record_batch(
                {
                    "node": batch["node"][rows],
                    "n_shingles": sets.value_lengths().cast(pa.int64()),
                    "digest": [
                        blake2b(hashes, digest_size=16).digest()
                        for hashes in set_arrays
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.ravel().view(np.int64)
                    ),
                }
            )


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the distinct 64-bit shingle hashes of each text."""
    sets = []
    for rows in iter_batch_slices(texts):
        words = split_words(pc.ascii_lower(texts[rows]))
        word_idx = np.arange(len(words.starts))
        in_bounds = word_idx + shingle_words <= words.bounds[words.text_no + 1]
        starts = np.flatnonzero(in_bounds | (word_idx == words.bounds[words.text_no]))
        hashes = hash_ngrams(words, starts, shingle_words)
        sets.append(
            build_sorted_sets(hashes, words.text_no[starts], len(words.bounds) - 1)
        )
    return pa.concat_arrays(sets)


def minhash_signatures(sets: pa.ListArray, n_bins: int) -> np.ndarray:
    """Return one signature per set. The fraction of matching bins estimates Jaccard similarity."""
    hashes = sets.values.to_numpy().view(np.uint64)
    flat_idx = sets.value_parent_indices().to_numpy() * n_bins + (hashes % n_bins).view(
        np.int64
    )
    signatures = np.full(len(sets) * n_bins, np.iinfo(np.uint64).max)
    np.minimum.at(signatures, flat_idx, hashes)
    is_filled = np.bincount(flat_idx, minlength=len(signatures)).reshape(-1, n_bins) > 0
    signatures = signatures.reshape(-1, n_bins)

    # Densify: fill each empty bin from the first originally non-empty bin in its probe sequence.
    # The sequence depends only on the bin index, so it is the same for every set.
    set_idx, bin_idx = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for first_probe in count(0, n_bins * PROBE_BATCH_SIZE):
        if not len(set_idx):
            return signatures
        probe_ids = np.arange(
            first_probe, first_probe + n_bins * PROBE_BATCH_SIZE, dtype=np.uint64
        )
        probes = (mix64(probe_ids) % n_bins).view(np.int64).reshape(n_bins, -1)[bin_idx]
        hits = is_filled[set_idx[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        signatures[set_idx[found], bin_idx[found]] = signatures[
            set_idx[found], source_bins
        ]
        set_idx = set_idx[~found]
        bin_idx = bin_idx[~found]
