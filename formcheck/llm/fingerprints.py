"""Near-duplicate detection with SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords such as articles are common in prose and rare in menus and advertising. Each one is an
*anchor* that forms a signature with the content words after it. A text's fingerprint is its set of
signatures, so two pages with the same article match regardless of the surrounding boilerplate.

To cluster a corpus, sets are partitioned by length and indexed by their rarest signatures. Only
sets that share a bucket are compared. The output is a cluster ID per document, not a row per pair.
"""

import base64
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from formcheck.llm.groups import complete_components, with_group_aggregates
from formcheck.llm.words import (
    TokenizedTexts,
    mix64,
    iter_batch_slices,
    build_sorted_sets,
    split_terms,
)
from formcheck.sources.folders import ensure_checkpoint_dir

# The most common function words of English, German, French and Spanish, in that order.
ANCHOR_WORDS = """
    a an the is are was were be has have had can will do does
    and or but not of to in on at by for from with as that this it
    der die das den dem ein eine ist sind war hat wird und oder nicht von zu im mit auf für sich
    le la les un une des est sont ont et ou pas de du en dans pour sur que qui
    el los las una es son fue y o no del al con por para se lo
""".split()
# Prose has an anchor about every five words. Words with none within this distance are non-prose.
ANCHOR_REACH = 8


def fingerprint_classes(
    spark: SparkSession, data_dir: str, min_percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on its fingerprint."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return match_fingerprints(documents, min_percent)


def spot_signatures(
    text: Column,
    chain_length: int = 3,
    spot_distance: int = 1,
    anchor_words: Sequence[str] = ANCHOR_WORDS,
) -> Column:
    """Return a struct of the full text's sorted 64-bit ``signatures`` and base64 ``fingerprint``.

    A chain takes every ``spot_distance``-th non-anchor word after its start, up to ``chain_length``
    words, and is truncated at the end of the text. Case and punctuation are ignored.

    Lists and unsupported languages have no anchors. As a fallback, a word with no anchor within
    eight words also starts a chain if it is the first word or its hash is less than both of its
    neighbors'. Signatures depend only on local context, so an edit changes only nearby signatures,
    and fingerprints are deterministic across tables and runs. A null text or one without words has
    no signatures and an empty fingerprint.
    """
    anchor_hashes = split_terms(pa.array(anchor_words, pa.string())).hashes

    def build_signature_sets(texts: pa.Array) -> pa.ListArray:
        words = split_terms(texts)
        is_anchor = pc.is_in(words.hashes, pa.array(anchor_hashes)).to_numpy(
            zero_copy_only=False
        )
        chain_starts = np.flatnonzero(is_anchor | _is_fallback_anchor(words, is_anchor))
        text_no = words.text_no[chain_starts]

        content_idx = np.r_[np.flatnonzero(~is_anchor), len(words.hashes)]
        next_content = np.searchsorted(content_idx, chain_starts, side="right")
        signatures = words.hashes[chain_starts]
        for step in range(1, chain_length + 1):
            word_idx = content_idx.take(
                next_content + step * spot_distance - 1, mode="clip"
            )
            in_text = word_idx < words.bounds[text_no + 1]
            signatures = mix64(signatures) + in_text * words.hashes.take(
                word_idx, mode="clip"
            )
        return build_sorted_sets(signatures, text_no, len(texts))

    @arrow_udf("signatures array<long>, fingerprint string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        signature_sets = pa.concat_arrays(
            [build_signature_sets(texts[rows]) for rows in iter_batch_slices(texts)]
        )
        arrays = np.split(
            signature_sets.values.to_numpy().astype(">i8"),
            signature_sets.offsets.to_numpy()[1:-1],
        )
        encoded = pa.array(
            [base64.b64encode(signatures) for signatures in arrays], pa.string()
        )
        return pa.StructArray.from_arrays(
            [signature_sets, encoded], ["signatures", "fingerprint"]
        )

    return fingerprint(make_valid_utf8(text))


def _is_fallback_anchor(words: TokenizedTexts, is_anchor: np.ndarray) -> np.ndarray:
    word_idx = np.arange(len(is_anchor))
    hashes = words.hashes
    start = words.bounds[words.text_no]
    end = words.bounds[words.text_no + 1]
    anchor_cumsum = np.r_[0, np.cumsum(is_anchor)]
    no_nearby_anchor = (
        anchor_cumsum[np.minimum(word_idx + ANCHOR_REACH + 1, end)]
        == anchor_cumsum[np.maximum(word_idx - ANCHOR_REACH, start)]
    )
    is_local_min = (
        (hashes < np.roll(hashes, 1))
        & (hashes < np.roll(hashes, -1))
        & (word_idx + 1 < end)
    )
    return no_nearby_anchor & (is_local_min | (word_idx == start))


def compare_fingerprints(
    df: DataFrame, other_cols: Mapping[str, str], threshold: float
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with other text columns in the same row.

    ``other_cols`` maps a name to a text column. Each entry adds ``<name>_fingerprint``, the Jaccard
    similarity ``near_<name>``, and ``matches_<name>``, which is true if it reaches ``threshold``.
    Null text is treated as empty: its similarity is 1 to another text without words, otherwise 0.
    All rows pass through, as do any columns that are not replaced.
    """
    # Each fingerprint column also holds its signatures until the comparison is done.
    text_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": text for name, text in other_cols.items()
    }
    output_cols = {column: col(column)["fingerprint"] for column in text_cols}
    for name in other_cols:
        signature_sets = col("fingerprint.signatures"), col(
            f"{name}_fingerprint.signatures"
        )
        output_cols[f"near_{name}"] = pruned_jaccard(*signature_sets)
        output_cols[f"matches_{name}"] = (
            pruned_jaccard(*signature_sets, threshold) >= threshold
        )
    signature_cols = {
        column: spot_signatures(col(text)) for column, text in text_cols.items()
    }
    return df.withColumns(signature_cols).withColumns(output_cols)


def pruned_jaccard(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped if set sizes alone rule out a match. Two empty sets score 1.
    """
    min_size = least(size(a), size(b))
    max_size = greatest(size(a), size(b))
    overlap = size(array_intersect(a, b))
    similarity = overlap / (min_size + max_size - overlap)
    if threshold > 0:
        similarity = when(similarity >= threshold, similarity).otherwise(0.0)
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(similarity)
    )


def match_fingerprints(documents: DataFrame, min_percent: int = 80) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` per row.

    Two documents match if their signatures have a Jaccard similarity of ``min_percent`` or more.
    ``class_id`` is the minimum ID in the connected component. The search is exact, with no false
    negatives.

    A null text or one without words matches nothing. Rows that share an ID are one document,
    matched through any of its texts. A row with a null ID cannot be referenced and gets a null
    ``class_id``. Only ``doc_id`` and ``text`` are read.
    """
    if not 0 < min_percent < 100:
        raise ValueError("The least similarity must lie between 0 and 100 percent.")
    ensure_checkpoint_dir(documents.sparkSession)
    node = col("node")
    length = col("length")
    threshold = min_percent / 100
    signature_col = spot_signatures(col("text")).alias("spots")
    fingerprints = (
        documents.select(col("doc_id").cast("long").alias("node"), signature_col)
        .select(
            "node", "spots.signatures", unhex(md5("spots.fingerprint")).alias("digest")
        )
        .withColumn("length", size("signatures").cast("long"))
        .checkpoint()
    )
    valid_docs = fingerprints.filter(node.isNotNull() & (length > 0))

    # Most documents have too many unique signatures to match anything. Counting those takes one
    # narrow aggregation and prunes these documents before the similarity search.
    unique_signatures = (
        valid_docs.select("node", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min(node).alias("node"), count("*").alias("n_own"))
        .filter(col("n_own") == 1)
    )
    candidate_ids = (
        valid_docs.select("node", "length", lit(0).alias("n_own"))
        .unionByName(unique_signatures.drop("signature"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (F.sum(length) - F.sum("n_own")).alias("n_shared"),
            F.min(length).alias("length"),
        )
        .filter(100 * col("n_shared") >= min_percent * length)
        .select("node")
        .checkpoint()
    )
    candidates = valid_docs.join(
        candidate_ids.hint("merge"), "node", "left_semi"
    ).checkpoint()

    # Identical fingerprints always match, so deduplicate them and search only the lowest ID.
    duplicates = (
        with_group_aggregates(
            candidates.select("digest", "node"),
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
    deduplicated = candidates.join(duplicates, key_cols, "left_anti")

    # Prefix filtering: with each set sorted rarest first, similar sets share a signature in their
    # prefixes. Signatures unique to one set would sort first and cannot match, so they are dropped.
    shared_signatures = with_group_aggregates(
        deduplicated.select(
            *key_cols, "length", explode("signatures").alias("signature")
        ),
        "signature",
        spread_by=node,
        aggregates=[count("*").alias("n_sets")],
        having=col("n_sets") > 1,
    )
    by_rarity = sort_array(collect_set(struct("n_sets", "signature")))["signature"]
    prefix_length = size("by_rarity") - ceil(min_percent * length / 100).cast("int") + 1
    # Lengths within a factor of the threshold fall into the same or adjacent partitions, so
    # index each set in both its own partition and the next.
    partition = floor(log(length) / (1e-9 - math.log(threshold)))
    index_entries = (
        shared_signatures.groupBy(*key_cols, "length")
        .agg(by_rarity.alias("by_rarity"))
        .withColumn(
            "signature",
            explode(F.slice("by_rarity", 1, greatest(prefix_length, lit(0)))),
        )
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select(xxhash64("partition", "signature").alias("entry"), "node")
        .checkpoint()
    )

    # Two long texts can share thousands of signatures. Keying each bucket by a hash of its members
    # deduplicates buckets with identical membership.
    bucket = xxhash64(F.sum(xxhash64(node).cast("decimal(38, 0)"))).alias("bucket")
    bucket_members = (
        with_group_aggregates(
            index_entries,
            "entry",
            spread_by=node,
            aggregates=[bucket, F.min(node).alias("center"), F.max(node).alias("last")],
            having=col("center") < col("last"),
        )
        .select("bucket", "node", "center")
        .distinct()
        .checkpoint()
    )
    signature_sets = deduplicated.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    signature_sets = signature_sets.select("node", "signatures").distinct().checkpoint()

    # One comparison per set, against the lowest ID in any of its buckets, connects most clusters.
    similarity = pruned_jaccard(col("signatures"), col("center_signatures"), threshold)
    edges = (
        bucket_members.filter(node != col("center"))
        .groupBy("node")
        .agg(F.min("center").alias("center"))
        .join(signature_sets.hint("merge"), "node")
        .join(
            signature_sets.toDF("center", "center_signatures").hint("merge"), "center"
        )
        .filter(similarity > 0)
        .select("node", "center")
        .union(duplicates.select("node", "first"))
    )
    components = complete_components(
        edges, bucket_members, signature_sets, lambda x: x, min_percent
    )
    return (
        fingerprints.select("node", length.alias("n_signatures"))
        .join(components, "node", "left")
        .select(
            node.alias("doc_id"),
            "n_signatures",
            coalesce("root", "node").alias("class_id"),
        )
    )
