"""Measure the divergence between the term distributions of corpus sources, per language.

The corpus is scanned twice: once to build each language's vocabulary, and once to count terms per
source using the vocabulary's transducers. Terms are then represented by their ordinals, which
preserve sort order and so also break ties. All arithmetic is on integers, so the result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from formcheck.llm.vocabulary import (
    BLOCK_TERMS,
    sum_count_blocks,
    build_vocabulary,
    count_terms,
)

# Additive smoothing: the pseudocount for each vocabulary term. Probabilities are scaled by 1e9.
SMOOTHING = 2
# Sources are compared in tiles: one block of terms, for two bands of about this many sources.
BAND_SOURCES = 128

GROUP = ["lang", "source"]
# Tile output: a source's partial divergence from another source, or the score of one of its terms.
FINDINGS_SCHEMA = "lang string, source string, other string, ordinal long, value long"


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return pairwise source divergences and each source's most distinctive terms, per language."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return audit_sources(documents, min_documents, top_terms)


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    shard_bytes: int = 1 << 20,
    max_broadcast_bytes: int = 64 << 20,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return divergence rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary contains the terms in at least ``min_documents`` of its documents. Each
    source has a smoothed probability p per term, and probabilities are compared by triangular
    discrimination, (p - q)^2 / (p + q), rounded down. In part 'pair', the items are the language's
    other sources, with that measure summed over the vocabulary. In part 'term', they are the
    ``top_terms`` terms most overrepresented in the source relative to its language. Items are
    ranked by descending value, then by their UTF-8 bytes.

    A null text, language or source is treated as an empty string. Sources without terms are still
    compared, and all values are 0 if the vocabulary is empty. Duplicate rows count as separate
    documents, texts are not truncated, and empty input returns no rows. No other columns are read.
    The last three parameters only tune execution and do not affect the result.
    """
    filled_cols = {
        name: coalesce(F.col(name).cast("string"), lit("")) for name in [*GROUP, "text"]
    }
    texts = documents.select(
        [make_valid_utf8(col).alias(name) for name, col in filled_cols.items()]
    )
    vocabulary = build_vocabulary(texts, min_documents, shard_bytes)
    count_blocks = count_terms(
        texts, vocabulary, max_broadcast_bytes, block_terms
    ).checkpoint()
    tile_results = (
        _tiles(count_blocks, texts.select(GROUP))
        .groupBy("lang", "block", "low", "high")
        .applyInArrow(
            lambda tile: _compute_tile_divergence(tile, block_terms, top_terms),
            FINDINGS_SCHEMA,
        )
        .checkpoint()
    )

    def rank_items(items: DataFrame, part: str, tiebreak_col: str) -> DataFrame:
        rank_window = Window.partitionBy(GROUP).orderBy(desc("value"), tiebreak_col)
        return items.withColumns(
            {"part": lit(part), "rank": row_number().over(rank_window)}
        )

    pairs = (
        tile_results.filter(isnotnull("other"))
        .groupBy(*GROUP, F.col("other").alias("item"))
        .agg(F.sum("value").alias("value"))
    )
    terms = (
        rank_items(tile_results.filter(isnotnull("ordinal")), "term", "ordinal")
        .filter(F.col("rank") <= top_terms)
        .join(
            vocabulary.terms.select("ordinal", F.col("term").alias("item")), "ordinal"
        )
    )
    columns = [*GROUP, "part", "item", "value", "rank"]
    return (
        rank_items(pairs, "pair", "item").select(columns).union(terms.select(columns))
    )


def smoothed_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return fixed-point probabilities: floor(1e9 * (counts + SMOOTHING) / totals) + 1."""
    # Use long division, three digits at a time, as multiplying a large count by 1e9 would overflow.
    quotient, remainder = 0, counts + SMOOTHING
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _tiles(count_blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Build each tile's source-level and language-level rows, with their smoothed ``total``.

    A source has a row for every block of its language, even if it uses none of those terms.
    """
    lang_counts = sum_count_blocks(
        count_blocks.withColumn("source", lit(None).cast("string"))
    ).checkpoint()
    block_total = aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x)
    source_totals = (
        count_blocks.select(*GROUP, block_total.alias("size"))
        .union(sources.withColumn("size", lit(0)))
        .groupBy(GROUP)
        .agg(F.sum("size").alias("size"))
        .checkpoint()
    )
    vocab_stats = (
        lang_counts.groupBy("lang")
        .agg(F.sum(size("places")), F.min("block"), F.max("block"))
        .toDF("lang", "n_terms", "first_block", "last_block")
    )
    lang_stats = (
        source_totals.groupBy("lang")
        .agg(
            F.sum("size").alias("lang_size"),
            ceil(count("*") / BAND_SOURCES).alias("n_bands"),
        )
        .join(vocab_stats, "lang", "left")
        .checkpoint()
    )
    pseudocounts = SMOOTHING * coalesce("n_terms", lit(0))
    band = F.col("band")
    other_band = F.col("other_band")
    last_band = F.col("n_bands") - 1
    source_rows = (
        source_totals.join(lang_stats, "lang")
        .withColumn("total", F.col("size") + pseudocounts)
        .withColumn("block", explode_outer(sequence("first_block", "last_block")))
        .join(count_blocks.hint("merge"), [*GROUP, "block"], "left")
        .withColumn("band", pmod(xxhash64("source"), "n_bands"))
        .withColumn("other_band", explode(sequence(lit(0), last_band)))
        .withColumns(
            {"low": least(band, other_band), "high": greatest(band, other_band)}
        )
    )
    language_rows = (
        lang_counts.join(lang_stats, "lang")
        .withColumns({"total": F.col("lang_size") + pseudocounts, "band": lit(-1)})
        .withColumn("low", explode(sequence(lit(0), last_band)))
        .withColumn("high", explode(sequence("low", last_band)))
    )
    columns = [*GROUP, "block", "low", "high", "band", "total", "places", "counts"]
    return source_rows.select(columns).union(language_rows.select(columns))


def _compute_tile_divergence(
    tile: pa.Table, block_terms: int, top_terms: int
) -> pa.Table:
    """Compare two bands of sources on one block of terms, or one band with itself and its language.

    Emit only pairwise sums and each source's top terms, avoiding a row per source pair and term.
    """
    tile = tile.sort_by("source")
    offset_lists = tile["places"].combine_chunks()
    term_offsets, col_idx = np.unique(offset_lists.flatten(), return_inverse=True)
    ordinals = (tile["block"][0].as_py() or 0) * block_terms + term_offsets.astype(
        np.int64
    )
    counts = np.zeros((len(tile), len(term_offsets)), np.int64)
    counts[offset_lists.value_parent_indices(), col_idx] = (
        tile["counts"].combine_chunks().flatten()
    )
    probs = smoothed_probabilities(counts, tile["total"].to_numpy()[:, None])

    # The language row has a null source, so it sorts last. It is absent only if there are no terms.
    bands = tile["band"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    sources = np.flatnonzero(bands >= 0)
    results = [np.empty((0, 4), np.int64)]
    for source in sources:
        p = probs[source]
        other_sources = sources[
            sources != source if is_diagonal else bands[sources] != bands[source]
        ]
        divergences = _triangular_discrimination(p, probs[other_sources]).sum(axis=1)
        results.append(
            np.column_stack(np.broadcast_arrays(source, other_sources, -1, divergences))
        )
        if is_diagonal:
            overrepresented = np.flatnonzero((counts[source] > 0) & (p > probs[-1]))
            scores = _triangular_discrimination(p, probs[-1])
            top_idx = overrepresented[
                np.argsort(-scores[overrepresented], kind="stable")[:top_terms]
            ]
            term_cols = np.broadcast_arrays(
                source, -1, ordinals[top_idx], scores[top_idx]
            )
            results.append(np.column_stack(term_cols))

    source, other, ordinal, value = np.concatenate(results).T
    return pa.table(
        {
            "lang": tile["lang"].take(source),
            "source": tile["source"].take(source),
            "other": tile["source"].take(pa.array(other, mask=other < 0)),
            "ordinal": pa.array(ordinal, mask=ordinal < 0),
            "value": value,
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
