"""Compression-based language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was seen, after an escape from every longer one (method C, with exclusion;
Moffat, 1990). The counts are frozen after training, so a text's code length is exact and
independent of other texts. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    map_from_arrays,
    median,
    octet_length,
    try_element_at,
    xxhash64,
)

from formcheck.llm.words import SLICE_BYTES, iter_batch_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
UNCOMPRESSED_BITS = 8.0

# For one context length: the observed contexts, their escape bits, the n-grams (a context plus the
# next byte) and their symbol bits. Byte strings are stored as big-endian integers, ascending.
ContextLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Each language's context tree, with levels ordered from the empty context to the longest.
LanguageModels = dict[str, list[ContextLevel]]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and predict the language of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    models = train_language_models(documents.filter(~is_held_out))
    return identify_languages(documents, models).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def train_language_models(
    labelled: DataFrame, order: int = 3, training_bytes: int = 16_000_000
) -> LanguageModels:
    """Train a context tree for each ``lang`` on its lowercased texts.

    Training uses at most ``training_bytes``, split equally across languages, which bounds the data
    collected and broadcast. Texts are deduplicated and sampled in hash order, so duplicates count
    once and the result is deterministic. Rows with a null label or no text are ignored; if no rows
    remain, the result is empty.
    """
    if not 0 <= order <= 6:
        raise ValueError("A context and its next byte must fit into seven bytes.")
    texts = labelled.select(
        "lang", make_valid_utf8("text").alias("text"), xxhash64("text").alias("draw")
    ).filter(col("lang").isNotNull() & (col("text") != ""))
    n_bytes = octet_length("text")
    lang_stats = (
        texts.groupBy("lang", "draw")
        .agg(F.max(n_bytes).alias("n_bytes"))
        .groupBy("lang")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.min("draw").alias("least_draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} values.")
    if not lang_stats:
        return {}

    # Prefilter by a hash threshold so that only about one quota per language has to be sorted.
    byte_quota = max(1, training_bytes // len(lang_stats))
    thresholds = [
        max(row.least_draw, min(2**64 * byte_quota // row.n_bytes, 2**64 - 1) - 2**63)
        for row in lang_stats
    ]
    threshold_by_lang = map_from_arrays(
        lit([row.lang for row in lang_stats]), lit(thresholds)
    )
    cumulative_bytes = F.sum(n_bytes).over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        texts.filter(col("draw") <= threshold_by_lang[col("lang")])
        .dropDuplicates(["lang", "draw"])
        .select("lang", "text", (byte_quota - cumulative_bytes + n_bytes).alias("room"))
        .filter(col("room") > 0)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                byte_limits = lang_batch["room"].to_pylist()
                truncated = [
                    text[:limit]
                    for text, limit in zip(
                        _to_lowercase_bytes(lang_batch["text"]), byte_limits
                    )
                ]
                for ngrams, _ in _iter_ngrams(truncated, order):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})

    counts = (
        sample.mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return trees


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``bits_per_byte`` and ``margin`` based on ``text``.

    ``score`` is the posterior probability of the predicted language under a uniform prior; ties are
    broken by name. ``bits_per_byte`` is its code length; above 8, no model fits the text.
    ``margin`` is the extra bits per byte needed by the second-best language, if there is one. A
    text that is null or has no letters gets ``und``, score 0 and a null code length, as does every
    text if there are no models. All rows and other columns pass through.
    """
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("lang_pred string, score double, bits_per_byte double, margin double")
    def predict_language(texts: pa.Array) -> pa.Array:
        langs = list(broadcast_models.value)
        results = []
        for row_slice in iter_batch_slices(texts):
            lowercased = _to_lowercase_bytes(texts[row_slice])
            bits = (
                compute_code_lengths(broadcast_models.value, lowercased)
                if langs
                else np.zeros((1, 1))
            )
            min_bits = bits.min(axis=0)
            has_letter = pc.match_substring_regex(texts[row_slice], r"\pL").fill_null(
                False
            )
            has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(langs)
            predicted_idx = np.where(has_prediction, bits.argmin(axis=0), len(langs))
            n_bytes = np.array([max(1, len(text)) for text in lowercased])
            margins = (np.sort(bits, axis=0)[:2][-1] - min_bits) / n_bytes
            columns = {
                "lang_pred": pa.array([*langs, UNDETERMINED]).take(predicted_idx),
                "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
                "bits_per_byte": pa.array(min_bits / n_bytes, mask=~has_prediction),
                "margin": pa.array(margins, mask=~has_prediction | (len(langs) < 2)),
            }
            results.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(results)

    # The generator blocks predicate pushdown, so filtering the result does not run the UDF twice.
    prediction = inline(array(predict_language(make_valid_utf8("text"))))
    return documents.drop("lang_pred", "score", "bits_per_byte", "margin").select(
        "*", prediction
    )


def is_typical_of_language(
    held_out: DataFrame,
    models: LanguageModels,
    max_bits_factor: float = 2.5,
    min_margin_factor: float = 0.25,
    min_texts: int = 10,
) -> Column:
    """Return a predicate on ``identify_languages`` output for texts typical of their language.

    ``score`` is near 1 for any long text, even one in mixed or unknown languages. Such texts have a
    small margin or a high code length, so both are compared with their medians over the labelled
    texts in ``held_out``, which must not overlap the training data. For a language with fewer than
    ``min_texts`` distinct held-out texts, the only requirement is that its model compress the text.
    """
    medians = (
        identify_languages(held_out.select("lang", "text"), models)
        .filter(col("lang") == col("lang_pred"))
        # Round to bound the number of distinct values each median keeps in memory.
        .select(
            "lang", xxhash64("text"), F.round("bits_per_byte", 2), F.round("margin", 2)
        )
        .toDF("lang", "text_hash", "bits", "margin")
        .distinct()
        .groupBy("lang")
        .agg(median("bits"), median("margin"), count("*").alias("n"))
        .filter(col("n") >= min_texts)
        .collect()
    )
    limits = {UNDETERMINED: [UNCOMPRESSED_BITS, 0.0]} | {
        lang: [
            min(UNCOMPRESSED_BITS, max_bits_factor * bits),
            min_margin_factor * (margin or 0.0),
        ]
        for lang, bits, margin, _ in medians
    }
    limits_by_lang = map_from_arrays(lit(list(limits)), lit(list(limits.values())))
    row_limits = coalesce(
        try_element_at(limits_by_lang, "lang_pred"), limits_by_lang[UNDETERMINED]
    )
    meets_min_margin = coalesce("margin", row_limits[1]) >= row_limits[1]
    return coalesce(
        (col("bits_per_byte") <= row_limits[0]) & meets_min_margin, lit(False)
    )


def build_context_tree(
    max_order_ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Compute the code lengths for every level from the highest-order n-gram counts.

    A context seen ``total`` times with ``n_symbols`` distinct next bytes gives a byte probability
    count / (total + n_symbols) and reserves the rest for the escape. After an escape, the bytes
    that the context could have encoded are excluded from the next shorter context. This only
    shrinks that context's denominator, so the saving is folded into the escape cost.
    """
    levels = []
    parent_counts = parent_mass = None
    for length in range(order + 1):
        ngrams, ngram_idx = np.unique(
            max_order_ngrams % 256 ** (length + 1), return_inverse=True
        )
        ngram_counts = np.bincount(ngram_idx, counts)
        contexts, context_idx, n_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        mass = np.bincount(context_idx, ngram_counts) + n_symbols
        if levels:
            parent_contexts, _, parent_ngrams, _ = levels[-1]
            suffix_counts = parent_counts[
                np.searchsorted(parent_ngrams, ngrams % 256**length)
            ]
            excluded = np.bincount(context_idx, suffix_counts)
            parent_idx = np.searchsorted(
                parent_contexts, contexts % 256 ** (length - 1)
            )
            remaining = 1 - excluded / parent_mass[parent_idx]
        else:
            # The empty context backs off to a uniform distribution. UTF-8 never uses all 256 bytes.
            remaining = 1 - n_symbols / 256
        escape_bits = np.log2(remaining * mass / n_symbols)
        symbol_bits = np.log2(mass[context_idx] / ngram_counts)
        levels.append((contexts, escape_bits, ngrams, symbol_bits))
        parent_counts, parent_mass = ngram_counts, mass
    return levels


def compute_code_lengths(models: LanguageModels, texts: list[bytes]) -> np.ndarray:
    """Return the code lengths in bits, with one row per language and one column per text."""
    bits = np.zeros((len(models), len(texts)))
    for ngrams, text_idx in _iter_ngrams(
        texts, order=max(map(len, models.values())) - 1
    ):
        # N-grams repeat often, so score each distinct one only once per tree.
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy()
        text_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        for lang_bits, tree in zip(bits, models.values()):
            ngram_bits = _score_ngrams(tree, distinct_ngrams).take(ngram_idx)
            lang_bits[text_idx[text_starts]] += np.add.reduceat(ngram_bits, text_starts)
    return bits


def _score_ngrams(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the bits needed to encode the last byte of each n-gram, including any escapes."""
    bits = np.zeros(len(ngrams))
    pending = np.argsort(ngrams)
    for length in reversed(range(len(tree))):
        seen_contexts, escape_bits, seen_ngrams, symbol_bits = tree[length]
        suffixes = ngrams[pending] % 256 ** (length + 1)
        idx = np.searchsorted(seen_ngrams, suffixes).clip(max=len(seen_ngrams) - 1)
        is_match = seen_ngrams[idx] == suffixes
        bits[pending[is_match]] += symbol_bits[idx[is_match]]

        pending = pending[~is_match]
        contexts = suffixes[~is_match] >> 8
        idx = np.searchsorted(seen_contexts, contexts).clip(max=len(seen_contexts) - 1)
        bits[pending] += np.where(seen_contexts[idx] == contexts, escape_bits[idx], 0)
    bits[pending] += 8
    return bits


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()


def _iter_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams (each byte plus the ``order`` before it) and text indices, in 1 MB chunks.

    Texts are left-padded with spaces so that every byte has a full context.
    """
    padding = b" " * order
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths + order) - lengths
    for low in range(order, len(data), SLICE_BYTES + order * len(texts)):
        high = min(low + SLICE_BYTES + order * len(texts), len(data))
        ngrams = np.zeros(high - low, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[low - lag : high - lag]
        padding_idx = (starts[:, None] - 1 - np.arange(order)).ravel()
        ngrams = np.delete(
            ngrams, padding_idx[(padding_idx >= low) & (padding_idx < high)] - low
        )
        lengths_in_chunk = (starts + lengths).clip(low, high) - starts.clip(low, high)
        yield ngrams, np.repeat(np.arange(len(texts)), lengths_in_chunk)
