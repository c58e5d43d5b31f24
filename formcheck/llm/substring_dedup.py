"""Remove every passage that occurs more than once, using difference-cover anchors.

A difference cover modulo a period contains, for every distance, two residues that far apart. So for
any two positions there is a shift, less than the period, that moves both onto the cover. Short
n-grams (*anchors*) are hashed only at cover positions, about a quarter of the total, yet identical
windows always contain an identical anchor at the same offset. Only duplicate anchors are extended
to full windows. Occurrences are counted rather than compared pairwise, so a passage in a billion
documents costs a billion rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from formcheck.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    iter_batch_slices,
    split_words,
)

# Perfect difference sets by period: the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    cleaned = remove_repeated_passages(documents, window_words)
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected on
    the original input. Each word is removed with its trailing whitespace. Windows are compared by
    128-bit hashes.

    Returns every row with ``n_words`` and ``n_removed`` added or replaced; other columns are
    preserved. A null text stays null and has no words, and a text shorter than a window is
    unchanged. Each row is a separate document regardless of id, so duplicate rows are all emptied.
    ``documents`` must be a stored table, so that a retried task reads the same batches as before.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    # Anchors shorter than a third of a window would produce too many false positives.
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(1, 2 * window_words // 3)
    )
    search = _AnchorSearch(window_words, period)

    # Hash lists are joined back on this key. They reflect corpus-wide counts, so key collisions
    # between rows are harmless.
    docs = documents.alias("doc")
    join_key = coalesce("doc.doc_id", xxhash64("doc.text"))
    text = col("doc.text")

    anchors = docs.select(join_key.alias("key"), text).mapInArrow(
        search.list_anchors, "anchor long, key long, salt int, n int"
    )
    shared_anchors = (
        anchors.withColumn("n", F.sum("n").over(Window.partitionBy("anchor", "salt")))
        .filter(col("n") > 1)
        .groupBy("key")
        .agg(collect_set("anchor").alias("anchors"))
        .alias("shared")
    )
    joined = docs.join(
        shared_anchors.hint("merge"), join_key == col("shared.key"), "left"
    )

    # Most windows around a shared anchor are duplicates, so join back only the unique ones.
    windows = joined.select(join_key.alias("key"), text, "shared.anchors").mapInArrow(
        search.list_windows, "high long, low long, key long"
    )
    unique_windows = (
        windows.groupBy("high", "low")
        .agg(F.min("key").alias("key"), count("*").alias("n"))
        .filter(col("n") == 1)
        .groupBy("key")
        .agg(collect_list("high").alias("windows"))
        .alias("lone")
    )

    dedup_udf = arrow_udf(
        search.cut_repeats, "text string, n_words long, n_removed long"
    )
    result = dedup_udf(text, "shared.anchors", "lone.windows")
    result_cols = ("text", "n_words", "n_removed")
    columns = {name.lower(): col(f"doc.`{name}`") for name in documents.columns}
    columns |= {name: result[name].alias(name) for name in result_cols}
    return joined.join(
        unique_windows.hint("merge"), join_key == col("lone.key"), "left"
    ).select(*columns.values())


@dataclass(frozen=True)
class _AnchorSearch:
    """Three-pass substring deduplication: hash anchors, hash candidate windows, remove repeats."""

    window_words: int
    period: int

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per anchor occurrence, with ``n`` = 2 if it repeats within the batch.

        Only one row per anchor in each batch needs to be aggregated across batches. The rest are
        salted so that a very common passage does not skew a single task.
        """
        for batch in batches:
            chunks = []
            for rows in iter_batch_slices(batch["text"]):
                words = split_words(batch["text"][rows])
                starts, hashes = self._anchors(words)
                chunks.append(
                    (hashes, batch["key"][rows].to_numpy()[words.text_no[starts]])
                )
            hashes, keys = map(np.concatenate, zip(*chunks))
            anchor_idx = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
            is_dup = np.bincount(anchor_idx)[anchor_idx] > 1
            # Dictionary encoding assigns indices in order of first appearance.
            is_first = np.diff(np.maximum.accumulate(anchor_idx), prepend=-1) > 0
            salts = np.where(is_first, 0, np.arange(len(keys), dtype=np.int32))
            yield pa.record_batch(
                {
                    "anchor": hashes,
                    "key": keys,
                    "salt": salts,
                    "n": is_dup.astype(np.int32) + 1,
                }
            )

    def list_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per window that contains a shared anchor."""
        for batch in batches:
            batch = batch.filter(batch["anchors"].is_valid())
            for rows in iter_batch_slices(batch["text"]):
                words = split_words(batch["text"][rows])
                starts = self._extend(words, batch["anchors"][rows])
                yield pa.record_batch(
                    {
                        "high": hash_ngrams(words, starts, self.window_words).view(
                            np.int64
                        ),
                        "low": hash_ngrams(
                            words, starts, self.window_words, seed=1
                        ).view(np.int64),
                        "key": batch["key"][rows].take(words.text_no[starts]),
                    }
                )

    def cut_repeats(
        self, texts: pa.Array, anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        """Remove the windows that contain a shared anchor, except those that occur only once."""
        results = []
        for rows in iter_batch_slices(texts):
            words = split_words(texts[rows])
            starts = self._extend(words, anchors[rows])
            hashes = hash_ngrams(words, starts, self.window_words).view(np.int64)
            dup_starts = starts[~_is_in_lists(hashes, unique_windows[rows])]
            removed = _coverage_mask(
                dup_starts, dup_starts + self.window_words, len(words.starts)
            )

            n_bytes = np.diff(np.r_[0, words.starts, len(words.data)])
            keep_mask = np.repeat(np.r_[True, ~removed], n_bytes)
            spans = map(slice, words.text_starts[:-1], words.text_starts[1:] - 1)
            cleaned = [words.data[span][keep_mask[span]].tobytes() for span in spans]
            is_null = texts[rows].is_null().to_numpy(zero_copy_only=False)
            columns = {
                "text": pa.array(cleaned, pa.binary(), mask=is_null).view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": np.bincount(
                    words.text_no[removed], minlength=len(cleaned)
                ),
            }
            results.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(results)

    def _anchors(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor start indices and hashes, skipping texts shorter than a window."""
        anchor_words = self.window_words - self.period + 1
        position = np.arange(len(words.starts)) - words.bounds[words.text_no]
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(in_cover[position % self.period])
        n_words = np.diff(words.bounds)[words.text_no[starts]]
        is_valid = (position[starts] + anchor_words <= n_words) & (
            n_words >= self.window_words
        )
        return starts[is_valid], hash_ngrams(
            words, starts[is_valid], anchor_words
        ).view(np.int64)

    def _extend(
        self, words: TokenizedTexts, shared_anchors: pa.ListArray
    ) -> np.ndarray:
        """Return the start indices of all windows that contain a shared anchor."""
        anchors, hashes = self._anchors(words)
        anchors = anchors[_is_in_lists(hashes, shared_anchors)]
        text_idx = words.text_no[anchors]
        min_starts = np.maximum(anchors - self.period + 1, words.bounds[text_idx])
        max_starts = np.minimum(anchors, words.bounds[text_idx + 1] - self.window_words)
        return np.flatnonzero(
            _coverage_mask(min_starts, max_starts + 1, len(words.starts))
        )


def _is_in_lists(hashes: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    return pc.is_in(hashes, lists.flatten()).to_numpy(zero_copy_only=False)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
