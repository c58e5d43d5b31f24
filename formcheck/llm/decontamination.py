"""Detect benchmark contamination: BM25 retrieval with block-max WAND, then n-gram verification.

Benchmark items are chunked into an inverted index, and every passage of every document is a query.
A chunk's BM25 score is normalized by its self-score, and block-max WAND (Ding and Suel, 2011)
retrieves every chunk that reaches its threshold. There are two kinds of chunks. Long question
chunks need only a fraction of their self-score, which detects edited copies. Short chunks of the
whole item need a full match, and any sufficiently long quote contains one of them.

Bag-of-words retrieval can produce false positives, so each candidate is verified by the n-gram
overlap of its question and answer, or by one long n-gram match, which detects partial quotes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from formcheck.llm.words import (
    TokenizedTexts,
    expand_ranges,
    hash_ngrams,
    iter_batch_slices,
    split_terms,
)
from formcheck.sources.folders import ensure_checkpoint_dir, new_run_folder

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Maximum chunk length. Passages overlap by this many words, so a chunk always fits in one of them.
CHUNK_WORDS = 48
PASSAGE_STRIDE = 96
BLOCK_CHUNKS = 4
# Candidate generation skips a chunk's most common terms, up to this fraction of its threshold.
MAX_REST = 0.6
NGRAM_WORDS = 4
# Shorter questions are too generic to match alone, so their answer must match as well.
MIN_QUESTION_WORDS = 8
# Number of blocks that one batch of passages may access, which bounds task memory.
SEARCH_BLOCKS = 1 << 17
# Scripts written without spaces. Each of their characters is tokenized as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# Maps an n-gram length to the sorted n-gram hashes of one text.
NgramLookup = Callable[[int], np.ndarray]

LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item IDs and maximum match scores."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = as_completion_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    max_scores = [
        coalesce(array_max(col("leaks")[name]), lit(0.0)).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    ]
    return find_leaks(documents, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias(
            "leaked_items"
        ),
        *max_scores,
    )


def as_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer (the last quarter of its words)."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    n_answer = floor(F.size(words) / 4).cast("int")
    n_question = F.size(words) - n_answer
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, n_question), " ").alias("question"),
        array_join(F.slice(words, n_question + 1, n_answer), " ").alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.5,
    min_question_only_overlap: float = 0.8,
    shard_words: int = 2_000_000,
    min_quote_words: int = 13,
) -> DataFrame:
    """Add or replace ``leaks``: the ``items`` (item_id, question, answer) detected in ``text``.

    Case and punctuation are ignored. Overlap is the fraction of a question's or answer's words
    covered by 4-grams that also occur in the document; a shorter question or answer must match in
    full. A retrieved item is a leak if both overlaps reach ``min_overlap``, or if its question has
    at least eight words and reaches ``min_question_only_overlap``. Regardless of overlap, it is
    also a leak if the document contains ``min_quote_words`` of its words consecutively, which may
    span the question and the answer. Such quotes are always detected. In scripts without spaces,
    each character counts as a word.

    Each machine holds at most one index shard of about ``shard_words`` words. With one shard,
    documents are never shuffled. Otherwise they are scanned once per shard, and matches are joined
    back on ``doc_id`` and a text hash. BM25 statistics are global, so sharding does not affect
    the result.

    All rows and other columns pass through. ``leaks`` is empty for null or empty text, or if there
    are no items. A missing question or answer has a null overlap, and only the other part is
    checked. Items under four words can occur by chance, so they must make up at least half of the
    text. Items are deduplicated, and leaks are sorted by ID, nulls first.
    """
    if not 0 < min_score <= 1:
        raise ValueError("The least score must be above 0, and 1 at most.")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)

    @arrow_udf("array<long>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        words = _split_terms(texts)
        return pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.hashes.view(np.int64)
        )

    text_cols = [make_valid_utf8(name).alias(name) for name in ("question", "answer")]
    items = (
        items.select(col("item_id").cast("long"), *text_cols)
        .distinct()
        .withColumn("terms", hash_terms(concat_ws(" ", "question", "answer")))
        .withColumn(
            "item_key", xxhash64(to_json(struct("item_id", "question", "answer")))
        )
        .withColumn("n_question", F.size(hash_terms("question")))
        .withColumn("n_words", F.size("terms"))
        .checkpoint()
        .where(col("n_words") > 0)
    )
    chunks = _chunk_items(items, min_score, min_quote_words)
    n_words, n_chunks = chunks.agg(F.sum("length"), count("*")).first()
    empty_leaks = array().cast(from_arrow_type(LEAKS_TYPE))
    documents = documents.drop("leaks").alias("doc")
    if not n_words:
        return documents.withColumn("leaks", empty_leaks)

    postings = _build_bm25_postings(chunks, n_chunks, n_words / n_chunks).checkpoint()
    n_shards = math.ceil(n_words / shard_words)

    def broadcast_shards() -> Iterator[Broadcast]:
        for shard_id in range(n_shards):
            in_shard = pmod("item_key", lit(n_shards)) == shard_id
            shard_items = items.where(in_shard).select(
                "item_key", "item_id", "question", "answer"
            )
            if len(item_table := shard_items.toArrow()):
                index = ItemIndex.build(item_table, postings.where(in_shard).toArrow())
                yield spark.sparkContext.broadcast(vars(index))

    def search_shard(shard: Broadcast) -> Column:
        @arrow_udf(from_arrow_type(LEAKS_TYPE))
        def search(texts: pa.Array) -> pa.Array:
            index = ItemIndex(**shard.value)
            leaks = [[] for _ in range(len(texts))]
            for batch_slice in iter_batch_slices(texts):
                words = _split_terms(texts[batch_slice])
                # Cache each text's n-gram hashes, since one text may contain the whole benchmark.
                cached_ngrams = cache(partial(_sorted_ngram_hashes, words))
                for (text_no, item_no), score in index.retrieve(words).items():
                    item, n_question = index.words_of(item_no)
                    text_length = words.bounds[text_no + 1] - words.bounds[text_no]
                    if len(item.hashes) < min(NGRAM_WORDS, text_length / 2):
                        continue
                    get_ngrams = partial(cached_ngrams, text_no)
                    question_overlap = _ngram_overlap(item, 0, n_question, get_ngrams)
                    answer_overlap = _ngram_overlap(
                        item, n_question, len(item.hashes), get_ngrams
                    )
                    overlap = min(
                        x for x in (question_overlap, answer_overlap) if x is not None
                    )
                    if (
                        overlap >= min_overlap
                        or (
                            n_question >= MIN_QUESTION_WORDS
                            and question_overlap >= min_question_only_overlap
                        )
                        or _is_quoted(item, get_ngrams, min_quote_words)
                    ):
                        leak = (
                            index.item_ids[item_no],
                            round(score, 9),
                            question_overlap,
                            answer_overlap,
                        )
                        leaks[batch_slice.start + text_no].append(leak)
            return pa.array(leaks, LEAKS_TYPE)

        return search(make_valid_utf8("text"))

    if n_shards == 1:
        leaks = array_distinct(search_shard(next(broadcast_shards())))
        return documents.withColumn("leaks", sort_array(leaks))

    matches_dir = new_run_folder(spark, "leaks")
    digest = sha2("doc.text", 256)
    for pass_no, shard in enumerate(broadcast_shards()):
        leak = explode(search_shard(shard)).alias("leak")
        matches = documents.select("doc_id", digest.alias("digest"), leak)
        matches.write.parquet(f"{matches_dir}/pass_no={pass_no}")
        shard.destroy()
    matches = (
        spark.read.schema(matches.schema)
        .parquet(matches_dir)
        .groupBy("doc_id", "digest")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
        .alias("found")
    )
    same_id = col("doc.doc_id").eqNullSafe(col("found.doc_id"))
    join_condition = same_id & (digest == col("found.digest"))
    return documents.join(matches.hint("merge"), join_condition, "left").select(
        "doc.*", coalesce("found.leaks", empty_leaks).alias("leaks")
    )


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    return split_terms(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def _chunk_items(items: DataFrame, min_score: float, min_quote_words: int) -> DataFrame:
    """Return one row per chunk with its ``terms`` and normalized score threshold (``needed``)."""
    n_words = col("n_words")
    n_question = col("n_question")

    def make_chunk(start: Column, stop: Column, threshold: float) -> Column:
        terms = F.slice("terms", (start + 1).cast("int"), (stop - start).cast("int"))
        return struct(terms.alias("terms"), lit(float(threshold)).alias("needed"))

    def build_chunks(n_chunks: Column, chunk_fn: Callable[[Column], Column]) -> Column:
        return transform(
            array_repeat(lit(0), n_chunks.cast("int")), lambda _, i: chunk_fn(i)
        )

    span = (
        when(n_question >= MIN_QUESTION_WORDS, n_question)
        .otherwise(n_words)
        .cast("long")
    )
    n_long = ceil(span / CHUNK_WORDS)
    long_chunks = build_chunks(
        n_long,
        lambda i: make_chunk(
            floor(span * i / n_long), floor(span * (i + 1) / n_long), min_score
        ),
    )
    # At this size, a quote contains at least one complete chunk regardless of its offset.
    size = min((min_quote_words + 1) // 2, CHUNK_WORDS)
    n_short = when(n_words >= min_quote_words, floor(n_words / size)).otherwise(0)
    short_chunks = build_chunks(
        n_short, lambda i: make_chunk(i * size, (i + 1) * size, 1)
    )
    return (
        items.select(
            "item_key",
            posexplode(concat(long_chunks, short_chunks)).alias("piece_no", "piece"),
        )
        .select("item_key", "piece_no", "piece.*")
        .withColumn("length", F.size("terms"))
    )


def _build_bm25_postings(
    chunks: DataFrame, n_chunks: int, mean_length: float
) -> DataFrame:
    """Return one row per chunk and distinct term, with the term's BM25 weight in that chunk."""
    chunk_cols = ["item_key", "piece_no", "length", "needed"]
    term_freqs = (
        chunks.select(*chunk_cols, explode("terms").alias("term"))
        .groupBy(*chunk_cols, "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    tf, df = col("tf"), col("df")
    idf = log1p((n_chunks - df + 0.5) / (df + 0.5))
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * col("length") / mean_length))
    return term_freqs.join(doc_freqs, "term").select(
        *chunk_cols, "term", weight.alias("weight")
    )


def _sorted_ngram_hashes(
    words: TokenizedTexts, text_no: int, length: int
) -> np.ndarray:
    """Return the sorted hashes of all n-grams of ``length`` words in one text."""
    starts = np.arange(words.bounds[text_no], words.bounds[text_no + 1] - length + 1)
    return np.sort(hash_ngrams(words, starts, length))


def _match_ngrams(
    item: TokenizedTexts, start: int, stop: int, get_ngrams: NgramLookup, length: int
) -> np.ndarray:
    """Return a mask of the n-grams in an item span that also occur in the text."""
    item_ngrams = hash_ngrams(item, np.arange(start, stop - length + 1), length)
    text_ngrams = get_ngrams(length)
    return np.searchsorted(text_ngrams, item_ngrams, side="right") > np.searchsorted(
        text_ngrams, item_ngrams
    )


def _ngram_overlap(
    item: TokenizedTexts, start: int, stop: int, get_ngrams: NgramLookup
) -> float | None:
    """Return the fraction of an item span covered by matching n-grams, or None if it is empty."""
    if start == stop:
        return None
    length = min(NGRAM_WORDS, stop - start)
    is_match = _match_ngrams(item, start, stop, get_ngrams, length)
    return float(np.mean(np.convolve(is_match, np.ones(length)) > 0))


def _is_quoted(item: TokenizedTexts, get_ngrams: NgramLookup, length: int) -> bool:
    return bool(_match_ngrams(item, 0, len(item.hashes), get_ngrams, length).any())


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index for one shard. Postings are encoded as term_id * n_chunks + chunk_id."""

    item_ids: list[int | None]
    word_hashes: (
        np.ndarray
    )  # Word hashes of all items, each question followed by its answer.
    part_starts: np.ndarray
    piece_items: np.ndarray
    piece_needs: np.ndarray
    terms: np.ndarray
    postings: np.ndarray
    weights: np.ndarray  # Normalized so that every chunk's retrieval threshold is 1.
    # Posting lists are split at fixed chunk ID ranges, so blocks align across terms.
    term_blocks: (
        np.ndarray
    )  # Term t's blocks are in [term_blocks[t], term_blocks[t + 1]).
    blocks: np.ndarray  # Encoded as term_id * n_ranges + range_id.
    block_starts: np.ndarray
    block_maxima: np.ndarray
    # Block metadata for *leading* postings only: each chunk's highest-weight (rarest) terms.
    term_leads: np.ndarray
    lead_ranges: np.ndarray
    lead_maxima: np.ndarray
    rest_maxima: (
        np.ndarray
    )  # Per range, the maximum chunk score from non-leading terms.

    @classmethod
    def build(cls, items: pa.Table, postings: pa.Table) -> "ItemIndex":
        items = items.sort_by("item_key")
        # Sort chunks by length: similar lengths have similar weights, keeping block maxima tight.
        chunk_keys = np.column_stack(
            [postings[name] for name in ("length", "item_key", "piece_no")]
        )
        chunk_keys, chunk_id = np.unique(chunk_keys, axis=0, return_inverse=True)
        terms, term_id = np.unique(postings["term"], return_inverse=True)
        order = np.lexsort((chunk_id, term_id))
        chunk_id = chunk_id[order]
        term_id = term_id[order]
        weights = postings["weight"].to_numpy()[order]
        thresholds = np.zeros(len(chunk_keys))
        thresholds[chunk_id] = postings["needed"].to_numpy()[order]
        weights /= (np.bincount(chunk_id, weights) * thresholds)[chunk_id]

        range_starts = np.arange(0, len(chunk_keys), BLOCK_CHUNKS)
        blocks = term_id * len(range_starts) + chunk_id // BLOCK_CHUNKS
        block_starts = np.flatnonzero(np.diff(blocks, prepend=-1))

        by_weight = np.lexsort((weights, chunk_id))
        weight_offsets = (np.cumsum(1 / thresholds) - 1 / thresholds)[
            chunk_id[by_weight]
        ]
        is_leading = np.zeros(len(weights), bool)
        is_leading[by_weight] = (
            np.cumsum(weights[by_weight]) - weight_offsets >= MAX_REST
        )
        lead_starts = np.flatnonzero(np.diff(blocks[is_leading], prepend=-1))
        lead_terms, lead_ranges = np.divmod(
            blocks[is_leading][lead_starts], len(range_starts)
        )
        non_leading_scores = np.bincount(chunk_id, weights * ~is_leading)

        parts = np.column_stack([items["question"], items["answer"]]).ravel()
        words = _split_terms(pa.array(parts, pa.string()))
        return cls(
            item_ids=items["item_id"].to_pylist(),
            word_hashes=words.hashes,
            part_starts=words.bounds,
            piece_items=np.searchsorted(items["item_key"], chunk_keys[:, 1]),
            piece_needs=thresholds,
            terms=terms,
            postings=term_id * len(chunk_keys) + chunk_id,
            weights=weights,
            term_blocks=np.searchsorted(
                term_id[block_starts], np.arange(len(terms) + 1)
            ),
            blocks=blocks[block_starts],
            block_starts=np.r_[block_starts, len(chunk_id)],
            block_maxima=np.maximum.reduceat(weights, block_starts),
            term_leads=np.searchsorted(lead_terms, np.arange(len(terms) + 1)),
            lead_ranges=lead_ranges,
            lead_maxima=np.maximum.reduceat(weights[is_leading], lead_starts),
            rest_maxima=np.maximum.reduceat(non_leading_scores, range_starts),
        )

    def retrieve(self, words: TokenizedTexts) -> dict[tuple[int, int], float]:
        """Return the highest normalized score among retrieved chunks for each (text, item) pair."""
        best_scores = {}
        for text_no, query_id, term_id in self._queries(words):
            for queries, chunks, scores in self._block_max_wand(query_id, term_id):
                hits = zip(text_no[queries].tolist(), self.piece_items[chunks].tolist())
                for hit, score in zip(
                    hits, (scores * self.piece_needs[chunks]).tolist()
                ):
                    best_scores[hit] = max(score, best_scores.get(hit, 0))
        return best_scores

    def _queries(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passage-to-text mappings and distinct (passage, indexed term) pairs."""
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        idx = np.searchsorted(self.terms, unique_hashes).clip(max=len(self.terms) - 1)
        term_id = np.where(self.terms[idx] == unique_hashes, idx, -1).take(
            encoded.indices.to_numpy()
        )
        word_idx = np.flatnonzero(term_id >= 0)
        text_no = words.text_no[word_idx]

        n_passages = -(-np.diff(words.bounds) // PASSAGE_STRIDE)
        passage_id, offset = np.divmod(word_idx - words.bounds[text_no], PASSAGE_STRIDE)
        overlaps_previous = (passage_id > 0) & (offset < CHUNK_WORDS)
        passage_id += (np.cumsum(n_passages) - n_passages)[text_no]
        pairs = passage_id << 32 | term_id[word_idx]
        pairs = np.sort(np.r_[pairs, pairs[overlaps_previous] - (1 << 32)])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]

        passage_to_text = np.repeat(np.arange(len(n_passages)), n_passages)
        passage_id = pairs >> 32
        term_id = pairs & 0xFFFFFFFF
        n_blocks = np.bincount(
            passage_id, self.term_leads[term_id + 1] - self.term_leads[term_id]
        )
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(n_blocks) // SEARCH_BLOCKS, prepend=-1)
        )
        pair_offsets = np.searchsorted(passage_id, [*batch_starts, len(n_blocks)])
        for start, low, high in zip(batch_starts, pair_offsets, pair_offsets[1:]):
            yield passage_to_text[start:], passage_id[low:high] - start, term_id[
                low:high
            ]

    def _promising_blocks(
        self, query_id: np.ndarray, term_id: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (search, block) pairs for searches whose score upper bound reaches ``min_score``.

        A search is one query over one chunk range. A chunk cannot match without at least one of its
        leading terms, so only those ranges are checked and long posting lists are never scanned.
        """
        n_ranges = len(self.rest_maxima)
        n_terms = np.bincount(query_id)
        lead_starts = self.term_leads[term_id]
        pair_idx, lead_idx = expand_ranges(
            lead_starts, self.term_leads[term_id + 1] - lead_starts
        )
        searches = pa.array(
            query_id[pair_idx] * n_ranges + self.lead_ranges[lead_idx]
        ).dictionary_encode()
        queries, ranges = np.divmod(searches.dictionary.to_numpy(), n_ranges)
        upper_bounds = (
            np.bincount(searches.indices, self.lead_maxima[lead_idx])
            + self.rest_maxima[ranges]
        )
        queries = queries[upper_bounds >= min_score]
        ranges = ranges[upper_bounds >= min_score]

        # For each remaining search, look up all of its query terms in its range.
        pair_starts = np.cumsum(n_terms) - n_terms
        search_idx, pair_idx = expand_ranges(pair_starts[queries], n_terms[queries])
        block_keys = term_id[pair_idx] * n_ranges + ranges[search_idx]
        block = np.searchsorted(self.blocks, block_keys).clip(max=len(self.blocks) - 1)
        exists = self.blocks[block] == block_keys
        is_candidate = (
            exists
            & (np.bincount(search_idx, exists * self.block_maxima[block]) >= min_score)[
                search_idx
            ]
        )
        return (queries * n_ranges + ranges)[search_idx[is_candidate]], block[
            is_candidate
        ]

    def _block_max_wand(
        self, query_id: np.ndarray, term_id: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query IDs, chunk IDs and scores of all hits, advancing cursors in lockstep."""
        min_score = 1 - 1e-7  # Tolerate accumulated floating-point error.
        n_chunks = len(self.piece_items)
        n_ranges = len(self.rest_maxima)
        search, block = self._promising_blocks(query_id, term_id, min_score)
        cursor = self.block_starts[block]

        while len(cursor):
            chunk_id = self.postings[cursor] % n_chunks
            order = np.argsort(search * n_chunks + chunk_id)
            search = search[order]
            block = block[order]
            cursor = cursor[order]
            chunk_id = chunk_id[order]
            is_first = np.diff(search, prepend=-1) > 0
            search_starts = np.flatnonzero(is_first)
            search_idx = np.cumsum(is_first) - 1

            # The pivot is the first chunk where the cumulative block maxima reach the threshold.
            upper_bounds = np.r_[0, np.cumsum(self.block_maxima[block])]
            pivot_idx = (
                np.searchsorted(upper_bounds, upper_bounds[search_starts] + min_score)
                - 1
            )
            has_pivot = pivot_idx < np.r_[search_starts[1:], len(cursor)]
            pivot = chunk_id[pivot_idx.clip(search_starts, len(cursor) - 1)]

            # Seek to the pivot. Cursors that match it contribute to its score, then advance.
            pivot_postings = self.postings[cursor] - chunk_id + pivot[search_idx]
            cursor = np.maximum(cursor, np.searchsorted(self.postings, pivot_postings))
            on_pivot = self.postings.take(cursor, mode="clip") == pivot_postings
            scores = np.bincount(
                search_idx, on_pivot * self.weights.take(cursor, mode="clip")
            )
            is_hit = has_pivot & (scores >= min_score)
            yield search[search_starts[is_hit]] // n_ranges, pivot[is_hit], scores[
                is_hit
            ]

            cursor += on_pivot
            is_active = has_pivot[search_idx] & (cursor < self.block_starts[block + 1])
            search = search[is_active]
            block = block[is_active]
            cursor = cursor[is_active]

    def words_of(self, item_no: int) -> tuple[TokenizedTexts, int]:
        """Return an item as one tokenized text (hashes only) and its question's word count."""
        start, answer_start, stop = self.part_starts[2 * item_no : 2 * item_no + 3]
        hashes = self.word_hashes[start:stop]
        empty = np.empty(0)
        bounds = np.array([0, len(hashes)])
        text_no = np.zeros(len(hashes), np.int64)
        return (
            TokenizedTexts(empty, empty, empty, hashes, bounds, text_no),
            answer_start - start,
        )
