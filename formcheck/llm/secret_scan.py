"""Detect credentials in documents using known patterns and a randomness score.

Three regexes match password assignments, access keys and long hexadecimal strings. All other long
tokens are scored with two character-level Markov models: one of random strings, and one of ordinary
words and identifiers. A token is flagged if it is far more likely under the random model.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    rtrim,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

# Valid token characters. The models use an extra symbol, 0, as start-of-token padding.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
PLAIN_WORD = (
    rf"(?<!{TOKEN_CHARACTER})(?:[A-Z]?[a-z]{{2,30}}|[A-Z]{{2,30}})(?!{TOKEN_CHARACTER})"
)
N_SYMBOLS = len(ALPHABET) + 1
BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))

# Words that are common in identifiers but may be missing from a prose corpus.
CODE_WORDS = """
    abstract account action adapter add address application array attribute authentication buffer
    build button cache callback change check class client column command component config connection
    content context controller count create current data database date default delete description
    directory document element error event exception factory field file filter find format function
    get group handler header http id image index info initialize input instance interface item
    java json key layout length library list listener load local logger manager max message method
    model module name network node number object on options order output package page parameter
    parse path position process product project property provider query read release remove
    repository request resource response result server service session set settings size source
    start state status stream string system table test text thread time to type update url user
    util validate value version view window with write xml
""".split()

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind, without exposing the secrets.

    Each span covers the full match, so an assignment's span starts at the variable name.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    log_ratios = train_secret_model(build_training_samples(documents))

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        def to_sort_key(span: Column) -> Column:
            rank = array_position(lit(SECRET_KINDS), span["kind"])
            label = concat_ws(":", span["kind"], span["match_start"], span["end"])
            return struct(span["match_start"], rank.alias("rank"), label.alias("label"))

        return array_join(sort_array(transform(spans, to_sort_key))["label"], ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(documents, log_ratios).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def build_training_samples(documents: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate training samples (``sample``, ``is_secret``) from an unlabelled corpus.

    Negative samples are words from at most ``max_documents`` documents, sampled by hash, plus
    synthetic identifiers, paths and numbers in common styles. Positive samples are digests of those
    words in common key encodings. Both classes have some samples even if the corpus is empty.
    """
    spark = documents.sparkSession
    doc_hash = xxhash64("doc_id", "text")
    stride = max(1, documents.count() // max_documents)
    sampled = (
        documents.where(pmod(doc_hash, lit(stride)) == 0)
        .orderBy(doc_hash)
        .limit(max_documents)
    )
    corpus_words = sampled.select(
        explode(regexp_extract_all("text", lit(PLAIN_WORD), 0))
    )
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    seeds = spark.range(20).select(
        explode(code_words).alias("word"), col("id").alias("seed")
    )
    seeds = seeds.union(corpus_words.distinct().withColumn("seed", lit(-1)))

    def hash_mod(salt: int, n_choices: int) -> Column:
        return pmod(xxhash64("word", "seed", lit(salt)), lit(n_choices))

    parts = [
        col("word"),
        *(code_words[hash_mod(salt, len(CODE_WORDS))] for salt in range(2)),
    ]
    negatives = [
        concat(parts[0], *map(initcap, parts[1:])),
        concat(*map(initcap, parts), hash_mod(2, 100)),
        concat_ws("_", *parts),
        upper(concat_ws("_", *parts)),
        concat_ws("-", *parts, 1990 + hash_mod(2, 40), hash_mod(3, 30)),
        concat_ws("/", *parts, concat(lit("v"), hash_mod(2, 10)), hash_mod(3, 10**5)),
        hash_mod(2, 10**16).cast("string"),
    ]
    hexadecimal = sha1(concat_ws(" ", "word", "seed"))
    base64 = rtrim(F.base64(unhex(sha2(hexadecimal, 256))), lit("="))
    base62 = translate(base64, "+/", "")
    positives = [
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        base62,
        lower(base62),
        upper(base62),
    ]
    samples = [
        (lower("word"), False),
        (upper("word"), False),
        (array(*negatives)[hash_mod(4, len(negatives))], False),
        (array(*positives)[hash_mod(4, len(positives))], True),
    ]
    rows = [
        struct(s.alias("sample"), lit(label).alias("is_secret")) for s, label in samples
    ]
    return seeds.select(inline(array(*rows)))


def train_secret_model(samples: DataFrame) -> np.ndarray:
    """Fit both second-order models on all samples and return log2(random / ordinary) per trigram.

    Only counts are collected to the driver, at most two per possible trigram. Null samples and
    labels are ignored, and duplicate samples are counted each time. A class with no samples falls
    back to a uniform distribution over characters.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_SYMBOLS**3), np.int64)
        for batch in batches:
            for label in (False, True):
                class_samples = batch["sample"].filter(
                    pc.equal(batch["is_secret"], label)
                )
                trigrams = _trigram_ids("  ".join(class_samples.to_pylist()))
                counts[int(label)] += np.bincount(trigrams, minlength=N_SYMBOLS**3)
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_idx, "n": counts.ravel()[flat_idx]})

    totals = (
        samples.select("sample", "is_secret")
        .dropna()
        .mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * N_SYMBOLS**3
    )
    trigrams = counts.reshape(2, N_SYMBOLS, N_SYMBOLS, N_SYMBOLS)
    bigrams = trigrams.sum(axis=1, keepdims=True)
    unigrams = bigrams.sum(axis=2, keepdims=True)

    # Smooth by interpolating each n-gram order with the next lower one. Frequent contexts get more
    # weight, but it is capped so that an unseen word is not immediately scored as random.
    probability = 1 / len(ALPHABET)
    for ngram_counts, max_weight in ((unigrams, 0.99), (bigrams, 0.9), (trigrams, 0.7)):
        total = ngram_counts.sum(axis=3, keepdims=True) + len(ALPHABET)
        weighted_prob = max_weight * ngram_counts / total
        probability = (
            weighted_prob + (1 - weighted_prob.sum(axis=3, keepdims=True)) * probability
        )
    ordinary_log_prob, random_log_prob = np.log2(probability)
    return (random_log_prob - ordinary_log_prob).ravel().astype(np.float32)


def scan_secrets(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_length: int = 16,
    min_bits: float = 16.0,
    min_bits_per_character: float = 0.5,
) -> DataFrame:
    """Add or replace ``spans`` with the kind, start and end of each secret in the full ``text``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by kind.
    Known patterns are reported regardless of model score. Any other token of at least
    ``min_length`` characters is ``random`` if it contains a letter and its log-likelihood ratio,
    ``bits``, meets both thresholds; tokens covered by a known pattern are not reported again.
    ``match_start`` is the start of the full match: the variable name for an assignment, and
    ``start`` otherwise.

    A null or empty text has no spans. All rows and other columns are preserved.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)
    rules = {
        **SECRET_PATTERNS,
        RANDOM_KIND: (f"({TOKEN_CHARACTER}{{{min_length},}})", min_length),
    }

    def find_spans(text: str, kinds: list[str]) -> list[tuple]:
        spans, pattern_mask = [], bytearray(len(text))
        for kind in kinds:
            pattern, min_secret_length = rules[kind]
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start < min_secret_length:
                    continue
                token = text[start:end]
                bits = float(broadcast_ratios.value[_trigram_ids(token)].sum())
                if kind != RANDOM_KIND:
                    pattern_mask[start:end] = b"\1" * len(token)
                    spans.append((kind, start, end, bits, match.start()))
                elif (
                    bits >= max(min_bits, min_bits_per_character * len(token))
                    and any(map(str.isalpha, token))
                    and not all(pattern_mask[start:end])
                ):
                    spans.append((kind, start, end, bits, start))
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine, which finds matching rows quickly but not offsets.
        kinds_by_row = {}
        for kind, (pattern, _) in rules.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                kinds_by_row.setdefault(row, []).append(kind)
        spans = [[]] * len(texts)
        for row, kinds in kinds_by_row.items():
            spans[row] = find_spans(texts[row].as_py(), kinds)
        return pa.array(spans, SPANS_TYPE)

    return documents.withColumn("spans", scan_batch(make_valid_utf8("text")))


def _trigram_ids(text: str) -> np.ndarray:
    """Return the id of the trigram ending at each character of ``text`` that is in ``ALPHABET``."""
    symbols = np.frombuffer(
        f"  {text}".encode().translate(BYTE_TO_SYMBOL), np.uint8
    ).astype(np.int32)
    trigrams = (symbols[:-2] * N_SYMBOLS + symbols[1:-1]) * N_SYMBOLS + symbols[2:]
    return trigrams[symbols[2:] > 0]
