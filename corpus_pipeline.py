"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. Its
result is written to Parquet and read back, so losing an executor recomputes at most one stage.

Every stage except the last returns exactly the ``documents`` columns. Empty input produces empty
output. A null source is treated as a separate source. Documents with a null id are processed
normally, except that they cannot be flagged as near duplicates of other documents.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    exists,
    explode,
    get,
    length,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from formcheck.llm.decontamination import as_completion_items, find_leaks
from formcheck.llm.language import (
    is_typical_of_language,
    identify_languages,
    train_language_models,
)
from formcheck.llm.line_dedup import remove_repeated_lines
from formcheck.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    add_sampling_columns,
    plan_mix,
)
from formcheck.llm.near_dedup import group_near_duplicates
from formcheck.session import clean_up_shuffle_files
from formcheck.sources.folders import ensure_checkpoint_dir, new_run_folder

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SOURCE_WEIGHTS = (5, 2, 1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that cannot be identified.

    Models are trained on 90% of the labelled texts, and predictions also fill in null labels. A
    document is dropped if its text is null, has no letters, or scores far worse than the held-out
    10% for its language, as mixed or unknown languages do. Duplicate rows get the same outcome.
    If there is no training data, a warning is logged and no text is rejected for its language.
    """
    is_held_out = crc32("text") % 10 == 0
    models = train_language_models(docs.filter(~is_held_out))
    if not models:
        logger.warning(
            "There are no labelled texts to learn from, so no language was identified."
        )
        return docs.filter(col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, models)
        .filter(is_typical_of_language(docs.filter(is_held_out), models))
        .withColumn("lang", col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Duplicate lines are kept only if they are both short and rare, or have no letters or digits.
    Documents left blank are dropped. Null and empty texts pass through unchanged, and duplicate
    rows receive the same edits.
    """
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity on five-word shingles).

    Line deduplication has already removed the lines a near duplicate shares with its original, so
    a truncated document is matched on both its current text and its raw text in ``sf_dir``.

    Among rows with the same id and text, the one whose other columns sort first is kept. Null and
    blank texts are never considered near duplicates.
    """
    texts = docs.select("doc_id", "text")
    texts = texts.union(_find_untruncated_documents(spark, texts, sf_dir))
    clean_up_shuffle_files(spark)
    duplicate_ids = (
        group_near_duplicates(texts)
        .filter(~col("kept"))
        .select(col("doc_id").alias("dropped_id"))
        .checkpoint()
    )
    clean_up_shuffle_files(spark)
    # The join and aggregation share one shuffle. Null ids use a hash of the text to avoid skew.
    join_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("key")
    is_duplicate = (col("key") == col("dropped_id")) & col("doc_id").isNotNull()
    return (
        docs.select(*DOCUMENT_COLUMNS, join_key)
        .join(duplicate_ids.hint("merge"), is_duplicate, "left_anti")
        .groupBy("key", "doc_id", "text")
        .agg(F.min(struct("lang", "source", "n_chars")).alias("rest"))
        .select("doc_id", "text", "rest.*")
    )


def _find_untruncated_documents(
    spark: SparkSession, texts: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the raw versions of the truncated documents in ``texts``.

    A raw document matches if it has the same id, is longer, and contains the first non-blank line
    of the truncated text.
    """
    lines = split("text", "\n")
    n_bytes = octet_length("text")
    first_line = get(F.filter(lines, lambda line: line.rlike(r"\S")), 0)
    signatures = texts.select("doc_id", n_bytes, xxhash64(first_line)).distinct()
    signatures = signatures.toDF("cut_id", "cut_size", "cut_line")
    has_line = exists(lines, lambda line: xxhash64(line) == col("cut_line"))
    is_original = (
        (col("doc_id") == col("cut_id")) & (n_bytes > col("cut_size")) & has_line
    )
    raw_docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    staging_dir = new_run_folder(spark, "uncut_texts")
    raw_docs.join(signatures, is_original, "left_semi").write.parquet(staging_dir)
    return spark.read.schema(raw_docs.schema).parquet(staging_dir)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item. Null and empty texts are kept."""
    items = as_completion_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return find_leaks(docs, items).filter(size("leaks") == 0).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a training mix with the input's word count and round-robin source weights 5, 2, 1.

    Each document is sampled zero to three times, with one row per copy, numbered by ``epoch``.
    Null and empty texts count as zero words, and duplicate rows get the same number of copies.
    """
    ensure_checkpoint_dir(spark)
    sized_docs = add_sampling_columns(docs.select(DOCUMENT_COLUMNS))
    sizes = sized_docs.select("source", "size", "draw").checkpoint()
    plan = plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))
    return (
        apply_mix(sized_docs, plan)
        .filter(col("copies") > 0)
        .select(*DOCUMENT_COLUMNS, explode(sequence(lit(1), "copies")).alias("epoch"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage writes its table to ``output_dir``, which must not already contain stage output. It
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new folder for the stages' tables"
    )
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run_pipeline(session, options.data_dir, options.output_dir)
