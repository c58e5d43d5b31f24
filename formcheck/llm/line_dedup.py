"""Deduplicate runs of lines across the corpus using winnowing, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in every window of
lines. A line can be a word or a whole paragraph, so each window is the shortest run from its start
with enough lines or characters; a long line forms a window by itself. Two identical runs that
contain a window select the same line from it, so joining only the selected positions misses no
runs. Each match is then extended in both directions to the runs that contain it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from formcheck.llm.groups import with_group_aggregates
from formcheck.sources.folders import ensure_checkpoint_dir

WHITESPACE_CHARS = " \t\r\f\v"


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = 3,
    min_chars: int = 30,
    min_count: int = 10,
    min_share: float = 0.01,
) -> DataFrame:
    """Return every document with runs of lines that occur earlier in the corpus removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeated_lines(documents, min_lines, min_chars, min_count, min_share)


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 30,
    min_count: int = 10,
    min_share: float = 0.01,
) -> DataFrame:
    """Remove duplicate runs of one or more lines from ``text``, keeping the first occurrence.

    A duplicate run is removed if it has at least ``min_lines`` lines or ``min_chars`` characters in
    its lines. A document with the same lines as an earlier one has them removed regardless of
    length. A shorter line is removed only if it is boilerplate, occurring in at least ``min_share``
    of all documents and in at least ``min_count``. Other duplicates are treated as coincidental and
    kept, as are runs with no letters or digits, such as closing braces in code.

    Lines are split on line feeds and trimmed before comparison. Blank lines neither count towards
    a run nor break it, and are removed only if they fall inside one. Occurrences are ordered by
    document id, then by position within the document.

    Returns every row with ``n_lines`` and ``n_removed`` added or replaced; other columns pass
    through. Null text stays null and, like empty text, has zero lines. Null ids sort first.
    Different texts with the same id are ordered by hash, and rows with the same id and text count
    as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    ensure_checkpoint_dir(documents.sparkSession)

    # Pass each array through a generator before the next step indexes into it. Otherwise Spark
    # may recompute the array for each of its elements.
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    numbered = transform(
        trimmed,
        lambda line, line_no: struct(
            xxhash64(line).alias("hash"),
            line_no.alias("line_no"),
            F.length(line).alias("length"),
            line.rlike(r"[\p{L}\p{N}]").alias("has_word"),
        ),
    )
    non_blank = F.filter(numbered, lambda line: line["length"] > 0)
    document = struct(xxhash64("text").alias("text_hash"), non_blank.alias("lines"))
    hashed_docs = (
        documents.select("doc_id", inline(array(document))).distinct().checkpoint()
    )

    # Find the positions that share a fingerprint.
    matches = with_group_aggregates(
        _winnow(hashed_docs, min_lines, min_chars),
        "fingerprint",
        spread_by=col("text_hash"),
        aggregates=[count("*").alias("n_places")],
        having=col("n_places") > 1,
    )

    # Expand each match to every run of up to min_lines lines that contains it.
    match_pos, run = col("at"), col("run")
    is_whole_doc = size(run) == col("n_filled")
    is_eligible = _meets_min_length(run, min_lines, min_chars) & array_max(
        run["has_word"]
    )
    ends = sequence(match_pos, least(col("start") + min_lines - 1, size("context")))
    match_types = array_compact(
        array(when(is_eligible, "run"), when(is_whole_doc, "document"))
    )
    runs = (
        matches.withColumn("start", explode(sequence(lit(1), match_pos)))
        .withColumn("end", explode(ends))
        .withColumn("run", F.slice("context", "start", col("end") - col("start") + 1))
        .withColumn("kind", explode(match_types))
        .select(
            xxhash64(run["hash"], "kind").alias("run_hash"), *_position_columns(run)
        )
    )

    # Group identical runs and take the earliest position, which avoids pairwise comparisons.
    position = col("place")
    earliest = F.min("place").alias("earliest")
    repeated_runs = with_group_aggregates(
        runs,
        "run_hash",
        position,
        [earliest, count("*").alias("n")],
        having=col("n") > 1,
    )

    # Lines too short to fill a window can only be identified as boilerplate by document frequency.
    line = array(col("line"))
    short_lines = (
        hashed_docs.select("doc_id", "text_hash", explode("lines").alias("line"))
        .filter(col("line.has_word") & ~_meets_min_length(line, min_lines, min_chars))
        .select(col("line.hash").alias("run_hash"), *_position_columns(line))
    )
    n_documents = count_distinct(xxhash64("place.doc_id", "place.text_hash")).alias("n")
    is_frequent = col("n") >= max(min_count, min_share * hashed_docs.count())
    boilerplate = with_group_aggregates(
        short_lines, "run_hash", position, [earliest, n_documents], having=is_frequent
    )
    duplicates = repeated_runs.unionByName(boilerplate).filter(
        position != col("earliest")
    )

    # A longer run is a chain of overlapping windows, so remove the union of their lines.
    run_lines = sequence("place.first_line", "last_line")
    deletions = duplicates.groupBy("place.doc_id", "place.text_hash").agg(
        flatten(collect_set(run_lines)).alias("line_numbers")
    )

    text = col("doc.text")
    same_document = col("doc.doc_id").eqNullSafe(deletions["doc_id"]) & (
        xxhash64(text) == deletions["text_hash"]
    )
    retained_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "line_numbers"
    )
    # The generator stops a downstream filter from re-splitting the text for every retained line.
    lines = explode(array(when(text != "", split(text, "\n")).otherwise(array())))
    cleaned = (
        documents.select(struct("*").alias("doc"))
        .join(deletions.hint("merge"), same_document, "left")
        .withColumn("lines", lines)
        .withColumn("kept", retained_line_numbers)
    )
    deduped_text = array_join(
        transform("kept", lambda line_no: get("lines", line_no)), "\n"
    )
    columns = {name.lower(): col("doc")[name].alias(name) for name in documents.columns}
    columns |= {
        "text": coalesce(deduped_text, text).alias("text"),
        "n_lines": size("lines").cast("long").alias("n_lines"),
        "n_removed": coalesce(size("lines") - array_size("kept"), lit(0))
        .cast("long")
        .alias("n_removed"),
    }
    return cleaned.select(*columns.values())


def _meets_min_length(run: Column, min_lines: int, min_chars: int) -> Column:
    n_chars = aggregate(run["length"], lit(0), lambda total, length: total + length)
    return (size(run) >= min_lines) | (n_chars >= min_chars)


def _position_columns(run: Column) -> list[Column]:
    position = struct("doc_id", "text_hash", run[0]["line_no"].alias("first_line"))
    return [position.alias("place"), element_at(run, -1)["line_no"].alias("last_line")]


def _winnow(hashed_docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per selected line with its hash, context lines and position in that context.

    Windows are truncated at the end of a document, so even the shortest one yields a fingerprint.
    """

    def find_min_hash_position(start: Column) -> Column:
        lengths = [
            when(_meets_min_length(F.slice("lines", start, n), min_lines, min_chars), n)
            for n in range(1, min_lines)
        ]
        hashes = F.slice("lines", start, coalesce(*lengths, lit(min_lines)))["hash"]
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def with_context(position: Column) -> Column:
        start = greatest(position - min_lines + 1, lit(1))
        return struct(
            element_at("lines", position)["hash"].alias("fingerprint"),
            F.slice("lines", start, position + min_lines - start).alias("context"),
            (position - start + 1).alias("at"),
            size("lines").alias("n_filled"),
        )

    positions = array_distinct(
        transform("lines", lambda _, index: find_min_hash_position(index + 1))
    )
    return hashed_docs.select(
        "doc_id", "text_hash", inline(transform(positions, with_context))
    )
