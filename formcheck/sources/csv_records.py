"""Schemaless CSV reader that preserves every record and its position within its file.

Spark's CSV source requires one schema for all files, skips blank records, provides no record
numbers, and cannot split files in multiline mode. This module instead reads files as text lines,
which Spark splits into blocks. A line starts a record if an even number of quotes precedes it in
the file. Quotes and records are counted per block, so large files are numbered in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from formcheck.sources.folders import ensure_checkpoint_dir, escape_glob, file_id

# RFC 4180 cell and record syntax. Quotes must either enclose a cell or be escaped by doubling.
CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"^(?:{CELL_PATTERN})(?:,(?:{CELL_PATTERN}))*+\r?\z"
RECORDS_SCHEMA = "file_id bigint, path string, record_no bigint, cells array<string>"


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read CSV files into one row per record: ``file_id``, ``path``, ``record_no`` and ``cells``.

    For directories, only files matching ``pattern`` are read. Records are numbered from 0 and
    terminated by LF or CRLF. An unquoted empty cell is null, while "" is an empty string.
    A stray or unclosed quote fails the job with the file path in the error, since subsequent
    record boundaries would be ambiguous.
    """
    if not paths:
        return spark.createDataFrame([], RECORDS_SCHEMA)
    ensure_checkpoint_dir(spark)
    line = col("value")
    block_keys = ["file_id", "block"]
    lines = spark.read.text(
        list(map(escape_glob, paths)), lineSep="\n", pathGlobFilter=pattern
    )
    lines = lines.select(
        file_id().alias("file_id"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        regexp_count(line, lit('"')).alias("n_quotes"),
        line,
    )

    # It is not yet known whether a block starts inside quotes, so count lines for both quote
    # parities. Only the first line of each block keeps the path in the checkpoint.
    n_quotes = col("n_quotes")
    is_odd = col("is_odd")
    lines = (
        lines.withColumn("position", monotonically_increasing_id())
        .withColumn("is_odd", _sum_preceding(n_quotes, block_keys, "position") % 2)
        .withColumn("odd_before", _sum_preceding(is_odd, block_keys, "position"))
        .withColumn("even_before", _sum_preceding(1 - is_odd, block_keys, "position"))
        .withColumn("path", when(col("even_before") == 0, col("path")))
        .checkpoint()
    )
    starts_in_quotes = col("begins_inside") == 1
    n_records = when(starts_in_quotes, col("n_odd")).otherwise(col("n_even"))
    blocks = (
        lines.groupBy(block_keys)
        .agg(
            F.max("path").alias("path"),
            F.sum(n_quotes).alias("n_quotes"),
            F.sum(is_odd).alias("n_odd"),
            F.sum(1 - is_odd).alias("n_even"),
        )
        .withColumn("begins_inside", _sum_preceding(n_quotes, ["file_id"], "block") % 2)
        .select(
            *block_keys,
            "path",
            "begins_inside",
            _sum_preceding(n_records, ["file_id"], "block").alias("records_before"),
            (F.sum(n_quotes).over(Window.partitionBy("file_id")) % 2 == 0).alias(
                "is_closed"
            ),
        )
    )

    # Validate each line independently by adding the quotes needed to make it a complete record.
    is_continuation = ((col("begins_inside") + is_odd) % 2).cast("int")
    quote = lit('"')
    ends_in_quotes = (is_continuation + n_quotes) % 2
    padded_line = concat(
        repeat(quote, is_continuation), line, repeat(quote, ends_in_quotes)
    )
    parse_error = raise_error(concat(lit("A stray or unclosed quote in "), "path"))
    record_offset = when(starts_in_quotes, col("odd_before")).otherwise(
        col("even_before")
    )
    record_no = when(
        col("is_closed") & padded_line.rlike(RECORD_PATTERN),
        col("records_before") + record_offset - is_continuation,
    )
    sorted_lines = sort_array(collect_list(struct("block", "position", line)))
    return (
        lines.drop("path")
        .join(blocks, block_keys)
        .groupBy("file_id", record_no.otherwise(parse_error).alias("record_no"))
        .agg(
            F.min("path").alias("path"),
            array_join(sorted_lines["value"], "\n").alias("record"),
        )
        .select(
            "file_id", "path", "record_no", _split_cells(col("record")).alias("cells")
        )
    )


def _sum_preceding(value: Column, keys: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).when(cell != "", cell)

    comma_terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    return transform(
        regexp_extract_all(comma_terminated, lit(f"({CELL_PATTERN}),")), unquote
    )
