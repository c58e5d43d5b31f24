"""Split large JSON arrays of objects into parts that can be parsed in parallel.

Spark's JSON source parses an entire array in one task. This module reads the file as text delimited
by opening braces, so Spark can split it into blocks regardless of line breaks, and merges adjacent
fragments into segments. It is not yet known whether a segment starts inside a string, so its braces
are counted for both cases. Prefix sums over the counts then locate its first top-level object.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from formcheck.session import many_small_files
from formcheck.sources.folders import file_id, file_modified_time, new_run_folder

FILE_COLUMNS = ["file_path", "file_id", "pulled_at"]
SEGMENT_SCHEMA = (
    "file_path string, file_id bigint, pulled_at timestamp_ntz, file_size bigint, block bigint, "
    "position bigint, n_bytes bigint, n_quotes bigint, braces array<array<bigint>>, content binary"
)
# Target maximum JSON input per task, and the minimum that justifies a separate task.
TARGET_TASK_BYTES = 16 << 20
MIN_TASK_BYTES = 1 << 20


def read_small_files(spark: SparkSession, input_dir: str, part_bytes: int) -> DataFrame:
    """Recursively read files of at most ``part_bytes``, one row per file with its full ``text``."""
    return _read(spark, input_dir, wholetext=True).filter(
        col("file_size") <= part_bytes
    )


def read_segments(spark: SparkSession, input_dir: str, part_bytes: int) -> DataFrame:
    """Read files larger than ``part_bytes`` as numbered ``content`` segments of about that size.

    ``cut`` is the split point: the offset of the first top-level object starting in the segment, or
    null. ``n_cuts`` is the running count of split points in the file, and ``all_cuts`` is the total.
    """
    staging_dir = new_run_folder(spark, "segments")
    fragments = _read(spark, input_dir, lineSep="{").filter(
        col("file_size") > part_bytes
    )
    with many_small_files(spark):
        # Cap rows per file to bound batch size: a reader loads thousands of a file's rows at once.
        writer = _build_segments(fragments, part_bytes).write
        writer.option(
            "maxRecordsPerFile", max(1, TARGET_TASK_BYTES // part_bytes)
        ).parquet(staging_dir)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(staging_dir)

    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block", "position")

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(ordered_window) - count

    join_keys = ["file_id", "block", "position"]
    depth_delta, min_depth, min_depth_offset = (col("braces")[n] for n in range(3))
    segment_index = (
        segments.withColumn(
            "in_string", (sum_preceding(col("n_quotes")) % 2).cast("int")
        )
        .withColumn("braces", get("braces", "in_string"))
        .withColumn(
            "cut", when(sum_preceding(depth_delta) + min_depth == 0, min_depth_offset)
        )
        .select(
            *join_keys,
            "cut",
            F.count("cut").over(ordered_window).alias("n_cuts"),
            F.count("cut").over(file_window).alias("all_cuts"),
            row_number().over(ordered_window).alias("segment_no"),
            F.count("*").over(file_window).alias("n_segments"),
            (col("file_size") - F.sum("n_bytes").over(file_window)).alias("n_unread"),
        )
    )

    # Restore any BOM or trailing "{" dropped by the reader; only the file size reveals the loss.
    segment_no = col("segment_no")
    n_unread = col("n_unread")
    bom = (
        when((segment_no == 1) & n_unread.isin(3, 4), "\ufeff")
        .otherwise("")
        .cast("binary")
    )
    is_last = segment_no == col("n_segments")
    trailing_brace = (
        when(is_last & n_unread.isin(1, 4), "{").otherwise("").cast("binary")
    )
    return segments.join(
        materialize(segment_index, "segment_places"), join_keys
    ).select(
        *FILE_COLUMNS,
        "segment_no",
        "n_bytes",
        (col("cut") + length(bom)).cast("int").alias("cut"),
        "n_cuts",
        "all_cuts",
        concat(bom, "content", trailing_brace).alias("content"),
    )


def split_into_parts(segments: DataFrame) -> DataFrame:
    """Return the ``text`` between consecutive split points as standalone JSON arrays.

    A file is valid if all its parts are. Unless ``is_last`` is true, an empty sentinel object is
    appended to the part so that parsing also validates its trailing comma.
    """
    content = col("content")
    split_offset = col("cut")
    n_splits = col("n_cuts")

    def make_fragment(part_no: Column, text: Column) -> Column:
        return struct(part_no.alias("part_no"), text.cast("string").alias("piece"))

    head = substr(content, lit(1), split_offset)
    tail = substr(content, split_offset + 1)
    split_fragments = array(
        make_fragment(n_splits - 1, head), make_fragment(n_splits, tail)
    )
    fragments = when(
        split_offset.isNull(), array(make_fragment(n_splits, content))
    ).otherwise(split_fragments)
    sorted_fragments = sort_array(collect_list(struct("segment_no", "piece")))
    is_last = col("part_no") == col("all_cuts")
    prefix = when(col("part_no") > 0, "[")
    suffix = when(~is_last, "{}]")
    return (
        segments.select(*FILE_COLUMNS, "all_cuts", "segment_no", inline(fragments))
        .repartition(
            estimate_task_count(segments, col("n_bytes")), "file_id", "part_no"
        )
        .groupBy(*FILE_COLUMNS, "all_cuts", "part_no")
        .agg(sorted_fragments["piece"].alias("pieces"))
        .select(
            *FILE_COLUMNS,
            "part_no",
            is_last.alias("is_last"),
            concat_ws("", prefix, "pieces", suffix).alias("text"),
        )
    )


def estimate_task_count(df: DataFrame, n_bytes: Column) -> int:
    """Estimate the number of tasks needed from the uncompressed size of the data."""
    (total_bytes,) = df.agg(F.sum(n_bytes)).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (total_bytes or 0) // TARGET_TASK_BYTES + min(
        n_cores, (total_bytes or 0) // MIN_TASK_BYTES + 1
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Stage a DataFrame as Parquet and read it back, so it is computed once and has size statistics."""
    staging_dir = new_run_folder(df.sparkSession, prefix)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def _read(spark: SparkSession, input_dir: str, **options: bool | str) -> DataFrame:
    return spark.read.text(input_dir, recursiveFileLookup=True, **options).select(
        "_metadata.file_path",
        file_id().alias("file_id"),
        file_modified_time().alias("pulled_at"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
    )


def _build_segments(fragments: DataFrame, part_bytes: int) -> DataFrame:
    """Merge each block's fragments into segments and count their quotes and braces.

    ``braces`` has two entries, assuming the segment starts outside and inside a string respectively.
    Each holds the net change in nesting depth, the minimum depth at which an object opens, and the
    offset of the first object at that depth.
    """

    def scan_delimiters(content: bytes) -> tuple[int, list[list[int]]]:
        data = np.frombuffer(
            content.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        quote_offsets = np.flatnonzero(data == ord('"'))
        brace_offsets = np.flatnonzero((data == ord("{")) | (data == ord("}")))
        is_quoted = np.searchsorted(quote_offsets, brace_offsets) % 2
        brace_stats = []
        for offsets in (brace_offsets[is_quoted == 0], brace_offsets[is_quoted == 1]):
            is_opening = data[offsets] == ord("{")
            depth_deltas = np.where(is_opening, 1, -1)
            depths = (np.cumsum(depth_deltas) - 1)[is_opening]
            min_depth_and_offset = (
                (depths.min(), offsets[is_opening][depths.argmin()])
                if len(depths)
                else (None, None)
            )
            brace_stats.append([depth_deltas.sum(), *min_depth_and_offset])
        return len(quote_offsets), brace_stats

    def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_file_id = None
        for batch in batches:
            texts = batch["text"].to_numpy(zero_copy_only=False)
            file_ids = batch["file_id"].to_numpy()
            blocks = batch["block"].to_numpy()
            buckets = (
                np.cumsum(np.fromiter(map(len, texts), np.int64) + 1) // part_bytes
            )
            is_boundary = (
                (file_ids[1:] != file_ids[:-1])
                | (np.diff(blocks) != 0)
                | (np.diff(buckets) != 0)
            )
            starts = [0, *(np.flatnonzero(is_boundary) + 1)]
            contents = []
            for start, stop in zip(starts, [*starts[1:], len(texts)]):
                is_file_start = blocks[start] == 0 and file_ids[start] != prev_file_id
                contents.append(
                    (b"" if is_file_start else b"{") + b"{".join(texts[start:stop])
                )
                prev_file_id = file_ids[start] if blocks[start] == 0 else None
            n_quotes, brace_stats = zip(*map(scan_delimiters, contents))
            yield (
                batch.drop_columns("text")
                .take(starts)
                .append_column("n_bytes", pa.array(map(len, contents), pa.int64()))
                .append_column("n_quotes", pa.array(n_quotes, pa.int64()))
                .append_column(
                    "braces", pa.array(brace_stats, pa.list_(pa.list_(pa.int64())))
                )
                .append_column("content", pa.array(contents, pa.binary()))
            )

    position = monotonically_increasing_id().alias("position")
    fragments = fragments.select(
        *FILE_COLUMNS, "file_size", "block", position, col("text").cast("binary")
    )
    return fragments.mapInArrow(merge_fragments, SEGMENT_SCHEMA)
