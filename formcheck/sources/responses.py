"""Read the reporting service's response files, each a JSON array of report documents.

The service adds and drops keys and nested tables without notice, so the schema is inferred.
Every row is flattened into cells, a single aggregation over all cells infers the tables, columns
and types, and each table is then written with its inferred columns.

Large responses are split at report boundaries and parsed in parallel. Files may be compressed.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    forall,
    from_json,
    get,
    inline,
    inline_outer,
    is_valid_utf8,
    is_variant_null,
    isnotnull,
    length,
    lit,
    lower,
    ltrim,
    map_entries,
    map_from_entries,
    octet_length,
    parse_json,
    posexplode_outer,
    regexp_count,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from formcheck.functions.names import named
from formcheck.session import many_small_files, setting, run_concurrently
from formcheck.sources.folders import (
    encode_name,
    matching_paths,
    new_run_folder,
    read_metadata,
    write_metadata,
)
from formcheck.sources.json_parts import (
    FILE_COLUMNS,
    split_into_parts,
    read_segments,
    read_small_files,
    materialize,
    estimate_task_count,
)
from formcheck.sources.report_api import (
    ALLOW_DUPLICATE_KEYS_CONF,
    JSON_OBJECT_TYPE,
    load_api_reports,
)
from formcheck.sources.tables import version_number

REPORTS_TABLE = "reports"
# Row lineage: the response file, the report's position in it, and a nested row's array position.
JOIN_KEY_COLUMNS = ("_file_path", "_report_no", "_line_no")
SUMMARY_SCHEMA = (
    "table_name string, column_name string, data_type string, n_rows bigint, n_filled bigint, "
    "total double"
)


def flatten_api_responses(
    spark: SparkSession,
    responses_dir: str,
    warehouse_dir: str | None = None,
    max_columns: int = 10_000,
) -> DataFrame:
    """Flatten response files into typed tables and return a profile of each written column.

    Each top-level key whose object has a ``Data`` array becomes a table with one row per element.
    The 'reports' table has one row per document, with the remaining keys. Nested objects are
    flattened into columns like ``Mode.Text``. A column is 'bigint', 'double', 'boolean' or 'string'
    if all its values are, and otherwise 'json', which stores each value as JSON text. ``total`` sums
    a numeric column, or the lengths of a 'string' column. Siblings of a ``Data`` array are dropped.

    Every run writes a new version of all tables, with malformed files in its ``quarantine``, and
    ``read_flattened_tables`` reads the latest committed version. More than ``max_columns`` columns
    in total indicates that keys contain data, such as IDs, so the run fails and writes no version.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    reports, malformed = read_responses(spark, responses_dir)
    # Each task sorts its rows by table, and the rows are much larger than the compressed reports.
    reports = reports.repartition(
        estimate_task_count(reports, octet_length("report_json")), "pull_id"
    )

    table_name = col("table_name")
    table_key = col("table_key")
    staging_dir = new_run_folder(spark, "response_cells")
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "true"):
        rows = _flatten_reports(reports).withColumn("table_key", xxhash64(table_name))
        rows.write.partitionBy("table_key").parquet(staging_dir)
    rows = spark.read.schema(rows.schema).parquet(staging_dir)
    layout = _infer_layout(rows, max_columns)

    version = max(_list_versions(spark, warehouse_dir), default=-1) + 1
    version_dir = f"{warehouse_dir}/flat_responses/version={version}"

    def write_table(name: str) -> None:
        is_in_table = (table_key == xxhash64(lit(name))) & (table_name == name)
        values = [
            _typed_cell(key, data_type).alias(column_name)
            for key, (column_name, data_type) in layout[name]["columns"].items()
        ]
        join_keys = JOIN_KEY_COLUMNS[:2] if name == REPORTS_TABLE else JOIN_KEY_COLUMNS
        table = rows.filter(is_in_table & col("cells").isNotNull()).select(
            *join_keys, *values
        )
        table.write.parquet(f"{version_dir}/tables/{layout[name]['folder']}")

    malformed.write.parquet(f"{version_dir}/quarantine")
    run_concurrently(spark, write_table, layout)
    write_metadata(spark, f"{version_dir}/layout.json", layout)

    summaries = [
        _profile_table(name, table, layout[name]["columns"])
        for name, table in read_flattened_tables(spark, warehouse_dir).items()
        if layout[name]["columns"]
    ]
    return reduce(
        DataFrame.union, summaries or [spark.createDataFrame([], SUMMARY_SCHEMA)]
    )


def read_flattened_tables(
    spark: SparkSession, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Read the tables from the latest completed ``flatten_api_responses`` run, keyed by name.

    Nested rows join to their report on ``_file_path`` and ``_report_no``. Spark column names are
    case-insensitive, so given the keys ``ID`` and ``Id``, the second is stored as ``Id~2``.
    """
    for version in sorted(_list_versions(spark, warehouse_dir), reverse=True):
        version_dir = f"{warehouse_dir}/flat_responses/version={version}"
        layout = read_metadata(spark, f"{version_dir}/layout.json")
        if layout is not None:
            return {
                name: spark.read.parquet(f"{version_dir}/tables/{table['folder']}")
                for name, table in layout.items()
            }
    return {}


def load_api_response_files(
    spark: SparkSession, responses_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``api_reports`` with the reports in response files and load their declared fields.

    All jobs on pulled reports can then read that warehouse. A report's ``pulled_at`` is its file's
    modification time, and its ``pull_id`` is stable as long as the file is unchanged.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    reports, malformed = read_responses(spark, responses_dir)
    malformed.write.mode("overwrite").parquet(f"{warehouse_dir}/quarantine/responses")
    pulls = reports.select("pull_id", "pulled_at", "report_json")
    pulls.write.mode("overwrite").parquet(f"{warehouse_dir}/api_reports.parquet")
    return load_api_reports(spark, warehouse_dir, warehouse_dir)


def read_responses(
    spark: SparkSession, responses_dir: str, part_bytes: int = 256 << 10
) -> tuple[DataFrame, DataFrame]:
    """Read all files under a directory in one pass and return the reports and the malformed files.

    Reports have ``file_path``, ``report_no`` and the columns of ``api_reports``. A file is malformed
    unless it is one complete UTF-8 JSON array of objects. A malformed file yields no reports, not
    even those before the error. Its ``file_path`` and full ``content`` are returned in one row, or
    in one row per ``segment_no`` if it exceeds ``part_bytes``. Spark does not list zero-byte files.
    """
    text, position = col("text"), col("position")
    exploded_reports = posexplode_outer("documents").alias("position", "report_json")
    small_files = (
        _with_documents(read_small_files(spark, responses_dir, part_bytes))
        .withColumn("content", when(col("documents").isNull(), text.cast("binary")))
        .select(*FILE_COLUMNS, "content", exploded_reports)
    )
    with many_small_files(spark):
        small_files = materialize(small_files, "responses")

    segments = read_segments(spark, responses_dir, part_bytes)
    n_padding = when(col("is_last"), 0).otherwise(1)
    large_files = (
        _with_documents(split_into_parts(segments))
        .withColumn("n_reports", array_size("documents") - n_padding)
        .select(*FILE_COLUMNS, "part_no", "n_reports", exploded_reports)
    )
    large_files = materialize(large_files, "responses")
    file_window = Window.partitionBy("file_id")
    n_reports = col("n_reports")
    parts = large_files.filter(coalesce(position, lit(0)) == 0).select(
        "file_id",
        "part_no",
        (F.sum(n_reports).over(file_window.orderBy("part_no")) - n_reports).alias(
            "first"
        ),
        bool_and(n_reports.isNotNull()).over(file_window).alias("is_whole"),
    )
    parts = materialize(parts, "response_parts")
    large_files = (
        large_files.filter(position < n_reports)
        .join(parts.filter("is_whole"), ["file_id", "part_no"])
        .withColumn("position", (col("first") + position).cast("int"))
    )

    columns = [
        "file_path",
        (position + 1).cast("bigint").alias("report_no"),
        xxhash64("file_id", "position").alias("pull_id"),
        "pulled_at",
        "report_json",
    ]
    reports = (
        small_files.filter(position.isNotNull())
        .select(columns)
        .union(large_files.select(columns))
    )
    malformed = segments.join(parts.filter(~col("is_whole")), "file_id", "left_semi")
    malformed = malformed.select("file_path", "segment_no", "content").union(
        small_files.filter(isnotnull("content")).select("file_path", lit(1), "content")
    )
    return reports, malformed


def _with_documents(df: DataFrame) -> DataFrame:
    """Parse ``text`` into ``documents``; null unless it is one complete JSON array of objects."""
    text, arrays = col("text"), col("lists")
    # from_json ignores trailing text, so append a sentinel that no file can contain. The parser
    # reaches it only if the file holds exactly one value.
    sentinel = sha2(text, 256)
    without_bom = ltrim(text, lit("\ufeff"))
    wrapped = concat(lit("["), without_bom, lit(',["'), sentinel, lit('"]]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    documents = get(arrays, 0)
    is_valid = (
        (get(arrays, 1) == array(sentinel))
        & forall(documents, lambda document: document.startswith("{"))
        & is_valid_utf8(text)
    )
    parsed = df.withColumn(
        "lists", from_json(wrapped, "array<array<string>>", strict_options)
    )
    return parsed.withColumn("documents", when(is_valid, documents))


def _list_versions(spark: SparkSession, warehouse_dir: str) -> list[int]:
    version_dirs = matching_paths(spark, f"{warehouse_dir}/flat_responses/version=*")
    return list(map(version_number, version_dirs))


def _flatten_reports(reports: DataFrame) -> DataFrame:
    """Return the join keys, ``table_name`` and non-null ``cells`` of each report and nested row.

    An empty array yields a row with null cells, so that its table is still discovered.
    """

    def get_lines(entry: Column) -> Column:
        return try_variant_get(entry["value"], "$.Data", f"array<{JSON_OBJECT_TYPE}>")

    def build_table(name: Column, lines: Column, is_nested: bool) -> Column:
        nested = lit(is_nested).alias("nested")
        return struct(name.alias("table_name"), lines.alias("lines"), nested)

    header_fields = map_from_entries(
        F.filter("entries", lambda entry: get_lines(entry).isNull())
    )
    tables = array_append(
        transform(
            "entries", lambda entry: build_table(entry["key"], get_lines(entry), True)
        ),
        build_table(lit(REPORTS_TABLE), array(header_fields), False),
    )
    return (
        reports.withColumn(
            "entries", map_entries(parse_json("report_json").cast(JSON_OBJECT_TYPE))
        )
        .select("file_path", "report_no", inline(tables))
        .filter(col("lines").isNotNull())
        .select("*", posexplode_outer("lines").alias("position", "line"))
        .select(
            "file_path",
            "report_no",
            when(col("nested"), col("position") + 1).cast("bigint"),
            "table_name",
            array_compact(transform(_flatten_fields(col("line")), _leaf_to_cell)),
        )
        .toDF(*JOIN_KEY_COLUMNS, "table_name", "cells")
    )


def _flatten_fields(fields: Column) -> Column:
    """Return an object's entries, flattening nested objects of any depth into dotted keys."""

    def get_children(entry: Column) -> Column:
        return map_entries(try_variant_get(entry["value"], "$", JSON_OBJECT_TYPE))

    def flatten_entry(entry: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            key = concat(entry["key"], lit("."), child["key"])
            return struct(key.alias("key"), child["value"].alias("value"))

        return coalesce(transform(get_children(entry), prefix_key), array(entry))

    # Each step flattens one level. The number of object-valued keys is an upper bound on the depth.
    levels = array_repeat(lit(0), regexp_count(to_json(fields), lit(r'":\{')))
    return aggregate(
        levels,
        map_entries(fields),
        lambda acc, _: flatten(transform(acc, flatten_entry)),
    )


def _leaf_to_cell(leaf: Column) -> Column:
    """Convert a leaf to a struct of its key, narrowest type and text; null for a JSON null."""
    json_type = schema_of_variant(leaf["value"])
    data_type = (
        when(json_type.isin("BIGINT", "DOUBLE", "BOOLEAN", "STRING"), lower(json_type))
        .when(json_type.startswith("DECIMAL"), "double")
        .otherwise("json")
    )
    text = leaf["value"].cast("string")
    cell = struct(
        leaf["key"].alias("key"), data_type.alias("data_type"), text.alias("text")
    )
    return when(~is_variant_null(leaf["value"]), cell)


def _infer_layout(rows: DataFrame, max_columns: int) -> dict[str, dict]:
    """Infer each table's ``folder`` and ``columns``, which maps JSON keys to (column name, type)."""
    types = sort_array(collect_set("data_type"))
    common_type = (
        when(size(types) == 1, types[0])
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("json")
    )
    # With many groups, collect_set falls back to sorting its entire input, so deduplicate first.
    inferred_columns = (
        rows.select("table_name", inline_outer("cells"))
        .select("table_name", "key", "data_type")
        .distinct()
        .groupBy("table_name", "key")
        .agg(common_type)
        .take(max_columns + 1)
    )
    if len(inferred_columns) > max_columns:
        raise ValueError(
            f"The reports have over {max_columns} columns, so nothing was written."
        )
    schemas = defaultdict(dict)
    for table, key, data_type in inferred_columns:
        schemas[table] |= {} if key is None else {key: data_type}

    layout = {}
    folders = _disambiguate_names(encode_name(table)[:200] for table in sorted(schemas))
    for table, folder in zip(sorted(schemas), folders):
        keys = sorted(schemas[table])
        names = _disambiguate_names([*JOIN_KEY_COLUMNS, *keys])[len(JOIN_KEY_COLUMNS) :]
        columns = {key: (name, schemas[table][key]) for key, name in zip(keys, names)}
        layout[table] = {"folder": folder, "columns": columns}
    return layout


def _disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append ~2, ~3 and so on to names that collide case-insensitively with an earlier name."""
    used = {}
    for name in names:
        candidates = (f"{name}~{n}" if n > 1 else name for n in count(1))
        unique_name = next(c for c in candidates if c.upper().casefold() not in used)
        used[unique_name.upper().casefold()] = unique_name
    return list(used.values())


def _typed_cell(key: str, data_type: str) -> Column:
    """Return a row's typed value for a key, taking the first if literal and flattened "a.b" collide."""
    cell = get("cells", (array_position("cells.key", key) - 1).cast("int"))
    if data_type != "json":
        return cell["text"].cast(data_type)
    quoted_text = to_json(cell["text"].cast("variant"))
    return when(cell["data_type"] == "string", quoted_text).otherwise(cell["text"])


def _profile_table(
    name: str, table: DataFrame, columns: dict[str, tuple[str, str]]
) -> DataFrame:
    column_stats = []
    for key, (column_name, data_type) in columns.items():
        value = named(column_name)
        measures = {
            "bigint": value.cast("decimal(38)"),
            "double": value,
            "string": length(value),
        }
        column_stats.append(
            struct(
                lit(name).alias("table_name"),
                lit(key).alias("column_name"),
                lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count(value).alias("n_filled"),
                F.sum(measures.get(data_type, lit(None))).cast("double").alias("total"),
            )
        )
    return table.agg(array(*column_stats).alias("figures")).select(inline("figures"))
