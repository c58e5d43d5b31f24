"""File exchange with external systems: outbound registry extracts and inbound CSV exports."""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from formcheck.operators.uploads import filter_by_names
from formcheck.session import run_concurrently
from formcheck.sources.csv_records import read_csv_records
from formcheck.sources.folders import CSV_READ_OPTIONS, escape_glob, new_run_folder
from formcheck.sources.forms import ISSUE_YEARS, SEASON_END
from formcheck.sources.workbooks import get_cell_by_name

UNSAFE_PATH_CHARS = r"[/:\\\x00-\x1F]"

ISSUE_COLUMNS = {
    "issue_id": "bigint",
    "reporter": "string",
    "issue_check_id": "string",
    "form_name": "string",
    "mode_label": "string",
    "type_of_service": "string",
    "description": "string",
    "comment_history": "string",
}


def export_record_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tables: int = 1_000,
) -> DataFrame:
    """Write the registry extracts as gzipped JSON Lines and return the written records.

    Each extract overwrites only its own partition, ``<base>__<table>/dt=<date>/ts=<time>``. Null
    array elements are filled because the downstream warehouse rejects them. Slashes, colons and
    control characters in a name are percent-encoded in the path.

    More than ``max_tables`` registry tables suggests a corrupt extract, so nothing is written.
    """
    output_dir = output_dir or new_run_folder(spark, "export_record_extracts")
    extracts = spark.read.parquet(f"{data_dir}/extract_records.parquet")

    fields = [
        fill_array_nulls(col("record_fields")[field.name], field.dataType).alias(
            field.name
        )
        for field in extracts.schema["record_fields"].dataType
    ]
    table_suffix = replace(
        translate(lower("source_table"), " -", "__"), lit("+"), lit("and")
    )
    records = extracts.select(
        concat("base_name", lit("__"), table_suffix).alias("registry_table"),
        "record_id",
        *fields,
        col("extracted_at").cast("date").cast("string").alias("dt"),
        translate(col("extracted_at").cast("string"), " ", "T").alias("ts"),
    )

    ts_ranges = (
        records.groupBy("registry_table")
        .agg(F.min("ts"), F.max("ts"))
        .take(max_tables + 1)
    )
    if not ts_ranges:
        raise ValueError("The extract is empty, so nothing was saved.")
    if len(ts_ranges) > max_tables:
        raise ValueError(
            f"The extract has over {max_tables} tables, so nothing was saved."
        )

    # The top-level directories are not key=value partitions, so each table needs a separate write.
    # Staging by table lets each write read only its own partition.
    staging_dir = new_run_folder(spark, "extracts")
    records.write.partitionBy("registry_table").parquet(staging_dir)
    staged = spark.read.schema(records.schema).parquet(staging_dir)

    def export_table(ts_range: tuple[str, str, str]) -> DataFrame:
        table_name, min_ts, max_ts = ts_range
        dir_name = re.sub(
            UNSAFE_PATH_CHARS, lambda match: f"%{ord(match[0]):02X}", table_name
        )
        table_records = staged.filter(col("registry_table") == table_name).drop(
            "registry_table"
        )
        (
            table_records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "ts")
            .json(
                f"{output_dir}/{dir_name}", compression="gzip", ignoreNullFields=False
            )
        )
        exported = spark.read.schema(table_records.schema).json(
            f"{output_dir}/{escape_glob(dir_name)}"
        )
        exported = exported.filter(col("ts").between(min_ts, max_ts))
        return exported.withColumn("registry_table", lit(table_name))

    # The output also holds earlier extracts. The timestamp range prunes partitions, and filtering
    # on the extract key then selects exactly this run's extracts.
    extract_key = concat("registry_table", lit("/"), "ts").alias("extract")
    exported = reduce(
        DataFrame.unionByName, run_concurrently(spark, export_table, ts_ranges)
    )
    return filter_by_names(
        exported.select("*", extract_key),
        "extract",
        staged.select(extract_key).distinct(),
    ).select(
        concat("registry_table", lit("/dt="), "dt").alias("folder"),
        col("ts").cast("timestamp_ntz").alias("extracted_at"),
        "record_id",
        "organization",
        "modes",
        "route_numbers",
        "fare_levels",
        "contact.desk",
        "contact.languages",
        "contact.extensions",
    )


def fill_array_nulls(column: Column, data_type: DataType) -> Column:
    """Fill null array elements with -1 or '', recursing into structs. All-null arrays become []."""
    if isinstance(data_type, StructType):
        fields = [
            fill_array_nulls(column[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(column.isNotNull(), struct(*fields))
    if not isinstance(data_type, ArrayType):
        return column
    if not isinstance(data_type.elementType, NumericType | StringType):
        raise TypeError(
            f"Null elements of {data_type.simpleString()} have no stand-in."
        )
    fill_value = lit(-1 if isinstance(data_type.elementType, NumericType) else "")
    filled = transform(column, lambda element: coalesce(element, fill_value))
    return when(exists(column, isnotnull), filled).otherwise(array_compact(column))


def load_issue_exports(
    spark: SparkSession,
    exports_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = ISSUE_YEARS,
) -> DataFrame:
    """Union the regulator's yearly exports into the ``issue_log`` table and return counts per year.

    Each year's CSV files are read from ``<exports_dir>/<year>`` and have a title line above the
    header. All files must have the same columns, in any order.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    exports = run_concurrently(
        spark, lambda year: _read_export(spark, exports_dir, year), years
    )
    issues = reduce(DataFrame.unionByName, exports)
    table_path = f"{warehouse_dir}/issue_log.parquet"
    issues.write.mode("overwrite").parquet(table_path)

    return (
        spark.read.schema(issues.schema)
        .parquet(table_path)
        .groupBy("report_year")
        .agg(
            count("*").alias("n_issues"),
            count("issue_check_id").alias("n_with_check"),
            F.sum(length("description")).alias("description_chars"),
            F.sum(length("comment_history")).alias("comment_chars"),
        )
        .fillna(0)
    )


def _read_export(spark: SparkSession, exports_dir: str, year: int) -> DataFrame:
    """Read and validate one year's issues, joining each record to its file's header."""
    records = read_csv_records(spark, [f"{exports_dir}/{year}"]).checkpoint()
    column_names = transform(
        "cells",
        lambda header: lower(regexp_replace(trim(concat_ws("", header)), r"\W+", "_")),
    )
    record_no = col("record_no")
    n_cells = size("cells")
    is_header = record_no == 1
    is_issue = (record_no > 1) & ((n_cells > 1) | isnotnull(get("cells", 0)))

    has_wrong_columns = is_header & (
        sort_array(column_names) != lit(sorted(ISSUE_COLUMNS))
    )
    has_wrong_cell_count = is_issue & (n_cells != len(ISSUE_COLUMNS))
    n_files, invalid_header, invalid_record = records.agg(
        count_if(is_header),
        F.min(when(has_wrong_columns, struct(column_names, "path"))),
        F.min(when(has_wrong_cell_count, struct(record_no, "path", n_cells))),
    ).first()
    if not n_files:
        raise ValueError(f"No file in {exports_dir}/{year} has a header line.")
    if invalid_header:
        raise ValueError(
            "The export of {} has the columns {} in {}.".format(year, *invalid_header)
        )
    if invalid_record:
        raise ValueError("Record {} of {} has {} cells.".format(*invalid_record))

    typed_columns = [
        get_cell_by_name(lit(c)).cast(data_type).alias(c)
        for c, data_type in ISSUE_COLUMNS.items()
    ]
    return (
        records.filter(is_issue)
        .join(
            records.filter(is_header).select("file_id", column_names.alias("columns")),
            "file_id",
        )
        .select(lit(year).cast("bigint").alias("report_year"), *typed_columns)
    )


def load_allow_list(
    spark: SparkSession,
    csv_path: str,
    warehouse_dir: str | None = None,
    upload_date: date = SEASON_END,
) -> DataFrame:
    """Overwrite the ``organizations`` table from a CSV file with a single Organization column.

    Names are stored as is, including leading and trailing spaces. Blank lines are dropped.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    organizations = (
        spark.read.schema("organization string")
        .options(**CSV_READ_OPTIONS, enforceSchema=False)
        .csv(csv_path)
        .filter(trim("organization") != "")
        .withColumn("date_uploaded", lit(upload_date))
    )
    table_path = f"{warehouse_dir}/organizations.parquet"
    organizations.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(organizations.schema).parquet(table_path)
