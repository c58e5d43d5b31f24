"""Read and validate the workbooks in the landing folders.

Workbooks land as two tables. ``landed_sheets`` has one row per worksheet with its folder, file name
and raw headings, and ``landed_rows`` has one array of text cells per worksheet row. Headings come
in any order, so declared column positions are resolved once per worksheet and joined to its rows.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    rank,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import CLOSED_YEAR, FORMS, OPEN_YEAR, SHEETS, Sheet

LANDED_SHEETS_SCHEMA = (
    "sheet_id bigint, folder string, file_name string, sheet_name string, "
    "headings array<string>, landed_at timestamp_ntz"
)
LANDED_ROWS_SCHEMA = "sheet_id bigint, row_no bigint, cells array<string>"

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required cell format for each data type. A cast alone would also accept ' 12', '1e3' or 'NaN'.
CELL_PATTERNS = {
    "bigint": r"^-?[0-9]{1,18}\z",
    "double": r"^-?[0-9]{1,18}(\.[0-9]+)?\z",
    "timestamp_ntz": rf"^(?!0000){ISO_DATE}\z",
}


def sanitize_column_name(heading: Column, number_sign: str = "num") -> Column:
    """Replace space, '/' and '.' with '_' and '#' with ``number_sign``; strip other symbols."""
    replaced = replace(translate(heading, " /.", "___"), lit("#"), lit(number_sign))
    return regexp_replace(replaced, r"[^\p{L}\p{Nd}_]", "")


def sheet_columns(number_sign: str = "num") -> Column:
    """Convert a worksheet's headings to sanitized, lowercase column names, preserving order."""
    return transform(
        "headings", lambda heading: lower(sanitize_column_name(heading, number_sign))
    )


def get_cell_by_name(column_name: Column) -> Column:
    """Return the cell for the first matching name in ``columns``, or null if there is no match."""
    return get("cells", (array_position("columns", column_name) - 1).cast("int"))


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null if its text is invalid for that type."""
    if data_type == "string":
        return cell
    return when(cell.rlike(CELL_PATTERNS[data_type]), cell.try_cast(data_type))


def dated_workbooks(sheets_df: DataFrame, prefix: str) -> DataFrame:
    """Select worksheets from files named ``<prefix>_<valid date>.xlsx`` and add ``file_date``."""
    date_str = regexp_extract(
        "file_name", rf"^{re.escape(prefix)}_({ISO_DATE})\.xlsx\z", 1
    )
    dated_df = sheets_df.withColumn(
        "file_date", try_cast_cell(date_str, "timestamp_ntz").cast("date")
    )
    return dated_df.filter(col("file_date").isNotNull())


def newest_workbooks(sheets_df: DataFrame, prefix: str) -> DataFrame:
    """Return the worksheets of each folder's latest file, by file name date, not arrival time."""
    # Spark also applies the rank filter before the shuffle, pruning older files before the window.
    window_spec = Window.partitionBy("folder").orderBy(desc("file_date"))
    ranked_df = dated_workbooks(sheets_df, prefix).withColumn(
        "age", rank().over(window_spec)
    )
    return ranked_df.filter(col("age") == 1).drop("age")


def with_column_positions(
    sheets_df: DataFrame, rows_df: DataFrame, declared_sheets: Iterable[Sheet]
) -> DataFrame:
    """Return the non-blank rows of the declared worksheets with their column ``positions``.

    Each position is the index in ``cells`` of the column's first matching heading, or -1 if absent.
    """
    columns_by_sheet = {
        sheet.name: lit(list(sheet.columns)) for sheet in declared_sheets
    }
    sheet_name = col("sheet_name")
    expected_columns = coalesce(
        *[
            when(sheet_name == name, columns)
            for name, columns in columns_by_sheet.items()
        ]
    )
    # Pass the headings as an argument; inside the lambda they would be sanitized again for every
    # column.
    positions = zip_with(
        array_repeat(sheet_columns(), size(expected_columns)),
        expected_columns,
        lambda actual_columns, name: (array_position(actual_columns, name) - 1).cast(
            "int"
        ),
    )
    layouts_df = sheets_df.filter(sheet_name.isin(*columns_by_sheet)).withColumn(
        "positions", positions
    )
    return rows_df.filter(exists("cells", isnotnull)).join(
        layouts_df.drop("headings"), "sheet_id"
    )


def _declared_cells(sheet: Sheet) -> dict[str, Column]:
    return {
        name: get("cells", get("positions", i)) for i, name in enumerate(sheet.columns)
    }


def typed_columns(sheet: Sheet) -> list[Column]:
    """Cast the declared columns at ``positions``. Blank, missing and invalid cells become null."""
    cells = _declared_cells(sheet)
    return [
        try_cast_cell(cell, sheet.columns[name]).alias(name)
        for name, cell in cells.items()
    ]


def cast_failures(sheet: Sheet, typed_row: Column) -> Column:
    """Return an array of failed casts: non-null cells that are null in the ``typed_row`` struct.

    Requires the ``positions`` column added by ``with_column_positions``.
    """
    failures = [
        when(
            cell.isNotNull() & typed_row[name].isNull(),
            struct(
                lit(name).alias("column_name"),
                lit(sheet.columns[name].removesuffix("_ntz")).alias("declared_type"),
                cell.alias("cell_text"),
            ),
        )
        for name, cell in _declared_cells(sheet).items()
        if sheet.columns[name] != "string"
    ]
    return array_compact(array(*failures))


def latest_file_per_form(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Find the latest workbook per folder and form, and count files, including drafts and copies.

    Any file whose name contains the form's prefix is a candidate, dated by the first date in it.
    """
    return latest_files(spark.read.parquet(f"{data_dir}/landed_sheets.parquet"), year)


def latest_files(sheets_df: DataFrame, year: int) -> DataFrame:
    """Return the candidate and undated file counts and the latest file per ``folder`` and form."""
    forms = [
        struct(
            lit(name).alias("form"),
            lit(form.file_prefix.format(year=year)).alias("prefix"),
        )
        for name, form in FORMS.items()
    ]
    file_date = try_cast_cell(
        regexp_extract("file_name", ISO_DATE, 0), "timestamp_ntz"
    ).cast("date")
    path = concat("folder", lit("/"), "prefix", lit("_"), "latest_date", lit(".xlsx"))
    return (
        sheets_df.select("folder", "file_name")
        .distinct()
        .select(
            "folder", "file_name", file_date.alias("file_date"), inline(array(*forms))
        )
        .filter(col("file_name").contains(col("prefix")))
        .groupBy("folder", "form", "prefix")
        .agg(
            count("*").alias("n_files"),
            count_if(col("file_date").isNull()).alias("n_undated"),
            F.max("file_date").alias("latest_date"),
        )
        .select(
            "folder",
            "form",
            "n_files",
            "n_undated",
            "latest_date",
            path.alias("latest_file"),
        )
    )


def sanitize_sheet_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map headings and sheet names to safe column and table names, and flag collisions."""
    sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    # translate drops the characters that have no replacement.
    table_suffix = lower(translate("sheet_name", " /.-()", "___"))
    matching_columns = F.filter(
        "columns", lambda column: column == lower("column_name")
    )
    return (
        sheets_df.withColumns(
            {"table_suffix": table_suffix, "columns": sheet_columns()}
        )
        .select("*", posexplode("headings").alias("position", "heading"))
        .withColumn("column_name", sanitize_column_name(col("heading")))
        .select(
            "sheet_id",
            (col("position") + 1).cast("bigint").alias("heading_no"),
            "heading",
            "column_name",
            "table_suffix",
            (size(matching_columns) > 1).alias("collides"),
        )
    )


def sheet_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, unexpected and duplicate columns of each worksheet before it is loaded."""
    sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    columns_by_sheet = map_from_arrays(
        lit(list(SHEETS)), lit([list(sheet.columns) for sheet in SHEETS.values()])
    )
    is_declared = array_contains("declared", col("column_name"))
    n_headings = size(F.filter("found", lambda column: column == col("column_name")))
    problem = (
        when(~is_declared, "unexpected")
        .when(n_headings == 0, "missing")
        .when(n_headings > 1, "repeated")
    )
    return (
        sheets_df.filter(col("sheet_name").isin(*SHEETS))
        .withColumns(
            {"declared": columns_by_sheet[col("sheet_name")], "found": sheet_columns()}
        )
        .withColumn("column_name", explode(array_union("declared", "found")))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            "sheet_id", "column_name", "folder", "file_name", "sheet_name", "problem"
        )
    )


def sheet_schema_drift(
    spark: SparkSession,
    data_dir: str,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
) -> DataFrame:
    """List the columns added or dropped between last year's RR-20 workbook and the latest one."""
    sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    prefix = FORMS["RR-20"].file_prefix
    latest_df = newest_workbooks(sheets_df, prefix.format(year=this_year)).drop(
        "file_date"
    )
    last_year_df = sheets_df.filter(
        col("file_name") == f"{prefix.format(year=last_year)}.xlsx"
    )

    # explode_outer preserves worksheets without headings, with a null column name.
    columns_df = (
        latest_df.withColumn("is_new", lit(True))
        .unionByName(last_year_df.withColumn("is_new", lit(False)))
        .withColumn("column_name", explode_outer(sheet_columns()))
        .groupBy("folder", "sheet_name", "column_name")
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
    )
    sheet_window = Window.partitionBy("folder", "sheet_name")
    sheet_in_both = bool_or("in_new").over(sheet_window) & bool_or("in_old").over(
        sheet_window
    )
    return (
        columns_df.withColumn(
            "comparable", sheet_in_both & col("column_name").isNotNull()
        )
        .filter(col("comparable") & (col("in_new") != col("in_old")))
        .withColumn("drift", when(col("in_new"), "added").otherwise("dropped"))
        .select("folder", "sheet_name", "column_name", "drift")
    )


def cell_cast_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List landed cells that fail to cast to their declared type, and quarantine their raw rows."""
    output_dir = output_dir or new_run_folder(spark, "cell_cast_failures")
    sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    rows_df = spark.read.parquet(f"{data_dir}/landed_rows.parquet")

    failures = [
        when(
            col("sheet_name") == name,
            cast_failures(sheet, struct(*typed_columns(sheet))),
        )
        for name, sheet in SHEETS.items()
    ]
    quarantine_df = (
        with_column_positions(sheets_df, rows_df, SHEETS.values())
        .withColumn("misfits", coalesce(*failures))
        .filter(size("misfits") > 0)
        .select(
            "folder",
            "file_name",
            "sheet_name",
            "sheet_id",
            "row_no",
            "cells",
            "misfits",
        )
    )
    quarantine_path = f"{output_dir}/quarantine/landed_rows"
    quarantine_df.write.mode("overwrite").parquet(quarantine_path)
    return (
        spark.read.schema(quarantine_df.schema)
        .parquet(quarantine_path)
        .select("sheet_id", "row_no", inline("misfits"))
    )


def landing_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = OPEN_YEAR,
) -> DataFrame:
    """Report which landed worksheets and rows are ingested or skipped, and why.

    Rows of an ingested sheet are counted as blank, unlisted (organization not on the allow-list),
    not submitting (organization missing from the form's roster sheet) or accepted. The list of
    skipped worksheets is written to CSV.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "landing_audit")
    landed_sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    rows_df = spark.read.parquet(f"{data_dir}/landed_rows.parquet")
    organizations_df = spark.read.parquet(f"{data_dir}/organizations.parquet")

    sheet_name = col("sheet_name")
    dated_df = reduce(
        DataFrame.unionByName,
        [
            dated_workbooks(
                landed_sheets_df, form.file_prefix.format(year=year)
            ).select(
                "sheet_id",
                struct("folder", lit(name).alias("form")).alias("series"),
                "file_date",
                sheet_name.isin([sheet.name for sheet in form.sheets]).alias(
                    "is_declared"
                ),
                (sheet_name == form.roster.name).alias("is_roster"),
            )
            for name, form in FORMS.items()
        ],
    )
    latest_df = dated_df.groupBy(col("series").alias("own")).agg(
        F.max("file_date").alias("newest")
    )
    dated_df = dated_df.join(latest_df, col("series").eqNullSafe(col("own")))
    closed_year_file = f"{FORMS['RR-20'].file_prefix.format(year=year - 1)}.xlsx"
    outcome = (
        when(col("file_name") == closed_year_file, "closed_year")
        .when(col("series").isNull(), "unknown_file")
        .when(col("file_date") < col("newest"), "superseded")
        .when(~col("is_declared"), "undeclared_sheet")
        .otherwise("taken")
    )
    audit_columns = ["sheet_id", "folder", "file_name", "sheet_name", "form", "outcome"]
    sheets_df = (
        landed_sheets_df.join(dated_df, "sheet_id", "left")
        .withColumns({"form": col("series.form"), "outcome": outcome})
        .select(*audit_columns, "is_roster", "headings")
        .checkpoint()
    )
    is_ingested = col("outcome") == "taken"
    (
        sheets_df.filter(~is_ingested)
        .select(audit_columns)
        .orderBy("folder", "file_name", "sheet_name")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/skipped_worksheets")
    )

    # Organization is every sheet's first declared column. Aggregate by it before classifying rows.
    organization = get("cells", get("positions", 0)).alias("organization")
    organization_counts_df = (
        with_column_positions(sheets_df.filter(is_ingested), rows_df, SHEETS.values())
        .groupBy("sheet_id", "form", "is_roster", organization)
        .count()
        .checkpoint()
    )
    allowlist_df = organizations_df.select(trim("organization").alias("organization"))
    allowlist_df = allowlist_df.withColumn("listed", lit(True))
    rosters_df = organization_counts_df.groupBy("form", "organization").agg(
        bool_or("is_roster").alias("submits")
    )
    statuses = ["n_unlisted", "n_not_submitting", "n_accepted"]
    status = when(col("listed").isNull(), statuses[0]).when(
        ~col("submits"), statuses[1]
    )
    status_counts_df = (
        organization_counts_df.join(allowlist_df.distinct(), "organization", "left")
        .join(rosters_df, ["form", "organization"], "left")
        .withColumn("fate", status.otherwise(statuses[2]))
        .groupBy("sheet_id")
        .agg(
            *[
                F.sum(when(col("fate") == name, col("count"))).alias(name)
                for name in statuses
            ]
        )
    )
    row_counts_df = rows_df.groupBy("sheet_id").agg(
        count("*").alias("n_rows"),
        count_if(~exists("cells", isnotnull)).alias("n_blank"),
    )
    return (
        sheets_df.select(audit_columns)
        .join(row_counts_df, "sheet_id", "left")
        .join(status_counts_df, "sheet_id", "left")
        .fillna(0)
    )
