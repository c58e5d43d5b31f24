"""Ingest a directory tree of exported workbooks into the two landing tables.

A workbook is a folder with a CSV file per worksheet, ``<root>/<folder>/<workbook>/<sheet>.csv``,
as in ``landing/rural/RevenueVehicles_2023-11-20.xlsx/Revenue Vehicles.csv``. The landing folder may
be nested at any depth. Names that are not path-safe are percent-encoded. A leading '_' or '.' must
also be encoded, or Spark treats the file as hidden.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    element_at,
    lit,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    when,
)

from formcheck.session import many_small_files
from formcheck.sources.csv_records import read_csv_records
from formcheck.sources.folders import (
    decode_name,
    ensure_checkpoint_dir,
    escape_glob,
    file_id,
    file_modified_time,
    matching_paths,
    new_run_folder,
    list_visible_paths,
)
from formcheck.sources.forms import FORMS, OPEN_YEAR
from formcheck.sources.workbooks import (
    LANDED_ROWS_SCHEMA,
    LANDED_SHEETS_SCHEMA,
    latest_files,
    newest_workbooks,
)

# Spark's readers hold their file listing on the driver, so paths are passed in bounded batches.
FOLDERS_PER_LISTING = 2_000
WORKBOOKS_PER_READ = 20_000


def land_workbook_files(
    spark: SparkSession,
    root_dir: str,
    data_dir: str | None = None,
    year: int = OPEN_YEAR,
    forms: Sequence[str] = tuple(FORMS),
    further_files: Sequence[str] = (),
) -> DataFrame:
    """Load the latest workbook per folder and form into ``landed_sheets`` and ``landed_rows``.

    Workbooks are selected by name only, so no superseded or unrelated file is opened. Every
    worksheet of a selected workbook is read with its own header. Both tables in ``data_dir`` are
    overwritten, and the intake can then run on that directory. Workbooks named in
    ``further_files``, such as last year's, are also loaded.

    Returns the records written for the forms' workbooks, with the header as record 0.
    """
    data_dir = data_dir or new_run_folder(spark, "landing")

    def select_latest(sheets: DataFrame) -> DataFrame:
        prefixes = {form: FORMS[form].file_prefix.format(year=year) for form in forms}
        latest_per_form = [
            newest_workbooks(sheets, prefix).withColumn("form", lit(form))
            for form, prefix in prefixes.items()
        ]
        return reduce(DataFrame.unionByName, latest_per_form)

    files = list_sheet_files(spark, root_dir)
    extra_files = files.filter(col("file_name").isin(*further_files))
    selected = (
        select_latest(files)
        .select(files.columns)
        .union(extra_files)
        .distinct()
        .checkpoint()
    )
    land_sheets(selected, data_dir)

    sheets = spark.read.schema(LANDED_SHEETS_SCHEMA).parquet(
        f"{data_dir}/landed_sheets.parquet"
    )
    rows = spark.read.schema(LANDED_ROWS_SCHEMA).parquet(
        f"{data_dir}/landed_rows.parquet"
    )
    header = transform("headings", lambda heading: when(heading != "", heading))
    records = rows.union(sheets.select("sheet_id", lit(0), header))
    return records.join(select_latest(sheets), "sheet_id").select(
        "folder",
        "form",
        "sheet_name",
        col("row_no").alias("record_no"),
        "file_name",
        "file_date",
        "cells",
    )


def latest_workbook_files(
    spark: SparkSession, root_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Find the latest workbook per folder and form in a directory tree, without opening any file.

    Equivalent to ``latest_file_per_form`` for files not yet loaded, including drafts and copies.
    """
    return latest_files(list_sheet_files(spark, root_dir), year)


def list_sheet_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List worksheets from file metadata only, as rows of ``landed_sheets`` without headings.

    ``workbook_path`` is the file's parent directory, and ``landed_at`` is its modification time in
    UTC. ``sheet_id`` is stable until the file changes. Zero-byte files are skipped.
    """
    ensure_checkpoint_dir(spark)
    roots = matching_paths(spark, escape_glob(root_dir))
    if not roots:
        raise FileNotFoundError(f"There is no folder {root_dir}.")
    relative_path = substr("path", lit(len(roots[0].rstrip("/")) + 2))
    folders = transform(F.slice("parts", 1, size("parts") - 2), decode_name)

    def list_files(paths: list[str]) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .load(
                list(map(escape_glob, paths)),
                recursiveFileLookup=True,
                pathGlobFilter="*.csv",
            )
            .select(
                "path",
                file_id().alias("sheet_id"),
                file_modified_time().alias("landed_at"),
            )
            .withColumn(
                "parts", split(regexp_replace(relative_path, r"\.csv\z", ""), "/")
            )
            .filter(size("parts") >= 2)
            .select(
                "sheet_id",
                array_join(folders, "/").alias("folder"),
                decode_name(element_at("parts", -2)).alias("file_name"),
                decode_name(element_at("parts", -1)).alias("sheet_name"),
                "landed_at",
                regexp_replace("path", r"/[^/]*\z", "").alias("workbook_path"),
            )
            .checkpoint()
        )

    entries = list_visible_paths(spark, roots[0]) or roots[:1]
    with many_small_files(spark):
        return reduce(
            DataFrame.union, map(list_files, _batches(entries, FOLDERS_PER_LISTING))
        )


def land_sheets(
    files: DataFrame, data_dir: str, max_workbooks: int | None = None
) -> None:
    """Overwrite the two landing tables with a subset of the worksheets from ``list_sheet_files``.

    Spark's reader takes its paths from the driver, so workbooks are read in batches. Raises if
    ``max_workbooks`` is set and exceeded. All files are read before either table is written, so a
    corrupt file leaves both unchanged. A later failure leaves no worksheets until the job is rerun.

    Empty headings are stored as '' and empty cells as null. Trailing empty values are trimmed.
    """
    spark = files.sparkSession
    workbooks = files.select("workbook_path").distinct()
    if max_workbooks is not None and workbooks.count() > max_workbooks:
        raise ValueError(
            f"Over {max_workbooks} workbooks were chosen, so nothing has landed."
        )
    paths = (path for (path,) in workbooks.toLocalIterator())
    with many_small_files(spark):
        batches = _batches(paths, WORKBOOKS_PER_READ)
        batch_dfs = [read_csv_records(spark, batch, "*.csv") for batch in batches]
    cells = transform("cells", lambda cell: when(cell != "", cell))
    trimmed_length = array_max(
        transform("cells", lambda cell, i: when(cell != "", i + 1))
    )
    records = (
        reduce(DataFrame.union, batch_dfs or [read_csv_records(spark, [])])
        .select(
            "file_id", "record_no", F.slice(cells, 1, coalesce(trimmed_length, lit(0)))
        )
        .toDF("sheet_id", "row_no", "cells")
        .join(files, "sheet_id", "left_semi")
        .checkpoint()
    )

    sheets = files.join(
        records.filter(col("row_no") == 0), "sheet_id", "left"
    ).checkpoint()
    if changed := sheets.filter(col("cells").isNull()).first():
        raise OSError(
            f"{changed.workbook_path} changed while it was read; nothing has landed."
        )

    headings = transform("cells", lambda cell: coalesce(cell, lit(""))).alias(
        "headings"
    )
    sheets = sheets.select(
        "sheet_id", "folder", "file_name", "sheet_name", headings, "landed_at"
    )
    rows = records.filter(col("row_no") > 0)
    # Truncate first, or an intake could join stale sheets to new rows and treat that as a submission.
    sheets.limit(0).write.mode("overwrite").parquet(f"{data_dir}/landed_sheets.parquet")
    rows.write.mode("overwrite").parquet(f"{data_dir}/landed_rows.parquet")
    sheets.write.mode("overwrite").parquet(f"{data_dir}/landed_sheets.parquet")


def _batches(paths: Iterable[str], batch_size: int) -> Iterator[list[str]]:
    iterator = iter(paths)
    while batch := list(islice(iterator, batch_size)):
        yield batch
