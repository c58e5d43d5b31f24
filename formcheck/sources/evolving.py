"""One table per worksheet, with schema evolution across years and loads.

Unlike the intake, which keeps only declared columns, these tables keep every column seen in any
workbook: each load adds its new columns, and missing columns are read as null. Each load writes its
own immutable partitions, by table and year. Its metadata file, which lists its columns per table,
is written last and acts as the commit marker: loads without one are ignored.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from formcheck.functions.names import named, quote_identifier
from formcheck.session import run_concurrently
from formcheck.sources.folders import (
    encode_name,
    ensure_checkpoint_dir,
    matching_paths,
    new_run_folder,
    read_metadata,
    write_metadata,
)
from formcheck.sources.forms import FORMS, OPEN_YEAR, SHEETS, Sheet
from formcheck.sources.workbooks import (
    get_cell_by_name,
    dated_workbooks,
    sheet_columns,
    try_cast_cell,
)

# Lineage columns. Normalized headers never contain a hyphen, so these names cannot collide with them.
YEAR, LOAD_NO, SHEET_ID, ROW_NO = ORIGIN = (
    "workbook-year",
    "load-no",
    "sheet-id",
    "row-no",
)
HISTORY_SCHEMA = (
    "sheet_name string, load_no bigint, column_name string, data_type string, first_load bigint, "
    "n_rows bigint, n_null bigint, n_distinct bigint"
)


def evolve_form_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    form: str = "RR-20",
    year: int = OPEN_YEAR,
    cut_dates: Sequence[date] = (date(2023, 11, 13),),
) -> DataFrame:
    """Load the prior year's workbooks and then the current year's, merging their schemas.

    The prior year's workbooks are load 1. The current year's files are batched by file date, with a
    new load starting on each of ``cut_dates``. Returns row, null and distinct counts per table,
    load and column.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    sheets = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    rows = spark.read.parquet(f"{data_dir}/landed_rows.parquet")

    prefix = FORMS[form].file_prefix
    file_date = col("file_date")
    prior_year_sheets = sheets.filter(
        col("file_name") == f"{prefix.format(year=year - 1)}.xlsx"
    )
    append_worksheets(prior_year_sheets, rows, warehouse_dir, year - 1, load_no=1)
    remaining = dated_workbooks(sheets, prefix.format(year=year))
    for load_no, cutoff in enumerate(sorted(cut_dates), start=2):
        append_worksheets(
            remaining.filter(file_date < cutoff), rows, warehouse_dir, year, load_no
        )
        remaining = remaining.filter(file_date >= cutoff)
    append_worksheets(remaining, rows, warehouse_dir, year, load_no=len(cut_dates) + 2)
    return read_column_history(spark, warehouse_dir)


def append_worksheets(
    sheets: DataFrame,
    rows: DataFrame,
    warehouse_dir: str,
    year: int,
    load_no: int,
    declared: Mapping[str, Sheet] = SHEETS,
    max_columns: int = 10_000,
) -> None:
    """Append a batch of landed ``sheets`` from one year, and their non-blank ``rows``, as one load.

    Columns use their ``declared`` type and default to string. The whole load is rejected if a type
    conflicts with the stored schema or the total column count exceeds ``max_columns``. Previously
    loaded worksheets are skipped, so reruns are idempotent. A completed load's number cannot be
    reused for new worksheets.
    """
    spark = sheets.sparkSession
    root = f"{warehouse_dir}/worksheet_tables"
    ensure_checkpoint_dir(spark)
    loads = _read_completed_loads(spark, root)
    loaded_ids = spark.read.schema("sheet_id bigint").parquet(
        *[f"{root}/loaded/{n}" for n in loads]
    )
    sheets = (
        sheets.join(loaded_ids, "sheet_id", "left_anti")
        .select("sheet_id", "sheet_name", sheet_columns().alias("columns"))
        .checkpoint()
    )
    table_schemas = _columns_by_table(sheets, declared, max_columns)
    if load_no in loads:
        if table_schemas:
            raise ValueError(
                f"Load {load_no} is finished; give further worksheets a new number."
            )
        return
    for name, columns in table_schemas.items():
        for column, (stored_type, _) in _stored_columns(loads, name).items():
            if columns.get(column, stored_type) != stored_type:
                raise TypeError(
                    f"{name} has {column} as {stored_type}, not as {columns[column]}; "
                    f"load {load_no} is refused."
                )

    # Stage by table so the landed rows are scanned once and each write reads only its partition.
    sheet_name = col("sheet_name")
    table_key = col("table_key")
    sheet_rows = rows.filter(exists("cells", isnotnull)).join(sheets, "sheet_id")
    sheet_rows = sheet_rows.withColumn("table_key", xxhash64(sheet_name))
    staging_dir = new_run_folder(spark, "worksheets")
    sheet_rows.write.partitionBy("table_key").parquet(staging_dir)
    staged = spark.read.schema(sheet_rows.schema).parquet(staging_dir)

    def write_table(name: str) -> None:
        typed_columns = [
            try_cast_cell(get_cell_by_name(lit(column)), data_type).alias(column)
            for column, data_type in table_schemas[name].items()
        ]
        (
            staged.filter((table_key == xxhash64(lit(name))) & (sheet_name == name))
            .select(
                col("sheet_id").alias(SHEET_ID),
                col("row_no").alias(ROW_NO),
                *typed_columns,
            )
            .write.mode("overwrite")
            .parquet(
                f"{root}/tables/{encode_name(name)}/{YEAR}={year}/{LOAD_NO}={load_no}"
            )
        )

    run_concurrently(spark, write_table, table_schemas)
    sheets.select("sheet_id").write.mode("overwrite").parquet(
        f"{root}/loaded/{load_no}"
    )
    write_metadata(
        spark, f"{root}/loads/{load_no}.json", {"year": year, "tables": table_schemas}
    )


def read_worksheet_table(
    spark: SparkSession,
    warehouse_dir: str,
    sheet_name: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read a worksheet's table for ``years`` (default: all), using the merged schema of all loads.

    The ``ORIGIN`` lineage columns come last. Other years' partitions are pruned before file listing.
    """
    root = f"{warehouse_dir}/worksheet_tables"
    loads = _read_completed_loads(spark, root)
    year_by_load = {
        n: load["year"] for n, load in loads.items() if sheet_name in load["tables"]
    }
    if not year_by_load:
        raise ValueError(f"No worksheet {sheet_name} has been loaded.")
    table_dir = f"{root}/tables/{encode_name(sheet_name)}"
    partition_dirs = [
        f"{table_dir}/{YEAR}={year}/{LOAD_NO}={load_no}"
        for load_no, year in year_by_load.items()
        if years is None or year in years
    ]
    types = {
        name: data_type
        for name, (data_type, _) in _stored_columns(loads, sheet_name).items()
    }
    types |= dict.fromkeys(ORIGIN, "bigint")
    reader = spark.read.schema(
        ", ".join(
            f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
        )
    )
    table = (
        reader.option("basePath", table_dir).parquet(*partition_dirs)
        if partition_dirs
        else reader.parquet()
    )
    return table.select(*map(named, types))


def read_column_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile columns per table and non-empty load: type, first load, row, null and distinct counts."""
    loads = _read_completed_loads(spark, f"{warehouse_dir}/worksheet_tables")
    cells_by_table = []
    for sheet_name in {name for load in loads.values() for name in load["tables"]}:
        cells = [
            struct(
                lit(name).alias("column_name"),
                lit(data_type.removesuffix("_ntz")).alias("data_type"),
                lit(first_load).cast("bigint").alias("first_load"),
                # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
                (named(name) + 0 if data_type == "double" else named(name))
                .cast("string")
                .alias("text"),
            )
            for name, (data_type, first_load) in _stored_columns(
                loads, sheet_name
            ).items()
        ]
        if cells:
            table = read_worksheet_table(spark, warehouse_dir, sheet_name)
            lineage_columns = lit(sheet_name).alias("sheet_name"), named(LOAD_NO).alias(
                "load_no"
            )
            cells_by_table.append(table.select(*lineage_columns, inline(array(*cells))))
    if not cells_by_table:
        return spark.createDataFrame([], HISTORY_SCHEMA)

    group_keys = ["sheet_name", "load_no", "column_name", "data_type", "first_load"]
    return (
        reduce(DataFrame.union, cells_by_table)
        .groupBy(*group_keys, "text")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("text"), col("count")).otherwise(0)).alias("n_null"),
            count("text").alias("n_distinct"),
        )
    )


def _columns_by_table(
    sheets: DataFrame, declared: Mapping[str, Sheet], max_columns: int
) -> dict[str, dict[str, str]]:
    """Return a load's column names and types for each table, ordered by column position."""
    column_positions = (
        sheets.select(
            "sheet_name", posexplode_outer("columns").alias("position", "column")
        )
        .groupBy("sheet_name", "column")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "column")
        .take(max_columns + 1)
    )
    if len(column_positions) > max_columns:
        raise ValueError(
            f"The worksheets have over {max_columns} columns, so none was loaded."
        )
    table_schemas = defaultdict(dict)
    for sheet_name, column, _ in column_positions:
        types = declared[sheet_name].columns if sheet_name in declared else {}
        table_schemas[sheet_name] |= (
            {column: types.get(column, "string")} if column else {}
        )
    return table_schemas


def _read_completed_loads(spark: SparkSession, root: str) -> dict[int, dict]:
    paths = matching_paths(spark, f"{root}/loads/*.json")
    metadata = {
        int(p.rpartition("/")[2].removesuffix(".json")): read_metadata(spark, p)
        for p in paths
    }
    return {
        load_no: metadata[load_no] for load_no in sorted(metadata) if metadata[load_no]
    }


def _stored_columns(
    loads: dict[int, dict], sheet_name: str
) -> dict[str, tuple[str, int]]:
    """Map each column of a table to its type and the load that introduced it."""
    columns = {}
    for load_no, load in loads.items():
        for name, data_type in load["tables"].get(sheet_name, {}).items():
            columns.setdefault(name, (data_type, load_no))
    return columns
