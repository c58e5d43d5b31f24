"""Close a reporting year, making it the baseline for the next one."""

from collections.abc import Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from formcheck.session import run_concurrently
from formcheck.sources.folders import new_run_folder
from formcheck.sources.forms import OPEN_YEAR, TABLES
from formcheck.sources.tables import CLOSED, FormTable

YEARLY_TABLES = tuple(name for name, sheet in TABLES.items() if sheet.spans_years)


def close_reporting_year(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = YEARLY_TABLES,
    year: int = OPEN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Compact a year to its final submissions and archive its superseded uploads.

    Tables missing from the warehouse are initialized from ``data_dir``. After closing, the year
    reads as a single upload, and the tables are registered by name in ``database``, which defaults
    to one specific to this warehouse. No other year is rewritten, and closing is idempotent.
    Revisions ingested later are appended to the closed year.

    Returns the uploaded, retained and archived row counts per table, organization and year.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    database = database or f"forms_{crc32(warehouse_dir.encode()):08x}"
    if not tables or set(tables) - set(YEARLY_TABLES):
        raise ValueError(
            f"The tables that are kept by fiscal year are {YEARLY_TABLES}."
        )

    def close_and_summarize(name: str) -> DataFrame:
        table = FormTable.open(spark, TABLES[name], year, data_dir, warehouse_dir)
        close_year(table, year, warehouse_dir)
        uploaded = table.written_rows(
            [load for load in table.loads() if CLOSED not in load]
        )
        rows_by_metric = {
            "n_given": uploaded.drop("load"),
            "n_kept": spark.table(table.register(database)),
            "n_archived": read_archived_uploads(table, warehouse_dir),
        }
        metric_col = col("part")
        labelled = [
            df.withColumn("part", lit(metric)) for metric, df in rows_by_metric.items()
        ]
        return (
            reduce(DataFrame.unionByName, labelled)
            .groupBy(
                lit(name).alias("table_name"),
                col(table.sheet.organization_column).alias("organization"),
                "fiscal_year",
            )
            .agg(
                *[
                    count_if(metric_col == metric).alias(metric)
                    for metric in rows_by_metric
                ],
                F.max("date_uploaded").alias("final_upload"),
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, close_and_summarize, dict.fromkeys(tables)),
    )


def close_year(table: FormTable, year: int, warehouse_dir: str) -> None:
    """Close a year in one table if it is open. Readers see it as open until the last write commits."""
    loads = table.loads()
    if f"{CLOSED}{year}" in loads:
        return
    if not loads:
        raise ValueError(f"There is no table {table.name} to close.")
    rows = table.rows(loads).filter(col("fiscal_year") == year).drop("load")
    org = col(table.sheet.organization_column)
    upload_date = col("date_uploaded")

    dates_path = f"{warehouse_dir}/final_uploads/{table.name}/fiscal_year={year}"
    dates = rows.groupBy(org.alias("organization")).agg(
        F.max(upload_date).alias("final_upload")
    )
    dates.write.mode("overwrite").parquet(dates_path)
    dates = table.spark.read.schema(dates.schema).parquet(dates_path)

    # Null-safe join keys let adaptive query execution split a large organization's skewed partition.
    is_final = org.eqNullSafe(dates.organization) & upload_date.eqNullSafe(
        dates.final_upload
    )
    superseded = rows.join(dates, is_final, "left_anti")
    superseded.write.mode("overwrite").parquet(
        f"{warehouse_dir}/archive/{table.name}/{year}"
    )
    final = rows.join(dates, is_final, "left_semi").distinct()
    table.replace_year(
        year, final.withColumn("date_uploaded", lit(None).cast("date")), loads
    )


def read_archived_uploads(table: FormTable, warehouse_dir: str) -> DataFrame:
    """Read the superseded rows for all of a table's closed years, as originally uploaded."""
    closed_years = [
        load.removeprefix(CLOSED) for load in table.loads() if CLOSED in load
    ]
    archive_dirs = [
        f"{warehouse_dir}/archive/{table.name}/{year}" for year in closed_years
    ]
    return table.spark.read.schema(table.sheet.table_schema).parquet(*archive_dirs)
