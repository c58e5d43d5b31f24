"""Warehouse form tables: directory resolution, upload indexing and catalog registration.

Tables are partitioned by load (``load=initial`` holds the seed data) and then by fiscal year, so a
check scans only the two years it needs. Committed files are immutable. Each change is written
alongside them and is committed by the last file it writes:

- a load is committed by its ``_SUCCESS`` marker;
- a year-end close is committed by the ``closed-<year>`` load, which supersedes that year in
  earlier loads;
- a full load is committed by its summary, which makes ``full_loads/<table>/version=<n>`` the
  table's active directory.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formcheck.functions.names import quote_identifier
from formcheck.operators.digests import DIGEST_SCHEMA, compute_submission_digests
from formcheck.operators.uploads import get_latest_upload
from formcheck.sources.folders import matching_paths, read_metadata, write_metadata
from formcheck.sources.forms import TABLES, Sheet

logger = logging.getLogger(__name__)

INITIAL, CLOSED = "initial", "closed-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of a warehouse table, or a plain Parquet table in any directory."""
    folder = table_folder(spark, data_dir, name)
    if not matching_paths(spark, f"{folder}/load=*"):
        return spark.read.parquet(folder)
    if sheet := TABLES.get(re.sub(r"^[0-9]{4}_", "{year}_", name)):
        table = FormTable(spark, sheet, name, folder)
        if loads := table.loads():
            return table.rows(loads).drop("load")
    return spark.read.parquet(folder).drop("load")


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the directory of the latest committed full load, defaulting to ``<name>.parquet``."""
    markers = matching_paths(
        spark, f"{data_dir}/full_loads/{name}/version=*/summary/_SUCCESS"
    )
    folders = [marker.removesuffix("/summary/_SUCCESS") for marker in markers]
    return max(folders, key=version_number, default=f"{data_dir}/{name}.parquet")


def version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class FormTable:
    spark: SparkSession
    sheet: Sheet
    name: str
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        sheet: Sheet,
        year: int,
        data_dir: str,
        warehouse_dir: str,
    ) -> "FormTable":
        """Open a sheet's warehouse table, seeding it from ``data_dir`` if it does not exist."""
        name = sheet.table.format(year=year)
        table, source = (
            cls(spark, sheet, name, table_folder(spark, folder, name))
            for folder in (warehouse_dir, data_dir)
        )
        loads = table.loads()
        first_load = [f"load={load}/" for load in loads[:1] if sheet.spans_years]
        if any(
            matching_paths(spark, f"{table.folder}/{subdir}*.parquet")
            for subdir in ["", *first_load]
        ):
            raise ValueError(
                f"{table.folder} is not laid out for loads; use another warehouse."
            )
        source_paths = matching_paths(spark, source.folder)
        if not loads and source_paths not in ([], matching_paths(spark, table.folder)):
            reader = spark.read.schema(sheet.table_schema)
            table.write(
                source.rows() if source.loads() else reader.parquet(source.folder),
                INITIAL,
            )
        return table

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        markers = matching_paths(self.spark, f"{self.folder}/load=*/_SUCCESS")
        return sorted(map(_load_name, markers))

    def rows(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows with their ``load`` column, optionally limited to ``loads``."""
        return self.written_rows(loads).filter(self._is_present())

    def written_rows(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Return the rows as written, including those superseded by a year-end close."""
        df = self._read(self.folder, self.sheet.table_schema, loads)
        return df.select(*self.sheet.columns, "date_uploaded", "load")

    def write(self, df: DataFrame, load: str) -> None:
        """Write an uncommitted load, overwriting any partial output from an interrupted run."""
        (
            df.select(*self.sheet.columns, "date_uploaded")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(["fiscal_year"] if self.sheet.spans_years else [])
            .parquet(f"{self.folder}/load={load}")
        )

    def replace_year(self, year: int, df: DataFrame, loads: Sequence[str]) -> None:
        """Supersede all of a year's rows in ``loads`` with ``df``. This is done once per year."""
        write_metadata(self.spark, f"{self.folder}/_closings/{year}.json", list(loads))
        self.write(df, f"{CLOSED}{year}")

    def update_index(self) -> None:
        """Incrementally index new loads. Each load is scanned only once for indexing."""
        markers = matching_paths(self.spark, f"{self.folder}/_uploads/load=*/_SUCCESS")
        for load in set(self.loads()) - set(map(_load_name, markers)):
            df = self.written_rows([load])
            index_df = compute_submission_digests(
                df, list(self._upload_key()), self.sheet.columns
            )
            index_df.write.mode("overwrite").parquet(
                f"{self.folder}/_uploads/load={load}"
            )

    def uploads(self) -> DataFrame:
        """Update and return the index: one digest per organization, year, upload date and load."""
        self.update_index()
        key_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._upload_key().items()
        )
        index_df = self._read(
            f"{self.folder}/_uploads", f"{key_ddl}, {DIGEST_SCHEMA}", self.loads()
        )
        return index_df.filter(self._is_present())

    def in_year(self, year: int) -> Column:
        """Build a fiscal year filter for the table or index; always true without a year column."""
        return (
            col("fiscal_year") == year
            if "fiscal_year" in self.sheet.columns
            else lit(True)
        )

    def latest_rows(self, year: int, organizations_df: DataFrame) -> DataFrame:
        """Return the given organizations' latest uploads, scanning only the relevant loads."""
        join_keys = [self.sheet.organization_column, "date_uploaded"]
        index_df = self.uploads().filter(self.in_year(year))
        latest_df = get_latest_upload(
            index_df, join_keys[:1], among=organizations_df.toDF(join_keys[0])
        )
        latest_df = latest_df.select(*join_keys, "load").checkpoint()
        df = self.rows(
            [load for (load,) in latest_df.select("load").distinct().collect()]
        )
        # Null-safe join keys let adaptive query execution split a large submission across tasks.
        join_condition = [df[name].eqNullSafe(latest_df[name]) for name in join_keys]
        return df.filter(self.in_year(year)).join(
            latest_df, join_condition, "left_semi"
        )

    def register(self, database: str) -> str:
        """Register a catalog view of the table's current rows and return its qualified name.

        The view reads from a catalog table partitioned by load and year. Replacing the view
        switches readers to the new state atomically.
        """
        spark, (location,) = self.spark, matching_paths(self.spark, self.folder)
        view = f"{quote_identifier(database)}.{quote_identifier(self.name)}"
        table = f"{quote_identifier(database)}.{quote_identifier(f'{self.name}_{crc32(location.encode()):08x}')}"
        partition_columns = "load, fiscal_year" if self.sheet.spans_years else "load"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.sheet.table_schema}, load string) "
            f"USING parquet PARTITIONED BY ({partition_columns}) LOCATION {{location}}",
            location=location,
        )
        spark.catalog.recoverPartitions(table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS "
            f"SELECT {', '.join(self.sheet.columns)}, date_uploaded FROM {table} "
            f"WHERE {_load_predicate(self.loads())} AND {self._is_present()}"
        )
        logger.info("%s can be read as %s", self.folder, view)
        return view

    def _upload_key(self) -> dict[str, str]:
        keys = (self.sheet.organization_column, "fiscal_year")
        types = {
            name: data_type
            for name, data_type in self.sheet.columns.items()
            if name in keys
        }
        return {**types, "date_uploaded": "date"}

    def _read(self, folder: str, schema: str, loads: Sequence[str] | None) -> DataFrame:
        paths = [
            f"{folder}/load={load}"
            for load in (self.loads() if loads is None else loads)
        ]
        reader = self.spark.read.schema(f"{schema}, load string")
        return (
            reader.option("basePath", folder).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _is_present(self) -> str:
        """Build a SQL partition predicate that excludes rows superseded by a year-end close."""
        conditions = ["true"]
        for year in [
            load.removeprefix(CLOSED) for load in self.loads() if CLOSED in load
        ]:
            superseded = read_metadata(
                self.spark, f"{self.folder}/_closings/{year}.json"
            )
            conditions.append(
                f"NOT (fiscal_year <=> {year} AND {_load_predicate(superseded)})"
            )
        return " AND ".join(conditions)


def _load_name(marker: str) -> str:
    return marker.split("/")[-2].removeprefix("load=")


def _load_predicate(loads: Sequence[str]) -> str:
    return f"load IN ({', '.join(map(repr, loads))})" if loads else "false"
