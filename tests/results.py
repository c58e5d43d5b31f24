"""Helpers for reading job output and comparing it with DuckDB results."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the query's columns and rows, including duplicates, in any row order."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert as_multiset(result.collect()) == as_multiset(expected)


def as_multiset(rows: list) -> Counter:
    """Return rows as a multiset, treating NaNs as equal and rounding to 12 significant digits."""
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(element) for element in value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def read_csv(folder: Path) -> tuple[list[str], list[dict]]:
    """Return the header and records of a CSV dataset, reading its files in name order."""
    header, records = None, []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            records += reader
            header = reader.fieldnames
    return header, records
