"""Helpers for small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the jobs use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    a b anchors block bucket component copies doc draw key kept leaks lines n n_removed n_words node
    plan range_no root rule salt score size spans target text_hash threshold verdict weight odd.name
""".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no phrase in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str, table: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query on ``table``."""
    with duckdb.connect() as connection:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(rows: list, overwritten: set[str]) -> None:
    assert {
        row[name] for row in rows for name in set(CONFLICTING_COLUMNS) - overwritten
    } == {"extra"}
