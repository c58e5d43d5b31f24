"""Content digests for comparing submissions without reading their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, xxhash64

from formcheck.functions.names import named

DIGEST_SCHEMA = "n_rows bigint, n_distinct bigint, digest array<decimal(38, 0)>"


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes per row. Nulls compare equal, and numbers are hashed by value."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in columns for expr in (named(name).isNull(), named(name))
    ]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def compute_submission_digests(
    df: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_distinct`` and a ``digest`` over ``columns`` for each key.

    The digest is the sum of the distinct row hashes, so it is independent of row order. Digests of
    disjoint row sets add up to the digest of their union, which allows a large submission to be
    split across many tasks. Only hashes are shuffled.
    """
    hash_cols = [
        row_hash.alias(f"half_{n}") for n, row_hash in enumerate(row_hashes(columns))
    ]
    hash_sums = [
        F.sum(col(f"half_{n}").cast("decimal(38, 0)")) for n in range(len(hash_cols))
    ]
    return (
        df.groupBy(*keys, *hash_cols)
        .count()
        .groupBy(keys)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_distinct"),
            array(*hash_sums).alias("digest"),
        )
    )
