"""Latest-upload selection, change detection and upserts for tables that retain upload history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from formcheck.sources.folders import matching_paths

VERSIONS_PER_SNAPSHOT = 8
MAX_BROADCAST_BYTES = 8 << 20
NUM_SALTS = 64


def get_latest_upload(
    df: DataFrame,
    keys: list[str],
    order_col: str = "date_uploaded",
    among: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the latest ``order_col`` value for each key. Nulls sort earliest.

    ``among`` is an optional table of key columns, such as an allowlist, that filters the keys
    without an extra shuffle of ``df``. Duplicates are preserved: callers that count or sum apply
    ``distinct()``, while the others still benefit from column pruning.

    A ranking window would send a hot key, such as a statewide fleet, to a single task. Instead, the
    maximum is aggregated map-side and adaptive query execution (AQE) handles skew in the join. This
    requires both sides to be shuffled for the join alone, which null-safe join keys guarantee:
    Spark never shares their partitioning with an upstream or downstream aggregation.
    """
    latest = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    if among is not None:
        latest = latest.join(among.distinct(), among.columns, "left_semi")
    is_latest = [
        col(f"uploaded.{name}").eqNullSafe(col(f"latest.{name}"))
        for name in [*keys, order_col]
    ]
    return df.alias("uploaded").join(latest.alias("latest"), is_latest, "left_semi")


def broadcast_bytes(name: Column) -> Column:
    """Return an aggregate expression estimating the broadcast size of a name column in bytes."""
    return coalesce(F.sum(octet_length(name) + 16), lit(0))


def filter_by_names(
    df: DataFrame, column: str, names: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    """Keep rows whose ``column`` is in ``names``, a materialized table with one string column.

    AQE detects skew from compressed sizes, so it misses hot keys whose rows are nearly identical.
    A small ``names`` table is broadcast to avoid a shuffle. Otherwise, the join is salted to spread
    each name over ``NUM_SALTS`` tasks. Pass a precomputed ``broadcast_bytes`` estimate as
    ``n_bytes`` to skip a scan of ``names``.
    """
    names = names.toDF(column)
    if n_bytes is None:
        (n_bytes,) = names.agg(broadcast_bytes(col(column))).first()
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(names), column, "left_semi").select(df.columns)
    salted_names = names.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return (
        df.withColumn("salt", pmod(F.hash(*df.columns), lit(NUM_SALTS)))
        .join(salted_names.hint("merge"), [column, "salt"], "left_semi")
        .select(df.columns)
    )


def compare_submissions(
    incoming: DataFrame, stored: DataFrame, keys: list[str], count_stored_repeats: bool
) -> DataFrame:
    """Compare submissions and return ``n_incoming``, ``n_stored`` and a ``verdict`` for each key.

    The verdict is 'no_incoming' or 'new' if one side is empty, 'unchanged' if both have the same
    rows with the same counts, and 'changed' otherwise. Full rows are compared instead of checksums,
    and grouping by all columns distributes a large submission across all tasks.
    """
    combined = incoming.withColumns(
        {"n_incoming": lit(1), "n_stored": lit(0)}
    ).unionByName(stored.withColumns({"n_incoming": lit(0), "n_stored": lit(1)}))
    row_counts = combined.groupBy(*incoming.columns).agg(
        F.sum("n_incoming").alias("n_incoming"),
        (F.sum("n_stored") if count_stored_repeats else F.max("n_stored")).alias(
            "n_stored"
        ),
    )
    key_counts = row_counts.groupBy(*keys).agg(
        bool_and(col("n_incoming") == col("n_stored")).alias("same_rows"),
        F.sum("n_incoming").alias("n_incoming"),
        F.sum("n_stored").alias("n_stored"),
    )
    verdict = (
        when(col("n_incoming") == 0, "no_incoming")
        .when(col("n_stored") == 0, "new")
        .when(col("same_rows"), "unchanged")
        .otherwise("changed")
    )
    return key_counts.select(*keys, "n_incoming", "n_stored", verdict.alias("verdict"))


def list_committed_versions(
    spark: SparkSession, table_dir: str, before: float = math.inf
) -> list[str]:
    """List the ``version=<n>`` folders that have a ``_SUCCESS`` marker and ``n < before``."""
    markers = matching_paths(spark, f"{table_dir}/version=*/_SUCCESS")
    folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
    return [folder for folder in folders if int(folder.rpartition("=")[2]) < before]


def read_versions(
    spark: SparkSession, table_dir: str, schema: str, folders: list[str]
) -> DataFrame:
    """Read zero or more version folders of a table, including the ``version`` partition column."""
    reader = spark.read.schema(f"{schema}, version bigint")
    return (
        reader.option("basePath", table_dir).parquet(*folders)
        if folders
        else reader.parquet()
    )


def read_upserted_table(
    spark: SparkSession,
    table_dir: str,
    schema: str,
    keys: list[str],
    among: DataFrame | None = None,
    before: float = math.inf,
) -> DataFrame:
    """Read an upserted table's current rows and their ``version``, optionally filtered by key.

    Parquet files are immutable, so a job upserts by writing the new rows for only the changed keys
    to a ``version=<n>`` folder, and readers take each key's highest version. Write cost scales with
    the size of the change rather than the table, and partial writes are never visible. Versions
    that ``compact_upserts`` has compacted into a snapshot are not read again.
    """
    snapshot, folders = _snapshot_and_later_versions(spark, table_dir, before)
    history = read_versions(spark, table_dir, schema, folders)
    if snapshot:
        history = history.unionByName(
            spark.read.schema(history.schema).parquet(snapshot)
        )
    return get_latest_upload(history, keys, "version", among)


def compact_upserts(
    spark: SparkSession, table_dir: str, schema: str, keys: list[str], before: int
) -> None:
    """Compact the versions below ``before`` into a snapshot once enough have accumulated."""
    _, folders = _snapshot_and_later_versions(spark, table_dir, before)
    if len(folders) >= VERSIONS_PER_SNAPSHOT:
        current_rows = read_upserted_table(
            spark, table_dir, schema, keys, before=before
        )
        current_rows.write.mode("overwrite").parquet(
            f"{table_dir}_snapshots/version={before - 1}"
        )


def _snapshot_and_later_versions(
    spark: SparkSession, table_dir: str, before: float
) -> tuple[str | None, list[str]]:
    # Fast path for consecutive version numbers: search backward for the latest snapshot, so that
    # the cost of file listing does not grow with the table's history.
    folders, version = [], before - 1
    while 0 <= version < math.inf:
        snapshot = f"{table_dir}_snapshots/version={version}"
        if matching_paths(spark, f"{snapshot}/_SUCCESS"):
            return snapshot, folders
        if not matching_paths(spark, f"{table_dir}/version={version}/_SUCCESS"):
            break
        folders.append(f"{table_dir}/version={version}")
        version -= 1

    snapshots = list_committed_versions(spark, f"{table_dir}_snapshots", before)
    snapshot_version, snapshot = max(
        ((int(s.rpartition("=")[2]), s) for s in snapshots), default=(-1, None)
    )
    folders = list_committed_versions(spark, table_dir, before)
    return snapshot, [
        folder
        for folder in folders
        if int(folder.rpartition("=")[2]) > snapshot_version
    ]
