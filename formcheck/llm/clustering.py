"""Cluster embeddings with k-means, using exact integer arithmetic for deterministic results.

Nearest centroids are found by equal-average equal-variance search (Lee and Chen, 1994). For an
n-dimensional vector, let s be the sum of its components and d their standard deviation times n.
Then n times the squared distance between two vectors is at least (s1 - s2)^2 + (d1 - d2)^2.
Centroids are sorted by s and scanned outward from the query vector's s. The first term allows early
termination and the full bound prunes individual centroids, so exact distances are computed only
for the remaining candidates.

Vectors are never shuffled. Each task pre-aggregates its partition and shuffles per-cluster sums.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from formcheck.sources.folders import new_run_folder

LONG_MAX = 2**63 - 1
# The squared distance between two vectors with at most this norm fits in a long.
MAX_VECTOR_NORM = 1_518_000_000
# Centroids are sent to every task, so cap n_clusters * dimensions to keep them within 32 MB.
MAX_CENTROID_COMPONENTS = 1 << 22
# The pruning bounds are evaluated in floating point. This relative tolerance is far larger than
# their rounding error, so a nearest or tied centroid is never pruned.
FLOAT_TOLERANCE = 1e-9


class Clustering(NamedTuple):
    centroids: np.ndarray  # One row of integer components per cluster.
    sizes: list[int]
    inertias: list[int]  # Sum of squared distances to the centroid, per cluster.
    assignments: DataFrame  # One row per valid vector: vec_id, cluster and distance.


class NearestCentroidResult(NamedTuple):
    clusters: np.ndarray
    distances: np.ndarray
    n_measured: int  # Number of exact distances computed during the search.


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
) -> DataFrame:
    """Return each embedding's cluster and squared distance, with inertia and a centroid digest."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    result = cluster_vectors(embeddings, n_clusters, rounds, dimensions)
    centroid_strings = [
        ",".join(map(str, centroid)) for centroid in result.centroids.tolist()
    ]
    clusters = pa.table(
        {
            "cluster": pa.array(range(len(centroid_strings)), pa.int32()),
            "cluster_inertia": pa.array(result.inertias, pa.int64()),
            "inertia": pa.array(
                [sum(result.inertias)] * len(centroid_strings), pa.int64()
            ),
            "centroid_sha256": pa.array(
                [sha256(s.encode()).hexdigest() for s in centroid_strings], "string"
            ),
        }
    )
    return result.assignments.join(
        broadcast(spark.createDataFrame(clusters)), "cluster"
    ).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Run ``rounds`` k-means iterations on ``embedding`` and assign each vector to a cluster.

    Each component x is quantized to floor(``scale`` * x). The initial centroids are the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``. Each iteration updates a centroid to the floor
    of its cluster's mean; empty clusters keep their centroid. Ties go to the lowest cluster index.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are
    dropped. With fewer vectors than clusters, each vector seeds a cluster; empty input produces no
    clusters. Duplicate rows are all counted. During initialization, null ids sort last and
    duplicate ids are ordered by their components. Only ``vec_id`` and ``embedding`` are read.

    Raises ValueError if a vector's norm is so large that a squared distance could overflow 64 bits.
    """
    if (
        min(n_clusters, dimensions) < 1
        or n_clusters * dimensions > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"Centroids must have from 1 to {MAX_CENTROID_COMPONENTS} components."
        )
    vectors = _quantize_embeddings(embeddings, dimensions, scale)

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        vectors.select(sample_key.alias("draw"), "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .take(n_clusters)
    )
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(rounds):
        sums, sizes, _ = _compute_cluster_totals(vectors, centroids)
        means = sums // np.maximum(sizes, 1)[:, None]
        centroids = np.where(sizes[:, None] > 0, means, centroids).astype(np.int64)
    _, sizes, inertias = _compute_cluster_totals(vectors, centroids)

    @arrow_udf("cluster int, distance long")
    def assign_clusters(batch: pa.Array) -> pa.Array:
        clusters, distances, _ = find_nearest_centroids(
            _to_matrix(batch, dimensions), centroids
        )
        fields = [clusters.astype(np.int32), distances]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    assignments = vectors.select("vec_id", assign_clusters("vector").alias("nearest"))
    return Clustering(
        centroids,
        sizes.tolist(),
        inertias.tolist(),
        assignments.select("vec_id", "nearest.*"),
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Find the exact nearest centroid for each row, vectorizing the scan across all rows."""
    n_vectors, n_dims = vectors.shape
    sum_order = np.argsort(centroids.sum(axis=1), kind="stable")
    # Infinite sentinels at both ends stop the scan once the centroids are exhausted.
    centroid_sums = np.r_[-np.inf, centroids.sum(axis=1)[sum_order], np.inf]
    centroid_deviations = n_dims * centroids.std(axis=1)
    sums = vectors.sum(axis=1)
    deviations = n_dims * vectors.std(axis=1)

    right = np.searchsorted(centroid_sums, sums)
    left = right - 1
    clusters = np.zeros(n_vectors, np.int64)
    distances = np.full(n_vectors, LONG_MAX)
    rows, n_evaluated = np.arange(n_vectors), 0
    while len(rows):
        left_gap = sums[rows] - centroid_sums[left[rows]]
        right_gap = centroid_sums[right[rows]] - sums[rows]
        slack = (
            n_dims * (1 + FLOAT_TOLERANCE) * distances[rows]
            - np.minimum(left_gap, right_gap) ** 2
        )

        # Mean bound: if the nearer side is too far away, so is every unvisited centroid.
        is_active = slack >= 0
        rows = rows[is_active]
        slack = slack[is_active]
        step_left = (left_gap < right_gap)[is_active]
        candidates = sum_order[np.where(step_left, left[rows], right[rows]) - 1]
        left[rows] -= step_left
        right[rows] += ~step_left

        # Deviation bound: prunes only the current candidate.
        row_dev = deviations[rows]
        candidate_dev = centroid_deviations[candidates]
        within_bound = np.abs(row_dev - candidate_dev) - FLOAT_TOLERANCE * (
            row_dev + candidate_dev + 1
        ) <= np.sqrt(slack)
        eval_rows = rows[within_bound]
        candidates = candidates[within_bound]

        differences = vectors[eval_rows] - centroids[candidates]
        sq_distances = np.einsum("ij,ij->i", differences, differences)
        wins_tie = (sq_distances == distances[eval_rows]) & (
            candidates < clusters[eval_rows]
        )
        is_better = (sq_distances < distances[eval_rows]) | wins_tie
        clusters[eval_rows[is_better]], distances[eval_rows[is_better]] = (
            candidates[is_better],
            sq_distances[is_better],
        )
        n_evaluated += len(eval_rows)
    return NearestCentroidResult(clusters, distances, n_evaluated)


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Quantize valid embeddings to integers and materialize them for reuse across iterations."""
    spark = embeddings.sparkSession
    components = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vectors = embeddings.filter((size(components) == dimensions) & is_finite).select(
        "vec_id", transform(components, lambda x: floor(x * scale)).alias("vector")
    )
    staging_dir = new_run_folder(spark, "vectors")
    vectors.write.parquet(staging_dir)
    vectors = spark.read.schema(vectors.schema).parquet(staging_dir)

    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    if n_over_limit := vectors.filter(squared_norm > float(MAX_VECTOR_NORM**2)).count():
        raise ValueError(
            f"{n_over_limit} scaled vectors are too long; use a smaller scale."
        )
    return vectors


def _compute_cluster_totals(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's component sums, size and inertia as arbitrary-precision integers."""
    cell_totals = (
        vectors.select("vector")
        .mapInArrow(
            partial(_compute_partial_totals, centroids=centroids),
            "cell long, total decimal(38, 0)",
        )
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for cell, total in cell_totals.collect():
        totals.flat[cell] = int(total)
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate cluster totals for one partition and yield the non-zero cells of the matrix."""
    n_clusters, dimensions = centroids.shape
    totals = np.zeros((n_clusters, dimensions + 2), object)
    for batch in batches:
        vectors = _to_matrix(batch["vector"], dimensions)
        clusters, distances, _ = find_nearest_centroids(vectors, centroids)
        sums = np.zeros((n_clusters, dimensions + 1), np.int64)
        np.add.at(sums, clusters, np.c_[vectors, np.ones_like(clusters)])
        totals[:, :-1] += sums.astype(object)
        np.add.at(totals[:, -1], clusters, distances.astype(object))
    cells = np.flatnonzero(totals)
    yield pa.record_batch(
        {
            "cell": cells,
            "total": pa.array(totals.flat[cells].tolist(), pa.decimal128(38, 0)),
        }
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)
