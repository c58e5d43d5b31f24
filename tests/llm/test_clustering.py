import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from formcheck.llm.clustering import (
    cluster_vectors,
    embedding_clusters,
    find_nearest_centroids,
)
from formcheck.llm.clustering_sql import EMBEDDING_CLUSTERS
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def assert_matches_brute_force(vectors, centroids):
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    result = find_nearest_centroids(vectors, centroids)
    assert result.clusters.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()
    return result


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 5), st.integers(1, 9), st.sampled_from([1, 10**8]))
def test_nearest_centroids_match_brute_force_including_ties(
    data, dimensions, n_clusters, magnitude
):
    vectors, centroids = (
        data.draw(arrays(np.int64, (n, dimensions), elements=st.integers(-2, 2)))
        for n in (20, n_clusters)
    )
    assert_matches_brute_force(vectors * magnitude, centroids * magnitude)
    assert_matches_brute_force(vectors + magnitude, centroids + magnitude)


@pytest.mark.parametrize(
    "pattern", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["means", "deviations"]
)
def test_each_bound_prunes_most_distance_computations(pattern):
    rng = np.random.default_rng(1)
    centroids = rng.permutation(64)[:, None] * 20 * np.array(pattern)
    vectors = centroids[rng.integers(64, size=500)] + rng.integers(-3, 4, (500, 4))
    assert assert_matches_brute_force(vectors, centroids).n_measured < 500 * 64 / 8


def test_sample_matches_sql(spark, sample_dir):
    result = embedding_clusters(spark, sample_dir)
    assert_matches_sql(result, EMBEDDING_CLUSTERS, sample_dir, "embeddings")
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


@pytest.mark.parametrize("n_good", [0, 3, 60])
def test_edge_case_vectors_match_sql(spark, tmp_path, n_good):
    rng = np.random.default_rng(2)
    # Two thirds of the vectors are equal, so some initial centroids coincide, leaving empty clusters.
    valid = [
        (n, [0.25] * 64 if n % 3 else rng.normal(size=64).tolist())
        for n in range(n_good)
    ]
    invalid = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([x] + [0.5] * 63 for x in (None, NAN, -INFINITY)),
    ]
    rows = valid + valid[:5] + [(1000 + n, vector) for n, vector in enumerate(invalid)]
    with_conflicting_columns(make_embeddings(spark, rows)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = embedding_clusters(spark, str(tmp_path))
    assert_matches_sql(result, EMBEDDING_CLUSTERS, str(tmp_path), "embeddings")


def test_means_round_down_and_null_id_sorts_last_in_initialization(spark):
    rows = [(None, [-4.0]), (7, [-1.0])]
    result = cluster_vectors(
        make_embeddings(spark, rows), n_clusters=1, dimensions=1, scale=1
    )
    assert (result.centroids.tolist(), result.sizes, result.inertias) == (
        [[-3]],
        [2],
        [5],
    )
    initial = cluster_vectors(
        make_embeddings(spark, rows), rounds=0, dimensions=1, scale=1
    )
    assert set(initial.assignments.collect()) == {(7, 0, 0), (None, 1, 0)}


def test_inertia_can_exceed_64_bits_but_distance_overflow_raises(spark):
    rows = [(n, [(-1.0) ** n * 1.5e9]) for n in range(10)]
    result = cluster_vectors(
        make_embeddings(spark, rows), n_clusters=1, dimensions=1, scale=1
    )
    assert result.inertias == [10 * 1_500_000_000**2]
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(make_embeddings(spark, [(1, [-1e300])]), dimensions=1)
