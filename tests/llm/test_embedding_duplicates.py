import math

import numpy as np
import pytest

from cylmart.llm import duckdb_sql, queries
from cylmart.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalize_vectors,
)
from cylmart.llm.embedding_duplicates import group_similar_vectors
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import table


def sample_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_duplicates(spark, sample_dir),
        duckdb_sql.VECTOR_GROUPS,
        sample_dir,
    )


def test_groups_match_brute_force_when_buckets_are_split(spark, tmp_path):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(40, 48)))
    loose_cluster, tight_cluster = (
        sample_vectors_at_cosine(centroids[[n] * 70], cosine, rng)
        for n, cosine in ((0, 0.973), (1, 0.999))
    )
    near_threshold = [
        sample_vectors_at_cosine(centroids[2:20], 0.9501, rng),
        sample_vectors_at_cosine(centroids[20:], 0.9499, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                centroids,
                loose_cluster,
                tight_cluster,
                *near_threshold,
                loose_cluster[:9],
                loose_cluster[:3],
                4 * tight_cluster[:2],
            ]
        )
    )
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_matches_sql(
        group_similar_vectors(embeddings_df, cell_size=16),
        duckdb_sql.VECTOR_GROUPS,
        str(tmp_path),
    )


def test_handles_edge_case_vectors_and_ids(spark, small_batches):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
    ]
    dissimilar_rows = [(30, [1.0, 2.0, 0.0]), (31, [-1.0, -2.0])]
    all_rows = [
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
        *similar_rows,
        *dissimilar_rows,
    ]
    embeddings_df = table(spark, "vec_id int, embedding array<double>", all_rows)
    assert collect_sorted_rows(group_similar_vectors(embeddings_df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows),
        *((vec_id, 0, vec_id, True) for vec_id, _ in dissimilar_rows),
    ]
    assert group_similar_vectors(embeddings_df.limit(0)).count() == 0


@pytest.mark.parametrize("dimensions", [5, 64, 200])
def test_pairs_at_threshold_share_an_lsh_bucket(dimensions):
    rng = np.random.default_rng(dimensions)
    unit_vectors = normalize_vectors(rng.normal(size=(500, dimensions)))
    left_buckets = CrossPolytopeLSH().buckets(unit_vectors)
    right_buckets = CrossPolytopeLSH().buckets(
        sample_vectors_at_cosine(unit_vectors, 0.95, rng)
    )
    assert (
        (left_buckets == right_buckets[..., :1])
        | (right_buckets == left_buckets[..., :1])
    ).any(axis=(1, 2)).mean() >= 0.998


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)), np.array(signs) / 4)
