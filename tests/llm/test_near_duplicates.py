from itertools import combinations

import numpy as np
import pytest

from cylmart.llm import chosen_path, duckdb_sql, queries
from cylmart.llm.arrays import lengths_to_offsets
from cylmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    find_connected_components,
    generate_text,
)


def shingles_of(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_by_brute_force(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= threshold_percent * (
            len(a) + len(b) - len(a & b)
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        duckdb_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )


def test_groups_match_brute_force_when_nodes_and_blocks_overflow(spark, small_batches):
    words = [str(number) for number in range(400)]
    long_text = generate_text(5, 90_000)
    near_threshold = [" ".join(words[:count]) for count in (104, 89)] + [
        " ".join(words[16:104])
    ]
    transitive_chain = [
        " ".join(words[start : start + 100]) for start in range(300, 150, -7)
    ]
    dense_cluster = [
        replace_random_words(generate_text(1, 200), seed, seed % 5)
        for seed in range(120)
    ]
    shared_prefix = [
        f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    texts = [
        *near_threshold,
        *transitive_chain,
        *dense_cluster,
        *shared_prefix,
        *EDGE_CASE_TEXTS * 2,
        "ONE two three",
        long_text,
        long_text + " x",
    ]
    expected = cluster_by_brute_force(texts, 85)
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(0.85, node_size=16, block_size=16),
    )
    assert [component for _, _, component, _ in expected[:3]] == [0, 0, 2]
    assert collect_sorted_rows(groups_df) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    expected = [
        (-3, text),
        (5, other_text),
        (6, None),
        (7, None),
        (8, ""),
        (None, text),
        (9, "a"),
    ]
    corpus_df = documents(
        spark,
        [
            *expected,
            (2, replace_random_words(text, 1, 2)),
            (4, text),
            (4, text),
            (5, other_text),
            (9, "b"),
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def generate_pair_tokens(
    num_pairs: int, num_shared: int, num_unique: int
) -> np.ndarray:
    """Return MinHash signatures for pairs of random shingle sets, with each pair in adjacent rows."""
    rng = np.random.default_rng(0)
    shared_shingles = rng.integers(
        1 << 63, size=(num_pairs, 1, num_shared), dtype=np.uint64
    ).repeat(2, axis=1)
    shingles = np.concatenate(
        [
            shared_shingles,
            rng.integers(1 << 63, size=(num_pairs, 2, num_unique), dtype=np.uint64),
        ],
        axis=2,
    )
    return chosen_path.compute_minhash_signatures(
        shingles.ravel(), lengths_to_offsets([num_shared + num_unique] * 2 * num_pairs)
    )


def test_computed_tree_count_achieves_target_recall():
    signatures = generate_pair_tokens(2000, 170, 15)
    num_trees = chosen_path.num_trees_for_recall(0.9, 0.85, 12)
    roots = (
        np.random.default_rng(1)
        .integers(1 << 63, size=(2000, 1, num_trees), dtype=np.uint64)
        .repeat(2, axis=1)
    )
    nodes, rows = chosen_path.descend_tree(
        roots.ravel(), np.arange(4000).repeat(num_trees), signatures, 12, 0.85
    )
    colliding_rows = rows[(rows % 2 == 0) & np.isin(nodes, nodes[rows % 2 == 1])]
    assert 0.89 < len(set(colliding_rows)) / 2000 < 0.95


def test_prefilter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    similar, dissimilar = (
        chosen_path.compute_sign_sketches(generate_pair_tokens(2000, *sizes))
        for sizes in ((170, 15), (80, 60))
    )
    assert (similar[::2] * similar[1::2]).sum(
        axis=1
    ).min() > chosen_path.compute_prefilter_cutoff(0.85)
    assert (dissimilar[::2] * dissimilar[1::2]).sum(
        axis=1
    ).max() < chosen_path.compute_prefilter_cutoff(0.85)


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(recall=1)
