import random
import re

import numpy as np
import pytest

from cylmart.llm import duckdb_sql, queries
from cylmart.llm.bloom import BloomFilter
from cylmart.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_occurrences,
    measure_contamination,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    table,
    build_rows_with_edge_cases,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(100, 25)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def get_ngrams(words: tuple[str, ...], size: int) -> list[tuple[str, ...]]:
    return [words[i : i + size] for i in range(len(words) - size + 1)]


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(len(split_words(item_text)), 10)
        passages = set(get_ngrams(split_words(item_text), size)) - {()}
        for start, window in enumerate(get_ngrams(words, size)):
            if window in passages:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        duckdb_sql.CONTAMINATION,
        sample_dir,
    )


def test_contamination_matches_brute_force_search(spark):
    question_words = QUESTION.split()
    items = [(9, QUESTION), (10, " ".join(question_words[5:])), (10, "Two, three!")]
    items += [(None, "école"), (3, None), (4, "?!"), (9, QUESTION)]
    texts = [
        generate_text(1, 40),
        f"{generate_text(2, 20)} {QUESTION.upper()} {generate_text(3, 20)}",
        "--".join(question_words[:10]),
        " ".join(question_words[:9]),
        " ".join(
            [
                *question_words[9:12],
                "gap",
                *question_words[:12],
                "gap",
                *question_words[13:],
            ]
        ),
        " ".join(reversed(question_words)),
        f"{generate_text(4, 90_000)} {QUESTION}",
    ]
    rows = [*build_rows_with_edge_cases(texts), (None, QUESTION), (0, QUESTION)]
    expected = [
        (doc_id, *compute_expected_contamination(text, items)) for doc_id, text in rows
    ]
    corpus_df = documents(spark, rows)
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    assert [hits for _, _, hits, _ in expected[:7]] == [0, 25, 10, 0, 24, 0, 25]
    assert collect_sorted_rows(
        measure_contamination(corpus_df, benchmark_df)
    ) == sort_rows(expected)
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row, metrics in zip(rows, expected) if not metrics[2]
    )


def test_prefix_filter_preserves_all_fuzzy_matches(spark):
    rng = random.Random(2)
    config = MatchConfig(window=7, shingle_words=2, containment=0.66)
    items = [(i, " ".join(rng.choices("abcd", k=rng.randint(3, 9)))) for i in range(8)]
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 30)))) for i in range(60)]

    def is_fuzzy_match(window: tuple, passage: tuple) -> bool:
        passage_shingles = get_ngrams(passage, 2)
        window_shingles = get_ngrams(window, 2)
        slack = config.slack(len(passage_shingles))
        return (
            sum(
                shingle not in window_shingles[max(i - slack, 0) : i + slack + 1]
                for i, shingle in enumerate(passage_shingles)
            )
            <= slack
        )

    passages = [
        (n, passage)
        for n, text in items
        for passage in get_ngrams(split_words(text), min(len(split_words(text)), 7))
    ]
    expected = {
        (doc_id, item_id, start, start + len(passage))
        for doc_id, text in rows
        for item_id, passage in passages
        for start, window in enumerate(get_ngrams(split_words(text), len(passage)))
        if is_fuzzy_match(window, passage)
    }
    occurrences_df = find_occurrences(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items), config
    )
    assert len(expected) > 100
    assert collect_sorted_rows(
        occurrences_df, "doc_id", "int(item_id)", "start", "end"
    ) == sorted(expected)


def test_empty_tables(spark):
    assert collect_sorted_rows(
        measure_contamination(
            documents(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, 2, 0, [])]
    assert (
        measure_contamination(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).selectExpr("id", "xxhash64(id) AS hash")
    all_hashes = hashes_df.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    matched_indices = BloomFilter.of(hashes_df.filter("id < 20000"), "hash").passing(
        all_hashes
    )
    assert np.array_equal(matched_indices[:20_000], np.arange(20_000))
    assert len(matched_indices) < 20_020


def test_rejects_window_smaller_than_shingle_size():
    with pytest.raises(ValueError, match="window"):
        MatchConfig(window=2, shingle_words=3)
