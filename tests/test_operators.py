"""Tests comparing distributed operators with plain Python results on the same input."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from cylmart.operators import sampling
from cylmart.operators.components import connected_components
from cylmart.operators.grouping import first_per_key, last_per_key
from cylmart.operators.joins import (
    null_safe_anti_join,
    filter_by_id_range,
    null_safe_semi_join,
    salted_join,
)
from cylmart.operators.ordering import add_row_numbers, add_running_totals_in_blocks
from cylmart.operators.statistics import describe
from tests.builders import create_df
from tests.comparison import collect_sorted_rows


@pytest.fixture(autouse=True)
def several_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_first_and_last_per_key_return_entire_rows(spark):
    df = create_df(
        spark,
        "key string, at int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 1, "y")],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 2, "x"),
    ]


def test_null_safe_joins_match_null_keys_only_to_nulls(spark):
    left_df = create_df(spark, "a int, b int", [(1, None), (1, 0), (None, None)])
    right_df = create_df(spark, "a int, b int", [(1, None), (1, None)])
    assert collect_sorted_rows(null_safe_semi_join(left_df, right_df, ["a", "b"])) == [
        (1, None)
    ]
    assert collect_sorted_rows(null_safe_anti_join(left_df, right_df, ["a", "b"])) == [
        (None, None),
        (1, 0),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_hot", ["key = 'known'", "key = 'unknown'"])
def test_salted_join_matches_unsalted_join(spark, how, is_hot):
    df = create_df(
        spark,
        "key string, id int",
        [(key, n) for key in ("known", "unknown", None) for n in (1, 1, None)],
    )
    lookup_df = create_df(
        spark, "key string, name string", [("known", "a"), ("unused", "b")]
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", is_hot, "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_id_range_filter_is_inclusive(spark):
    assert collect_sorted_rows(
        filter_by_id_range(spark.range(9), spark.range(3, 6, 2), "id")
    ) == [(3,), (4,), (5,)]
    assert filter_by_id_range(spark.range(9), spark.range(0), "id").isEmpty()


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    rows = [(Random(i).choice([0, 0, 0, i]), f"file {i}") for i in range(2000)]
    numbered_df = add_row_numbers(
        create_df(spark, "second int, name string", rows),
        ["second", "name"],
        "id",
        first=2**40,
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), 2**40)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_running_totals_accumulate_across_blocks(spark):
    rng = Random(0)
    rows = sorted(
        (rng.choice("aaab"), rng.randrange(6), position, rng.randint(-3, 5))
        for position in range(300)
    )
    expected_totals = [
        total
        for _, group in groupby(rows, lambda row: row[0])
        for total in accumulate(r[3] for r in group)
    ]
    deltas_df = create_df(spark, "key string, block int, place int, step int", rows)
    result_df = add_running_totals_in_blocks(
        deltas_df, ["key"], ["block"], ["place"], {"total": "step"}
    )
    assert collect_sorted_rows(result_df) == [
        (*row, total) for row, total in zip(rows, expected_totals)
    ]


def test_connected_components_handles_long_shuffled_chains_and_star_graphs(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (900, 500),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 600), 900]
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize("size", [2, 3, 4, 5, 1001])
def test_describe_matches_numpy(spark, size):
    rng = Random(size)
    values = [
        rng.choice([0.0, 7.0, rng.gauss(0, 1e6), 1e9 + rng.random()])
        for _ in range(size)
    ]
    (row,) = describe(
        create_df(spark, "x double", [(value,) for value in [*values, None]]), ["x"]
    ).collect()
    expected = [
        size,
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert list(row[1:]) == pytest.approx(expected, rel=1e-9)


def test_describe_handles_single_value_and_all_null_columns(spark):
    assert collect_sorted_rows(
        describe(create_df(spark, "one int, unset int", [(4, None)]), ["one", "unset"])
    ) == [
        ("one", 1, 4, None, 4, 4, 4, 4, 4),
        ("unset", 0, *[None] * 7),
    ]


def test_train_test_split_is_deterministic_and_splits_duplicate_rows(spark):
    df = spark.range(6000).selectExpr("if(id < 3000, -1, id) AS id")
    split_rows = collect_sorted_rows(sampling.train_test_split(df, 0.33, seed=42))
    assert split_rows == collect_sorted_rows(
        sampling.train_test_split(df.repartition(7), 0.33, seed=42)
    )
    assert split_rows != collect_sorted_rows(
        sampling.train_test_split(df, 0.33, seed=43)
    )
    assert split_rows[:2] == [(-1, "test", 990), (-1, "train", 2010)]
    assert Counter(split for _, split, _ in split_rows[2:])["test"] == pytest.approx(
        990, abs=80
    )


def test_expand_copies_preserves_counts_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 4)
    copy_counts = {"a": 1, "b": 4, "c": 9}
    expanded_df = sampling.expand_copies(
        create_df(spark, "name string, copies bigint", copy_counts.items())
    )
    assert Counter(name for (name,) in expanded_df.collect()) == copy_counts
