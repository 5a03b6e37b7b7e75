"""Tests for building, loading and querying the warehouse."""

import json
from datetime import date

import pytest

from cylmart.functions.dates import business_today
from cylmart.schemas import (
    INVENTORY_FACT,
)
from cylmart.sources.store import open_tables
from cylmart.warehouse import duckdb_sql, queries
from cylmart.warehouse.facts import build_inventory_fact
from cylmart.warehouse.json_rows import read_json_rows, write_json_rows
from tests.comparison import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted_rows,
)

RUN_DATE = date(2024, 9, 19)


@parametrize_queries(
    {
        queries.fact_sales: duckdb_sql.SALES,
        queries.fact_inventory: duckdb_sql.INVENTORY,
        queries.fact_logistics: duckdb_sql.SAME_DAY_LOGISTICS,
        queries.dim_date: duckdb_sql.CALENDAR,
        queries.sales_fact_replay: duckdb_sql.SALES_VERSIONS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_inventory_snapshot_date_defaults_to_today(spark, small_dir):
    start_date = business_today()
    snapshot_df = build_inventory_fact(open_tables(spark, small_dir))
    assert snapshot_df.columns == INVENTORY_FACT.columns
    assert (
        start_date <= date.fromisoformat(snapshot_df.first().dateid) <= business_today()
    )


def test_dim_date_contains_only_run_date_for_empty_database(spark, empty_dir):
    dim_date_df = queries.dim_date(spark, empty_dir, run_date=date(2024, 1, 31))
    assert collect_sorted_rows(dim_date_df) == [
        ("20240131", "2024-01-31", "January_2024", "December_2023")
    ]


def test_result_with_mixed_types_is_serialized_to_json(spark, tmp_path):
    result_df = spark.sql(
        r"""SELECT 'a "b"\n' AS `odd``name`, -0.50 AS cents, -150.99 AS debt, 1.5D AS litres, true AS flag,
                   DATE '2024-02-29' AS day, TIMESTAMP_NTZ '2024-02-29 08:30:00' AS at, array('x') AS tags, NULL"""
    )
    write_json_rows(result_df, str(tmp_path))
    columns, json_df = read_json_rows(spark, str(tmp_path))
    assert columns == result_df.columns
    expected = [
        'a "b"\n',
        0,
        -150,
        1.5,
        True,
        "2024-02-29",
        "2024-02-29 08:30:00",
        ["x"],
        None,
    ]
    assert [json.loads(json_row) for (json_row,) in json_df.collect()] == [expected]
