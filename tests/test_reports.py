"""Tests for the sales, delivery and cylinder reports."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from cylmart.reports import cylinders, duckdb_sql, queries
from cylmart.schemas import LOGISTICS, ORDER_LINES, ORDERS
from cylmart.sources.store import open_tables
from cylmart.warehouse.duckdb_sql import SALES_WITH_PRODUCTS
from tests.builders import SAMPLE_TABLES, write_tables
from tests.comparison import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted_rows,
    run_sql,
)


@parametrize_queries(
    {
        queries.describe_revenue: duckdb_sql.REVENUE_STATISTICS,
        queries.avg_revenue_by_type: duckdb_sql.AVERAGE_REVENUE_BY_TYPE,
        queries.avg_revenue_by_category: duckdb_sql.AVERAGE_REVENUE_BY_CATEGORY,
        queries.revenue_by_area_rollup: duckdb_sql.AREA_ROLLUP,
        queries.branch_monthly_growth: duckdb_sql.BRANCH_GROWTH,
        queries.top_customers_by_salesperson: duckdb_sql.TOP_CUSTOMERS,
        queries.payment_mix_by_month: duckdb_sql.PAYMENT_MIX,
        queries.customer_retention: duckdb_sql.RETENTION,
        queries.driver_delivery_times: duckdb_sql.DELIVERY_TIMES,
        queries.undelivered_orders: duckdb_sql.BACKLOG,
        queries.cylinders_outstanding: duckdb_sql.OUTSTANDING_LOANS,
        queries.cylinder_turnaround: duckdb_sql.TURNAROUND,
        queries.cylinder_double_bookings: duckdb_sql.DOUBLE_BOOKINGS,
        queries.inventory_history: duckdb_sql.DAILY_INVENTORY,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_approx_quartiles_have_rank_error_within_one_percent(spark, data_dir):
    sql = f"SELECT producttype, list_sort(list(revenue)) FROM ({SALES_WITH_PRODUCTS}) WHERE revenue NOTNULL GROUP BY 1"
    revenues_by_type = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    estimates = queries.approx_revenue_quantiles(spark, data_dir).collect()
    assert sorted(str(row.producttype) for row in estimates) == sorted(
        map(str, revenues_by_type)
    )
    for product_type, count, *quantiles in estimates:
        values = revenues_by_type[product_type]
        assert (count, quantiles[0], quantiles[-1]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quantiles[1:]):
            assert bisect_left(values, estimate) <= (probability + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.01) * count - 1


def test_approx_distinct_counts_are_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    exact_counts = {
        (row["branchid"], row["month"]): row
        for row in run_sql(duckdb_sql.ACTIVE_CUSTOMERS, data_dir).to_pylist()
    }
    for estimate in queries.approx_active_customers(spark, data_dir).collect():
        expected = exact_counts.pop((estimate.branchid, estimate.month))
        assert estimate.linecount == expected["linecount"]
        for column in ("customers", "cylinders"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.05, abs=2)
    assert not exact_counts


def test_double_bookings_match_reference_sql_when_hot_keys_are_split_into_blocks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(cylinders, "ORDER_BLOCK_BITS", 5)
    bookings_df = cylinders.find_double_bookings(
        open_tables(spark, odd_dir), busy_from=10
    )
    assert_matches_sql(bookings_df, duckdb_sql.DOUBLE_BOOKINGS, odd_dir)


def test_reports_reflect_single_cylinder_loan_history(spark, tmp_path):
    # The cylinder is on loan August 1-3 and 3-5, double-booked on the 4th, and never returned after delivery on the 7th.
    loan_periods = [
        ("2024-08-01", "2024-08-03"),
        ("2024-08-03", "2024-08-05"),
        ("2024-08-04", "2024-08-06"),
    ]
    deliveries = [
        (logistics_id, 1, *period)
        for logistics_id, period in enumerate([*loan_periods, ("2024-08-07", None)], 1)
    ]
    history = {
        LOGISTICS: deliveries,
        ORDERS: [
            (logistics_id, 1, 7, "DR", day, logistics_id, 1, day)
            for logistics_id, _, day, _ in deliveries
        ],
        ORDER_LINES: [(order_id, "A1", None) for order_id in (1, 2, 2, 3, 4)],
    }
    database = open_tables(spark, write_tables(tmp_path, {**SAMPLE_TABLES, **history}))
    assert collect_sorted_rows(cylinders.find_double_bookings(database)) == [
        ("A1", 3, 7, "2024-08-04", 1, 0)
    ]
    assert collect_sorted_rows(cylinders.compute_turnaround(database)) == [
        (1, 1, 1, 4, 3, 2.0, 2, 0.5)
    ]
    outstanding_df = cylinders.get_outstanding_loans(database, as_of=date(2024, 9, 7))
    assert collect_sorted_rows(outstanding_df) == [
        (7, "Old Clinic", 1, 1, 0, 1, 0, "2024-08-07")
    ]
    inventory_df = cylinders.compute_daily_inventory(
        database, date(2024, 8, 2), date(2024, 8, 8)
    ).filter("productid = 1")
    assert [
        unavailable
        for _, unavailable in collect_sorted_rows(
            inventory_df, "dateid", "unavailablequantity"
        )
    ] == [1, 1, 1, 1, 0, 1, 1]
