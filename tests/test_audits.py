"""Tests for the data consistency audits."""

from cylmart.audits import duckdb_sql, queries
from cylmart.audits.customers import find_duplicate_groups
from cylmart.warehouse.queries import fact_sales
from tests.builders import create_df
from tests.comparison import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted_rows,
)


@parametrize_queries(
    {
        queries.facts_reconciliation: duckdb_sql.RECONCILED_FACTS,
        queries.orphan_key_audit: duckdb_sql.ORPHAN_KEYS,
        queries.sales_coverage_audit: duckdb_sql.SALES_COVERAGE,
        queries.document_number_reuse: duckdb_sql.REUSED_DOCUMENT_NUMBERS,
        queries.price_outlier_audit: duckdb_sql.PRICE_OUTLIERS,
        queries.customer_duplicate_groups: duckdb_sql.DUPLICATE_CUSTOMERS,
    }
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_counted_lines_reconcile_with_sales_fact(spark, odd_dir):
    counted_df = queries.sales_coverage_audit(spark, odd_dir).filter(
        "outcome = 'counted'"
    )
    sales_totals = collect_sorted_rows(
        fact_sales(spark, odd_dir), "sum(quantity)", "sum(revenue)"
    )
    assert (
        collect_sorted_rows(counted_df, "sum(linecount)", "sum(amount)") == sales_totals
    )


def test_groups_customers_transitively_by_name_and_contact_number(spark):
    # All names and contact numbers are synthetic.
    customers = [
        (4, "Acme Gas", None),
        (3, "ACMEGAS ", "(0000) 111-222"),
        (2, "Acme Trading", "0000111222"),
        (5, "Peña", "123456"),
        (6, "PEÑA", "123456"),
        (7, " ", "000111222"),
        (8, "", None),
    ]
    groups_df = find_duplicate_groups(
        create_df(
            spark,
            "customerid bigint, customername string, contactnumber string",
            customers,
        )
    )
    singletons = [(customerid, customerid, 1) for customerid in (5, 6, 7, 8)]
    assert collect_sorted_rows(groups_df, "customerid", "groupid", "groupsize") == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        *singletons,
    ]
