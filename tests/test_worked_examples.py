"""Tests for reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from cylmart.audits import queries as audits
from cylmart.complaints import queries as complaints
from cylmart.reports import queries as reports
from cylmart.schemas import (
    AREAS,
    BRANCHES,
    COMPLAINTS,
    CUSTOMERS,
    CYLINDERS,
    LOGISTICS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from tests.builders import SAMPLE_TABLES, complaint, write_tables
from tests.comparison import collect_sorted_rows

# Branch 3 references an unknown area, so its order is delivered but excluded from sales. Customer 99, payment 9,
# driver 9, logistics ID 99 and serial Z9 are also orphan keys. Order 3 has zero revenue, and order 6 has a null price.
EXAMPLE_TABLES = {
    **SAMPLE_TABLES,
    AREAS: [
        (1, "North", "Upland", "Hilltown", "Centre"),
        (2, "North", "Upland", None, None),
    ],
    BRANCHES: [(1, "Main", None, 1), (2, "Annex", None, 2), (3, "Lost", None, 9)],
    PRODUCTS: [
        (1, "Oxygen", "Medical"),
        (2, "Argon", "Industrial"),
        (3, None, "Special"),
    ],
    CYLINDERS: [
        ("A1", 1, 1, "Available"),
        ("B2", 2, 1, "Available"),
        ("C3", 3, None, "Retired"),
    ],
    CUSTOMERS: [
        (7, "Clinic", "Dealer", None, 1, None, "Active", 1),
        (8, "Foundry", None, None, 1, None, "Active", 1),
    ],
    ORDERS: [
        (1, 1, 7, "DR-1", "2023-12-30", 21, 1, "2023-12-30"),
        (2, 1, 8, "DR-1", "2024-01-10", 22, 1, "2024-01-10"),
        (3, 2, 99, "dr-1", "2024-02-01", 23, 1, "2024-02-01"),
        (4, 2, 7, "N/A", "2024-03-05", 24, 9, "2024-03-05"),
        (5, 3, 8, "N/A", "2024-03-05", 25, 1, "2024-03-05"),
        (6, 1, 7, "N/A", "2024-03-06", 99, 1, "2024-03-06"),
        (7, 1, 8, "DR-7", "2024-03-07", 24, 1, "2024-03-07"),
    ],
    ORDER_LINES: [
        (1, "A1", "100"),
        (2, "A1", "100"),
        (2, "B2", "150"),
        (3, "B2", "0"),
        (4, "B2", "75"),
        (4, "B2", "75"),
        (4, "Z9", "5"),
        (5, "B2", "151"),
        (6, "C3", None),
    ],
    LOGISTICS: [
        (21, 1, "2024-01-03", "2024-01-08"),
        (22, 1, "2024-01-10", None),
        (23, 1, "2024-01-31", "2024-02-02"),
        (24, None, None, None),
        (25, 9, "2024-03-05", "2024-03-05"),
    ],
    COMPLAINTS: [
        complaint("A1", 1, "2024-01-02", ["Leak", "Odor"], True),
        complaint("A1", 2, "2024-01-10", ["Leak", "Leak"], False),
        complaint("A1", 3, "2024-01-09", ["Odor", "Gauge"]),
        complaint("Z9", 1, "2024-02-30", [""]),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), EXAMPLE_TABLES)


def test_avg_revenue_breaks_ties_by_name_and_ranks_nulls_last(spark, folder):
    assert collect_sorted_rows(reports.avg_revenue_by_type(spark, folder)) == [
        ("Argon", 100, 1),
        ("Oxygen", 100, 2),
    ]
    expected_by_category = [
        ("Industrial", 100, 1),
        ("Medical", 100, 2),
        ("Special", None, 3),
    ]
    assert (
        collect_sorted_rows(reports.avg_revenue_by_category(spark, folder))
        == expected_by_category
    )


def test_growth_spans_year_boundary_and_is_null_after_missing_or_zero_revenue_month(
    spark, folder
):
    assert collect_sorted_rows(reports.branch_monthly_growth(spark, folder)) == [
        (1, "2023-12", "Main", 1, "100.00", None, None, "100.00"),
        (1, "2024-01", "Main", 2, "250.00", "100.00", 1.5, "250.00"),
        (1, "2024-03", "Main", 1, "0.00", None, None, "250.00"),
        (2, "2024-02", "Annex", 1, "0.00", None, None, "0.00"),
        (2, "2024-03", "Annex", 2, "150.00", "0.00", None, "150.00"),
    ]


def test_top_customers_breaks_ties_by_lowest_id(spark, folder):
    expected = [("Seller One", 1, 7, "Clinic", "250.00", 0.5)]
    assert (
        collect_sorted_rows(
            reports.top_customers_by_salesperson(spark, folder, count=1)
        )
        == expected
    )


def test_unknown_payments_and_customers_form_null_groups(spark, folder):
    assert collect_sorted_rows(reports.payment_mix_by_month(spark, folder)) == [
        ("2023-12", "Cash", "Dealer", 1, "100.00", 50, 1),
        ("2024-01", "Cash", None, 2, "250.00", 100, 1),
        ("2024-02", "Cash", None, 1, "0.00", 50, None),
        ("2024-03", None, "Dealer", 2, "150.00", 100, 1),
        ("2024-03", "Cash", "Dealer", 1, "0.00", 0, 0),
    ]


def test_rollup_depth_distinguishes_null_city_from_province_subtotal(spark, folder):
    assert collect_sorted_rows(reports.revenue_by_area_rollup(spark, folder)) == [
        (0, None, None, None, None, 7, "500.00", 3),
        (1, "North", None, None, None, 7, "500.00", 3),
        (2, "North", "Upland", None, None, 7, "500.00", 3),
        (3, "North", "Upland", None, None, 3, "150.00", 2),
        (3, "North", "Upland", "Hilltown", None, 4, "350.00", 2),
        (4, "North", "Upland", None, None, 3, "150.00", 2),
        (4, "North", "Upland", "Hilltown", "Centre", 4, "350.00", 2),
    ]


def test_cohort_retention_includes_inactive_months_and_returning_customers(
    spark, folder
):
    assert collect_sorted_rows(
        reports.customer_retention(spark, folder).filter("cohort <> '2024-01'")
    ) == [
        ("2023-12", "2023-12", 0, 1, 1, 1, "100.00"),
        ("2023-12", "2024-01", 1, 1, 0, 0, "0.00"),
        ("2023-12", "2024-02", 2, 1, 0, 0, "0.00"),
        ("2023-12", "2024-03", 3, 1, 1, 1, "150.00"),
        ("2024-02", "2024-02", 0, 1, 1, 1, "0.00"),
        ("2024-02", "2024-03", 1, 1, 0, 0, "0.00"),
    ]


def test_delivery_before_order_date_is_counted_but_excluded_from_delivery_times(
    spark, folder
):
    assert collect_sorted_rows(reports.driver_delivery_times(spark, folder)) == [
        (1, "2024-01", "Courier One", 3, 1, 1, 2, 4, 4),
        (9, "2024-03", None, 1, 1, 0, 0, 0, 0),
    ]


def test_undelivered_orders_include_those_missing_lines_prices_or_logistics(
    spark, folder
):
    assert collect_sorted_rows(
        reports.undelivered_orders(spark, folder, date(2024, 3, 10))
    ) == [
        (4, 2, 7, "2024-03-05", True, 5, 3, "155.00"),
        (6, 1, 7, "2024-03-06", False, 4, 1, None),
        (7, 1, 8, "2024-03-07", True, 3, 0, None),
    ]


def test_tags_are_deduplicated_per_complaint_and_invalid_date_has_null_month(
    spark, folder
):
    assert collect_sorted_rows(complaints.complaint_tags_by_month(spark, folder)) == [
        (None, None, 1, 1, 0, 0, None),
        ("2024-01", "Gauge", 1, 1, 0, 0, None),
        ("2024-01", "Leak", 2, 1, 2, 1, 0.5),
        ("2024-01", "Odor", 2, 1, 1, 1, 1),
    ]


def test_complaint_rate_excludes_unknown_serials(spark, folder):
    assert collect_sorted_rows(complaints.complaint_rate_by_product(spark, folder)) == [
        (1, 1, 1, 2, 3, 1, 1, 1500),
        (2, 1, 1, 5, 0, 0, 0, 0),
        (3, None, 1, 1, 0, 0, 0, 0),
    ]


def test_complaint_matches_latest_delivery_on_or_before_complaint_date(spark, folder):
    assert collect_sorted_rows(complaints.complaint_last_delivery(spark, folder)) == [
        ("A1", 1, *[None] * 6),
        ("A1", 2, 2, 8, 1, 1, "2024-01-10", 0),
        ("A1", 3, 1, 7, 1, 1, "2024-01-03", 6),
        ("Z9", 1, *[None] * 6),
    ]


def test_open_complaints_report_lists_only_open_faults_and_derives_status_from_deliveries(
    spark, folder
):
    assert collect_sorted_rows(
        complaints.cylinders_with_open_complaints(spark, folder)
    ) == [
        ("A1", 3, 1, 1, 3, ["Gauge", "Odor"], True, "Unavailable"),
        ("Z9", 1, 1, 0, 1, [], False, None),
    ]


def test_reconciliation_reports_groups_missing_from_either_fact_table(spark, folder):
    assert collect_sorted_rows(audits.facts_reconciliation(spark, folder)) == [
        ("20231230", 7, 1, 1, 1, "both", 1, "100.00", 0, 0, 0),
        ("20240110", 8, 1, 1, 1, "both", 1, "100.00", 1, 0, 1),
        ("20240110", 8, 1, 2, 1, "both", 1, "150.00", 1, 0, 1),
        ("20240201", 99, 2, 2, 1, "both", 1, "0.00", 0, 0, 0),
        ("20240305", 7, 2, 2, 1, "both", 2, "150.00", 0, 0, 0),
        ("20240305", 8, 9, 2, 1, "logistics_only", None, None, 1, 1, None),
        ("20240306", 7, 1, 3, None, "sales_only", 1, None, None, None, None),
    ]


def test_null_and_unknown_keys_are_orphans(spark, folder):
    assert collect_sorted_rows(audits.orphan_key_audit(spark, folder)) == [
        ("inventory", "cylindertypeid", None, 1, "20240919", "20240919"),
        ("logistics", "areaid", 9, 1, "20240305", "20240305"),
        ("logistics", "customerid", 99, 1, "20240201", "20240201"),
        ("logistics", "driverid", None, 1, "20240305", "20240305"),
        ("logistics", "driverid", 9, 1, "20240305", "20240305"),
        ("sales", "customerid", 99, 1, "20240201", "20240201"),
        ("sales", "cylindertypeid", None, 1, "20240306", "20240306"),
        ("sales", "paymentid", 9, 1, "20240305", "20240305"),
    ]


def test_document_number_reuse_is_case_sensitive(spark, folder):
    assert collect_sorted_rows(audits.document_number_reuse(spark, folder)) == [
        ("DR-1", 2, 2, 1, 1, "2023-12-30", "2024-01-10", "350.00"),
        ("N/A", 3, 2, 3, 4, "2024-03-05", "2024-03-06", "306.00"),
    ]


def test_price_outlier_audit_uses_lower_median_and_inclusive_bounds(spark, tmp_path):
    prices = [None, "-1", "49.99", "50", "100", "100.01", "200", "200.01"]
    lines = [
        *((10, "A1", price) for price in prices),
        (10, "B2", "0"),
        (10, "B2", "0"),
        (10, "Z9", None),
    ]
    outliers_df = audits.price_outlier_audit(
        spark, write_tables(tmp_path, {**SAMPLE_TABLES, ORDER_LINES: lines})
    )
    assert collect_sorted_rows(
        outliers_df, "serialno", "price", "usualprice", "reason"
    ) == [
        ("A1", None, "100.00", "missing"),
        ("A1", "-1.00", "100.00", "not_positive"),
        ("A1", "200.01", "100.00", "high"),
        ("A1", "49.99", "100.00", "low"),
        *[("B2", "0.00", None, "not_positive")] * 2,
    ]
