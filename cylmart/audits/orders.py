"""Data quality checks for the order database."""

from pyspark.sql import DataFrame

from cylmart.functions.numbers import sum_money
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate
from cylmart.orders.lookups import join_cylinders
from cylmart.orders.views import with_line_totals_for_subset
from cylmart.schemas import AREAS, BRANCHES, CYLINDERS, ORDER_LINES, ORDERS
from cylmart.sources.tables import Tables

_DOCUMENT_NUMBER_COLUMN = "documentreferencenumber"


def find_reused_document_numbers(database: Tables) -> DataFrame:
    """Return receipt and invoice numbers used on multiple orders, with usage counts, date range and total amount."""
    reused_numbers = aggregate_by(
        database[ORDERS], [_DOCUMENT_NUMBER_COLUMN], uses="count(*)"
    ).filter("uses > 1")
    affected_orders = join_aggregate(
        database[ORDERS], reused_numbers, _DOCUMENT_NUMBER_COLUMN, "left_semi"
    )
    return aggregate_by(
        with_line_totals_for_subset(affected_orders, database[ORDER_LINES]),
        [_DOCUMENT_NUMBER_COLUMN],
        ordercount="count(*)",
        customers="count(DISTINCT customerid)",
        branches="count(DISTINCT branchid)",
        firstorderid="min(orderid)",
        firstdate="min(orderdate)",
        lastdate="max(orderdate)",
        amount=sum_money("amount"),
    )


def compute_sales_coverage(database: Tables) -> DataFrame:
    """Summarize all order lines by branch and outcome: counted in the sales fact, or the first exclusion reason.

    Lines with no matching order have a null branchid.
    """
    enriched_lines = (
        join_cylinders(
            database[ORDER_LINES],
            database[CYLINDERS].selectExpr("serialno", "true AS hascylinder"),
            "left",
        )
        .join(database[ORDERS], "orderid", "left")
        .join(
            database[BRANCHES].selectExpr("branchid", "areaid", "true AS hasbranch"),
            "branchid",
            "left",
        )
        .join(database[AREAS].selectExpr("areaid", "true AS hasarea"), "areaid", "left")
    )
    outcome_expr = (
        "CASE WHEN branchid IS NULL THEN 'unknown_order' WHEN hascylinder IS NULL THEN 'unknown_serial' "
        "WHEN hasbranch IS NULL THEN 'unknown_branch' WHEN hasarea IS NULL THEN 'unknown_area' ELSE 'counted' END"
    )
    return aggregate_by(
        enriched_lines,
        ["branchid", f"{outcome_expr} AS outcome"],
        linecount="count(*)",
        unpricedlines="count_if(price IS NULL)",
        amount=sum_money("price"),
    )
