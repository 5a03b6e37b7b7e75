"""Dimensions built from the current state of the order database. None includes addresses or contact numbers."""

from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import to_date_id, date_literal, format_period
from cylmart.orders.lookups import cylinder_types, payments, get_salespeople
from cylmart.schemas import (
    AREA_DIMENSION,
    AREAS,
    BRANCH_DIMENSION,
    BRANCHES,
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    CYLINDER_TYPE_DIMENSION,
    DRIVER_DIMENSION,
    DRIVERS,
    ORDERS,
    PAYMENT_DIMENSION,
    PRODUCT_DIMENSION,
    PRODUCTS,
)
from cylmart.sources.tables import Table, Tables

_SOURCES = {
    CUSTOMER_DIMENSION: lambda database: database[CUSTOMERS].join(
        get_salespeople(database), "salespersonid"
    ),
    BRANCH_DIMENSION: lambda database: database[BRANCHES],
    PRODUCT_DIMENSION: lambda database: database[PRODUCTS],
    AREA_DIMENSION: lambda database: database[AREAS],
    DRIVER_DIMENSION: lambda database: database[DRIVERS],
    CYLINDER_TYPE_DIMENSION: cylinder_types,
    PAYMENT_DIMENSION: payments,
}


def build_dimension(database: Tables, table: Table) -> DataFrame:
    """Build one of the seven database-sourced dimensions. Customers with no matching salesperson are excluded."""
    return _SOURCES[table](database).selectExpr(*table.columns)


def build_date_dimension(database: Tables, run_date: date) -> DataFrame:
    """Build the date dimension, with one row per day in the range spanning all order dates and the run date.

    `period` labels the date's month, and `exportperiod` the previous month, which a monthly job run that day covers.
    """
    run_date_expr = date_literal(run_date)
    date_range_expr = f"sequence(unix_date(least(min(orderdate), {run_date_expr})), unix_date(greatest(max(orderdate), {run_date_expr})))"
    days = (
        database[ORDERS]
        .selectExpr(f"explode({date_range_expr}) AS number")
        .selectExpr("date_from_unix_date(number) AS day")
    )
    return days.selectExpr(
        f"{to_date_id('day')} AS dateid",
        "day AS calendardate",
        f"{format_period('day')} AS period",
        f"{format_period('add_months(day, -1)')} AS exportperiod",
    )
