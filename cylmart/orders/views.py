"""Filtered and aggregated views of the order database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cylmart.functions.dates import Month, to_business_date, to_date_id
from cylmart.functions.numbers import sum_money
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import (
    filter_by_id_range,
    prefilter_by_stored_ids,
    prefilter_by_bitmap,
)
from cylmart.orders.deliveries import UNAVAILABLE
from cylmart.orders.job import Intake
from cylmart.orders.lookups import join_cylinders
from cylmart.schemas import (
    CUSTOMERS,
    CYLINDERS,
    DOCUMENT_REFERENCES,
    LOGISTICS,
    ORDER_LINES,
    ORDERS,
)
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Tables

LINE_TOTALS = {"linecount": "count(*)", "amount": sum_money("price")}

_DATE_ID = f"{to_date_id('orderdate')} AS dateid"


def restrict_to_orders(database: Tables, orders: DataFrame) -> Tables:
    """Restrict the database to `orders`. Lines and logistics are prefiltered, so a few unrelated rows may remain.

    Order lines have no date column, but ids are assigned in arrival order, so one period's lines fall in a
    narrow id range. Filtering on that range lets the scan skip the rest of the largest table instead of
    shuffling it. Where ids do not correlate with dates, a bitmap filter drops other orders' lines in the range.
    """
    lines = prefilter_by_bitmap(
        filter_by_id_range(database[ORDER_LINES], orders, "orderid"), orders, "orderid"
    )
    filtered_tables = {ORDERS: orders, ORDER_LINES: lines}
    if LOGISTICS in database:
        filtered_tables[LOGISTICS] = prefilter_by_bitmap(
            database[LOGISTICS], orders, "logisticsid"
        )
    return database.with_rows(filtered_tables)


def prefilter_by_customer_days(df: DataFrame, customer_days: DataFrame) -> DataFrame:
    """Keep rows whose (dateid, customerid) is in `customer_days`, plus all rows of a few deterministic false-positive keys."""
    return prefilter_by_bitmap(
        df,
        customer_days.selectExpr("*", _DATE_ID),
        "xxhash64(dateid, bigint(customerid))",
    )


def restrict_to_months(
    database: Tables, months: Sequence[Month], customer_days: DataFrame | None = None
) -> Tables:
    """Restrict the database to orders in `months`, applying `prefilter_by_customer_days` if `customer_days` is given."""
    orders = database.months(ORDERS, months)
    if customer_days is not None:
        orders = materialize(
            prefilter_by_customer_days(
                orders.selectExpr("*", _DATE_ID), customer_days
            ).drop("dateid"),
            "zstd",
        )
    return restrict_to_orders(database, orders)


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's linecount and amount. The amount is null if no line has a price."""
    return orders.join(
        aggregate_by(lines, ["orderid"], **LINE_TOTALS), "orderid", "left"
    ).fillna(0, "linecount")


def with_line_totals_for_subset(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add line totals to a small subset of orders, prefiltering to avoid aggregating and shuffling unrelated lines."""
    orders = materialize(orders)
    return with_line_totals(orders, prefilter_by_stored_ids(lines, orders, "orderid"))


def get_document_usage(database: Tables) -> DataFrame:
    """Return every document reference with its order count, delivered order count and line totals."""
    orders = with_line_totals(database[ORDERS], database[ORDER_LINES]).join(
        database[LOGISTICS], "logisticsid", "left"
    )
    count_exprs = {
        "ordercount": "count(*)",
        "deliveredorders": "count(deliverydate)",
        "linecount": "sum(linecount)",
    }
    usage = aggregate_by(
        orders, DOCUMENT_REFERENCES.key, **count_exprs, amount=sum_money("amount")
    )
    references = database[DOCUMENT_REFERENCES].select(
        *DOCUMENT_REFERENCES.key, "documentreferencetype"
    )
    return references.join(usage, list(DOCUMENT_REFERENCES.key), "left").fillna(
        0, list(count_exprs)
    )


def get_orders_after(database: Tables, orderid: int) -> DataFrame:
    """Return orders with an id above `orderid`, with line totals. File statistics let the scan skip older files."""
    predicate = f"orderid > {orderid}"
    return with_line_totals(
        database[ORDERS].filter(predicate), database[ORDER_LINES].filter(predicate)
    )


def order_overview(database: Tables) -> DataFrame:
    """Return every order with its customer name, delivery details, line totals and count of unavailable lines."""
    unavailable_cylinders = database[CYLINDERS].filter(
        f"cylinderstatus = '{UNAVAILABLE}'"
    )
    # Sum prices while each order's lines are still co-located, which keeps prices out of the shuffle by serial.
    totals = aggregate_by(database[ORDER_LINES], ["orderid"], **LINE_TOTALS)
    unavailable_lines = join_cylinders(database[ORDER_LINES], unavailable_cylinders)
    return (
        database[ORDERS]
        .join(totals, "orderid", "left")
        .join(
            aggregate_by(unavailable_lines, ["orderid"], unavailablelines="count(*)"),
            "orderid",
            "left",
        )
        .join(database[LOGISTICS], "logisticsid", "left")
        .join(database[CUSTOMERS], "customerid", "left")
        .selectExpr(
            "orderid",
            "branchid",
            "customerid",
            "documentreferencenumber",
            "orderdate",
            "paymentid",
            "logisticsid",
            "customername",
            *LOGISTICS.values,
            "coalesce(linecount, 0) AS linecount",
            "amount",
            "coalesce(unavailablelines, 0) AS unavailablelines",
        )
    )


def waiting_orders(intake: Intake) -> DataFrame:
    """Return the inserted orders that landed on an earlier day than their customer's registration.

    A daily load rejects such an order and reprocesses it from quarantine on the day of the registration.
    A single load over all days inserts the same files, so the delay is derived from their landing times.
    """
    registrations = intake.customers.inserted.selectExpr(
        "customerid", f"{to_business_date('landedat')} AS loadedday"
    )
    return (
        intake.orders.inserted.selectExpr(
            "*", f"{to_business_date('landedat')} AS landedday"
        )
        .join(registrations, "customerid")
        .filter("loadedday > landedday")
        .selectExpr(
            "filepath",
            "customername",
            "documentreferencenumber",
            "landedday",
            "loadedday",
            "datediff(loadedday, landedday) AS waitdays",
        )
    )
