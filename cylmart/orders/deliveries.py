"""Load delivery reports and derive cylinder statuses from delivery history."""

from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import date_literal
from cylmart.landing.forms import ARRIVAL_COLUMNS, filter_accepted
from cylmart.operators.grouping import last_per_key, aggregate_by
from cylmart.operators.joins import (
    filter_by_id_range,
    semi_join_with_flag,
    prefilter_by_bitmap,
)
from cylmart.orders.changes import note_changed_orders
from cylmart.orders.lookups import resolve_reports
from cylmart.schemas import CYLINDERS, DELIVERY_REPORTS, LOGISTICS, ORDER_LINES, ORDERS
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Tables

AVAILABLE = "Available"
UNAVAILABLE = "Unavailable"

LOAN_COLUMNS = ("serialno", "orderid", "customerid", "deliverydate", "pickupdate")

_REPORTED_VALUES = f"struct({', '.join(LOGISTICS.values)})"


def _read_stored_reports(tables: Tables, ids: DataFrame) -> DataFrame:
    return tables.around(DELIVERY_REPORTS, ids).join(
        ids.select("logisticsid").distinct(), "logisticsid", "left_semi"
    )


def get_latest_reports(tables: Tables, reports: DataFrame, run_date: date) -> DataFrame:
    """Return the latest report, incoming or stored, for each logistics id that has a valid incoming report."""
    reports = DELIVERY_REPORTS.conform(
        filter_accepted(reports).selectExpr(
            "*", f"{date_literal(run_date)} AS loaddate"
        )
    )
    return last_per_key(
        reports.unionByName(_read_stored_reports(tables, reports)),
        ["logisticsid"],
        ARRIVAL_COLUMNS,
    )


def upsert_reports(
    transaction: Transaction, parsed: DataFrame, run_date: date
) -> DataFrame:
    """Upsert the latest valid report per logistics id, and return all report files with their validation results.

    Reports for ids that do not exist yet are stored too, because deliveries can be reported for orders that
    the next load will create.
    """
    reports = materialize(resolve_reports(parsed, transaction))
    transaction.upsert(
        DELIVERY_REPORTS, get_latest_reports(transaction, reports, run_date)
    )
    return reports


def get_changed_logistics(logistics: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the logistics rows changed by `reports` (one per id), with the new values and the old in `previous`.

    A report overwrites all three values, so one without a pickup date clears the stored date.
    """
    stored = logistics.selectExpr("logisticsid", f"{_REPORTED_VALUES} AS previous")
    return reports.join(stored, "logisticsid").filter(f"{_REPORTED_VALUES} <> previous")


def get_orders_for_logistics(tables: Tables, logistics: DataFrame) -> DataFrame:
    """Join the given logistics rows to their orders, skipping files outside their id range."""
    orders = prefilter_by_bitmap(
        filter_by_id_range(tables[ORDERS], logistics, "logisticsid"),
        logistics,
        "logisticsid",
    )
    return orders.select("orderid", "orderdate", "customerid", "logisticsid").join(
        logistics, "logisticsid"
    )


def apply_reports(transaction: Transaction, ids: DataFrame) -> None:
    """Update the logistics rows with these ids from their latest report, even if the report predates the row."""
    logistics = prefilter_by_bitmap(
        transaction.around(LOGISTICS, ids), ids, "logisticsid"
    )
    changed = materialize(
        get_changed_logistics(logistics, _read_stored_reports(transaction, ids))
    )
    run_in_parallel(
        transaction.spark,
        lambda: transaction.upsert(LOGISTICS, changed),
        lambda: note_changed_orders(
            transaction, get_orders_for_logistics(transaction, changed)
        ),
    )


def get_delivered_orders(tables: Tables) -> DataFrame:
    """Return the orders that have a delivery date, joined to their logistics rows."""
    return tables[ORDERS].join(
        tables[LOGISTICS].filter("deliverydate IS NOT NULL"), "logisticsid"
    )


def get_delivered_lines(tables: Tables) -> DataFrame:
    """Return the lines of delivered orders, joined to their order and logistics rows."""
    return tables[ORDER_LINES].join(get_delivered_orders(tables), "orderid")


def loans(tables: Tables) -> DataFrame:
    """Return one row per delivered order and cylinder, ignoring duplicate order lines."""
    # Deduplicate before the join so that AQE can still split orders with very many lines.
    lines = tables[ORDER_LINES].select("orderid", "serialno").distinct()
    return lines.join(get_delivered_orders(tables), "orderid").select(*LOAN_COLUMNS)


def with_status(cylinders: DataFrame, is_on_loan: str) -> DataFrame:
    """Set cylinderstatus from `is_on_loan`, leaving it unchanged where null. Keep the old value as previousstatus."""
    status_expr = f"CASE ({is_on_loan}) WHEN true THEN '{UNAVAILABLE}' WHEN false THEN '{AVAILABLE}' ELSE previousstatus END"
    renamed = cylinders.withColumnRenamed("cylinderstatus", "previousstatus")
    return renamed.selectExpr(
        "* EXCEPT (previousstatus)",
        f"{status_expr} AS cylinderstatus",
        "previousstatus",
    )


def cylinder_statuses(tables: Tables) -> DataFrame:
    """Recompute every cylinder's status from its full history, keeping the stored status as previousstatus.

    A cylinder is unavailable if any delivery, however old, has no pickup, and available if all were picked
    up. A cylinder that was never delivered keeps its stored status.
    """
    delivered = (
        tables[LOGISTICS]
        .filter("deliverydate IS NOT NULL")
        .selectExpr("*", "pickupdate IS NULL AS isout")
    )
    orders = semi_join_with_flag(tables[ORDERS], delivered, "logisticsid", "isout")
    loan_flags = aggregate_by(
        semi_join_with_flag(tables[ORDER_LINES], orders, "orderid", "isout"),
        ["serialno"],
        isout="max(isout)",
    )
    return with_status(
        tables[CYLINDERS].join(loan_flags, "serialno", "left"), "isout"
    ).drop("isout")


def write_statuses(transaction: Transaction, cylinders: DataFrame) -> None:
    """Upsert the cylinders whose status has changed."""
    transaction.upsert(
        CYLINDERS, cylinders.filter("cylinderstatus IS DISTINCT FROM previousstatus")
    )
