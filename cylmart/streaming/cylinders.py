"""Streaming updates to deliveries and cylinder statuses from delivery reports.

The full history is scanned once to count each cylinder's open orders. After that, each report incrementally
updates only the counts of the cylinders on its orders.
"""

from pyspark.sql import DataFrame

from cylmart.functions.dates import business_today
from cylmart.landing.forms import DELIVERY_FORM
from cylmart.landing.ledger import record_outcomes, parse_pending_files
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import filter_by_id_range
from cylmart.orders.changes import note_changes
from cylmart.orders.deliveries import (
    get_changed_logistics,
    get_delivered_lines,
    get_latest_reports,
    get_orders_for_logistics,
    with_status,
    write_statuses,
)
from cylmart.orders.lookups import resolve_reports
from cylmart.schemas import CYLINDERS, DELIVERY_REPORTS, LOGISTICS, ORDER_LINES, ORDERS
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table
from cylmart.streaming.runner import StreamJob

# For each cylinder ever delivered, the number of orders on which it is still awaiting pickup.
OPEN_ORDERS = Table(
    "cylinder_open_orders",
    "serialno string, openorders bigint",
    ("serialno",),
    sharded_by=CYLINDERS.sharded_by,
)


def _upsert_open_order_counts(
    transaction: Transaction, counts: DataFrame, cylinders: DataFrame
) -> None:
    counts_with_status = materialize(
        with_status(counts.join(cylinders, "serialno"), "openorders > 0")
    )
    run_in_parallel(
        transaction.spark,
        lambda: transaction.upsert(OPEN_ORDERS, counts_with_status),
        lambda: write_statuses(transaction, counts_with_status),
    )


def count_open_orders(transaction: Transaction) -> None:
    """Initialize each delivered cylinder's open order count and status from the full history."""
    open_orders_expr = "count(DISTINCT if(pickupdate IS NULL, orderid, NULL))"
    counts = aggregate_by(
        get_delivered_lines(transaction), ["serialno"], openorders=open_orders_expr
    )
    _upsert_open_order_counts(transaction, counts, transaction[CYLINDERS])


def _apply_open_order_deltas(
    transaction: Transaction, changed_logistics: DataFrame
) -> None:
    was_open_expr = "previous.deliverydate IS NOT NULL AND previous.pickupdate IS NULL"
    transitions = changed_logistics.selectExpr(
        "logisticsid", "pickupdate IS NULL AS isopen", f"{was_open_expr} AS wasopen"
    )
    orders = materialize(get_orders_for_logistics(transaction, transitions))
    note_changes(transaction, ORDERS.months_in(orders))
    deltas = aggregate_by(
        filter_by_id_range(
            transaction.around(ORDER_LINES, orders), orders, "orderid"
        ).join(orders, "orderid"),
        ["serialno"],
        opened="count(DISTINCT orderid) FILTER (WHERE isopen)",
        closed="count(DISTINCT orderid) FILTER (WHERE wasopen)",
    )
    deltas = materialize(deltas)
    counts = deltas.join(transaction.around(OPEN_ORDERS, deltas), "serialno", "left")
    updated_counts = counts.selectExpr(
        "serialno", "coalesce(openorders, 0) + opened - closed AS openorders"
    )
    _upsert_open_order_counts(
        transaction, updated_counts, transaction.around(CYLINDERS, deltas)
    )


def apply_deliveries(transaction: Transaction, files: DataFrame) -> None:
    """Apply each report that is now the latest for its delivery, and update the affected cylinders."""
    parsed = parse_pending_files(transaction, files, [DELIVERY_FORM], retry=False)
    reports = resolve_reports(parsed, transaction)
    latest_reports = materialize(
        get_latest_reports(transaction, reports, business_today())
    )
    changed_logistics = materialize(
        get_changed_logistics(
            transaction.around(LOGISTICS, latest_reports), latest_reports
        )
    )
    run_in_parallel(
        transaction.spark,
        lambda: _apply_open_order_deltas(transaction, changed_logistics),
        lambda: transaction.upsert(LOGISTICS, changed_logistics),
        lambda: transaction.upsert(DELIVERY_REPORTS, latest_reports),
        lambda: record_outcomes(transaction, parsed, reports),
    )


CYLINDER_STREAM = StreamJob(
    "cylinders",
    apply_deliveries,
    (DELIVERY_FORM,),
    count_open_orders,
    (LOGISTICS, CYLINDERS, OPEN_ORDERS),
)
