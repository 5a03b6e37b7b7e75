"""Streaming ingestion of customer and order files.

Each batch uses the same insert logic as the daily load, but the earliest file for a key may be processed
after a later one has been inserted. The streams therefore track each row's source file. A file that
landed before the recorded source overwrites the row's values, and the row keeps its ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cylmart.functions.dates import business_today
from cylmart.landing.forms import (
    ARRIVAL_SORT_KEY,
    CUSTOMER_FORM,
    ORDER_FORM,
    filter_accepted,
    select_form_documents,
    read_documents,
)
from cylmart.landing.ledger import (
    record_outcomes,
    parse_pending_files,
    add_quarantined_files,
)
from cylmart.operators.grouping import largest
from cylmart.orders.changes import note_changes
from cylmart.orders.inserts import (
    CUSTOMER_KEY,
    DOCUMENT_KEY,
    ORDER_KEY,
    InsertResult,
    get_first_document_references,
    insert_customers,
    get_last_id,
    explode_order_lines,
    set_last_id,
)
from cylmart.orders.job import take_in_orders
from cylmart.schemas import (
    CUSTOMERS,
    CYLINDERS,
    DOCUMENT_REFERENCES,
    ORDER_LINES,
    ORDERS,
    QUARANTINE,
    INITIAL_DOCUMENT_NUMBERS,
)
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table
from cylmart.streaming.runner import StreamJob

CUSTOMER_SOURCES = Table(
    "customer_sources",
    "customerid bigint, customername string, landedat timestamp, filepath string",
    ("customerid",),
    sharded_by=CUSTOMERS.sharded_by,
)
ORDER_SOURCES = Table(
    "order_sources",
    "orderid bigint, documentreferencenumber string, customerid bigint, orderdate date, branchid bigint, "
    "paymentid bigint, landedat timestamp, filepath string",
    ("orderid",),
    sharded_by="unix_date(orderdate)",
)
# Quarantined order files awaiting customer registration, indexed by customer name.
PENDING_ORDERS = Table(
    "waiting_orders",
    "customername string, filepath string",
    ("customername", "filepath"),
    sharded_by=CUSTOMERS.sharded_by,
)
_FORMS = (CUSTOMER_FORM, ORDER_FORM)
_IS_UNKNOWN_CUSTOMER = "reason = 'unknown_customer'"


def _upsert_earlier_sources(
    transaction: Transaction,
    sources_table: Table,
    first_arrivals: DataFrame,
    key: Sequence[str],
) -> DataFrame | None:
    """Upsert files that landed before their key's recorded source. Return them with the existing IDs, or None."""
    if sources_table not in transaction:
        return None
    existing_sources = transaction.around(sources_table, first_arrivals)
    existing_arrivals = existing_sources.selectExpr(
        *dict.fromkeys([*key, *sources_table.key]), f"{ARRIVAL_SORT_KEY} AS holder"
    )
    earlier_sources = materialize(
        first_arrivals.join(existing_arrivals, list(key)).filter(
            f"{ARRIVAL_SORT_KEY} < holder"
        )
    )
    if earlier_sources.isEmpty():
        return None
    transaction.upsert(sources_table, earlier_sources)
    return earlier_sources


def _record_customer_sources(transaction: Transaction, customers: InsertResult) -> None:
    earlier_sources = _upsert_earlier_sources(
        transaction, CUSTOMER_SOURCES, customers.firsts, CUSTOMER_KEY
    )
    if earlier_sources is not None:
        transaction.upsert(CUSTOMERS, earlier_sources)
    transaction.append(CUSTOMER_SOURCES, customers.inserted)


def _record_order_sources(transaction: Transaction, orders: InsertResult) -> None:
    earlier_sources = _upsert_earlier_sources(
        transaction, ORDER_SOURCES, orders.firsts, ORDER_KEY
    )
    if earlier_sources is not None:
        transaction.upsert(
            ORDER_LINES, explode_order_lines(earlier_sources), remove=earlier_sources
        )
        note_changes(transaction, ORDERS.months_in(earlier_sources))
    transaction.append(ORDER_SOURCES, orders.inserted)


def load_customers(transaction: Transaction, files: DataFrame) -> None:
    """Insert a batch's newly registered customers and quarantine rejected registrations."""
    parsed = parse_pending_files(transaction, files, [CUSTOMER_FORM], retry=False)
    customers = insert_customers(transaction, parsed)
    run_in_parallel(
        transaction.spark,
        lambda: _record_customer_sources(transaction, customers),
        lambda: record_outcomes(transaction, parsed, customers.documents),
    )


def index_stored_orders(transaction: Transaction) -> None:
    """Index stored and quarantined orders once to avoid full scans in each batch.

    New customer IDs start above every ID that stored orders reference, registered or not. Otherwise a new
    customer would inherit orphaned orders, and which customer did would depend on batch boundaries.
    """
    orders = transaction[ORDERS]
    quarantined_files = (
        transaction[QUARANTINE].filter(_IS_UNKNOWN_CUSTOMER).drop("reason")
    )
    *last_ids, _, _ = run_in_parallel(
        transaction.spark,
        lambda: get_last_id(transaction, CUSTOMERS),
        lambda: largest(orders, "customerid"),
        lambda: transaction.replace(
            INITIAL_DOCUMENT_NUMBERS, orders.select(*DOCUMENT_KEY).distinct()
        ),
        lambda: transaction.append(
            PENDING_ORDERS, read_documents(quarantined_files, ORDER_FORM)
        ),
    )
    set_last_id(transaction, CUSTOMERS, max(last_ids))


def _release_pending_orders(transaction: Transaction, parsed: DataFrame) -> DataFrame:
    """Move orders whose customer registers in this batch out of the pending table and into the batch."""
    if PENDING_ORDERS not in transaction:
        return parsed
    customer_names = (
        filter_accepted(select_form_documents(parsed, CUSTOMER_FORM))
        .select(*CUSTOMER_KEY)
        .distinct()
    )
    released_orders = materialize(
        transaction.around(PENDING_ORDERS, customer_names).join(
            customer_names, CUSTOMER_KEY, "left_semi"
        )
    )
    if released_orders.isEmpty():
        return parsed
    transaction.upsert(
        PENDING_ORDERS, PENDING_ORDERS.empty(transaction.spark), remove=released_orders
    )
    return add_quarantined_files(transaction, parsed, released_orders, _FORMS)


def load_orders(transaction: Transaction, files: DataFrame) -> None:
    """Insert customers, then orders. Orders for an unknown customer are quarantined until that customer registers."""
    parsed = _release_pending_orders(
        transaction, parse_pending_files(transaction, files, _FORMS, retry=False)
    )
    _upsert_earlier_sources(
        transaction,
        DOCUMENT_REFERENCES,
        get_first_document_references(parsed),
        DOCUMENT_KEY,
    )
    intake = take_in_orders(transaction, parsed, business_today())
    run_in_parallel(
        transaction.spark,
        lambda: _record_customer_sources(transaction, intake.customers),
        lambda: _record_order_sources(transaction, intake.orders),
        lambda: transaction.upsert(
            PENDING_ORDERS, intake.orders.documents.filter(_IS_UNKNOWN_CUSTOMER)
        ),
        lambda: record_outcomes(
            transaction, parsed, intake.customers.documents, intake.orders.documents
        ),
    )


CUSTOMER_STREAM = StreamJob(
    "customers", load_customers, (CUSTOMER_FORM,), looks_up=(CUSTOMERS,)
)
ORDER_STREAM = StreamJob(
    "orders",
    load_orders,
    _FORMS,
    index_stored_orders,
    (CUSTOMERS, CYLINDERS, ORDERS, INITIAL_DOCUMENT_NUMBERS),
)
