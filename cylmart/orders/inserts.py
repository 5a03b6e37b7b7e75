"""Insert customers, document references and orders.

All three are deduplicated the same way: the first valid file to arrive for each key is inserted,
unless the key already exists. Rejected files do not reserve a key. New ids continue from the maximum
stored id, in arrival order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import date_literal
from cylmart.landing.forms import (
    ARRIVAL_COLUMNS,
    ORDER_FORM,
    filter_accepted,
    select_form_documents,
)
from cylmart.operators.grouping import first_per_key, largest
from cylmart.operators.joins import prefilter_by_bitmap
from cylmart.operators.ordering import add_row_numbers_and_count
from cylmart.orders.changes import note_changed_orders
from cylmart.orders.lookups import resolve_orders, resolve_registrations
from cylmart.schemas import (
    CUSTOMERS,
    DOCUMENT_REFERENCES,
    LOGISTICS,
    ORDER_LINES,
    ORDERS,
    INITIAL_DOCUMENT_NUMBERS,
)
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table

ACTIVE = "Active"

CUSTOMER_KEY = ["customername"]
DOCUMENT_KEY = ["documentreferencenumber"]
ORDER_KEY = [
    "documentreferencenumber",
    "customerid",
    "orderdate",
    "branchid",
    "paymentid",
]


@dataclass(frozen=True)
class InsertResult:
    """The result of loading the files of one form type."""

    # All files, with the rejection reason where applicable.
    documents: DataFrame
    # The first valid file per key, whether or not the key already existed.
    firsts: DataFrame
    # The files that were inserted, with their new ids.
    inserted: DataFrame
    # The maximum id before this load; higher ids are new.
    largest_stored_id: int


def _filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Many stored rows may share a key, such as a placeholder number, so deduplicate before the shuffle.
    return incoming.join(stored.selectExpr(*key).distinct(), list(key), "left_anti")


def get_last_id(transaction: Transaction, table: Table) -> int:
    """Return the table's id high-water mark. It is saved with each commit, so only a store's first load scans for it."""
    checkpoint = transaction.progress.get(f"ids of {table.name}")
    return (
        checkpoint["last"] if checkpoint else largest(transaction[table], table.key[0])
    )


def set_last_id(transaction: Transaction, table: Table, last_id: int) -> None:
    transaction.progress[f"ids of {table.name}"] = {"last": last_id}


def insert_customers(transaction: Transaction, parsed: DataFrame) -> InsertResult:
    """Insert newly registered customers as active. Existing customers, matched by name, are left unchanged."""
    documents, last_customer_id = run_in_parallel(
        transaction.spark,
        lambda: materialize(resolve_registrations(parsed, transaction)),
        lambda: get_last_id(transaction, CUSTOMERS),
    )
    deduplicated = first_per_key(
        filter_accepted(documents), CUSTOMER_KEY, ARRIVAL_COLUMNS
    ).selectExpr("*", f"'{ACTIVE}' AS customerstatus")
    new_customers = _filter_new_rows(
        deduplicated, transaction.around(CUSTOMERS, documents), CUSTOMER_KEY
    )
    inserted, count = add_row_numbers_and_count(
        new_customers, ARRIVAL_COLUMNS, "customerid", last_customer_id + 1
    )
    if count:
        transaction.append(CUSTOMERS, inserted)
    set_last_id(transaction, CUSTOMERS, last_customer_id + count)
    return InsertResult(documents, deduplicated, inserted, last_customer_id)


def get_first_document_references(parsed: DataFrame) -> DataFrame:
    """Return the first order file giving each receipt or invoice number and its type, even if the order is invalid."""
    references = (
        select_form_documents(parsed, ORDER_FORM)
        .selectExpr(*DOCUMENT_REFERENCES.columns)
        .dropna()
    )
    return first_per_key(references, DOCUMENT_KEY, ARRIVAL_COLUMNS)


def insert_document_references(
    transaction: Transaction, parsed: DataFrame
) -> DataFrame:
    """Insert and return the document references that are not already registered or used by a stored order."""
    references = get_first_document_references(parsed)
    used_numbers = (
        transaction.around(INITIAL_DOCUMENT_NUMBERS, references)
        if INITIAL_DOCUMENT_NUMBERS in transaction
        else transaction[ORDERS]
    )
    existing_keys = used_numbers.select(*DOCUMENT_KEY).union(
        transaction.around(DOCUMENT_REFERENCES, references).select(*DOCUMENT_KEY)
    )
    existing_keys = prefilter_by_bitmap(
        existing_keys,
        select_form_documents(parsed, ORDER_FORM),
        f"xxhash64({', '.join(DOCUMENT_KEY)})",
    )
    return transaction.append(
        DOCUMENT_REFERENCES, _filter_new_rows(references, existing_keys, DOCUMENT_KEY)
    )


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode order documents into one row per line. The documents must already have an orderid."""
    return orders.selectExpr("orderid", "inline(lines)")


def insert_orders(
    transaction: Transaction, parsed: DataFrame, run_date: date
) -> InsertResult:
    """Insert new orders, each with its lines and an empty logistics row for delivery reports to fill in.

    The order date is part of the key, so only the months in the incoming files are scanned for duplicates.
    """
    documents, months, last_order_id, last_logistics_id = run_in_parallel(
        transaction.spark,
        lambda: materialize(resolve_orders(parsed, transaction)),
        lambda: ORDERS.months_in(
            filter_accepted(select_form_documents(parsed, ORDER_FORM))
        ),
        lambda: get_last_id(transaction, ORDERS),
        lambda: get_last_id(transaction, LOGISTICS),
    )
    deduplicated = first_per_key(filter_accepted(documents), ORDER_KEY, ARRIVAL_COLUMNS)
    new_orders = _filter_new_rows(
        deduplicated, transaction.months(ORDERS, months), ORDER_KEY
    )
    numbered, count = add_row_numbers_and_count(new_orders, ARRIVAL_COLUMNS, "position")
    inserted = numbered.selectExpr(
        "* EXCEPT (position)",
        f"position + {last_order_id} AS orderid",
        f"position + {last_logistics_id} AS logisticsid",
        f"{date_literal(run_date)} AS loaddate",
    )
    empty_logistics = inserted.selectExpr(
        "logisticsid", *(f"NULL AS {name}" for name in LOGISTICS.values)
    )
    if count:
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(ORDERS, inserted),
            lambda: transaction.append(ORDER_LINES, explode_order_lines(inserted)),
            lambda: transaction.append(LOGISTICS, empty_logistics),
            lambda: note_changed_orders(transaction, inserted),
        )
    set_last_id(transaction, ORDERS, last_order_id + count)
    set_last_id(transaction, LOGISTICS, last_logistics_id + count)
    return InsertResult(documents, deduplicated, inserted, last_order_id)
