"""Named queries that load the landing files in `data_dir` into a database seeded from that directory's tables.

The database is written to `output`, which defaults to a new directory; `data_dir` is never modified.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cylmart.functions.dates import REPORTING_DATE
from cylmart.landing.forms import (
    CUSTOMER_FORM,
    DELIVERY_FORM,
    ORDER_FORM,
    Form,
    filter_accepted,
    parse,
)
from cylmart.landing.ledger import record_outcomes, parse_pending_files
from cylmart.orders.deliveries import (
    apply_reports,
    cylinder_statuses,
    upsert_reports,
    write_statuses,
)
from cylmart.orders.inserts import (
    insert_customers,
    insert_document_references,
    explode_order_lines,
)
from cylmart.orders.rejects import get_rejected_files
from cylmart.orders.snapshot import take_snapshot
from cylmart.orders.views import order_overview, waiting_orders
from cylmart.schemas import CUSTOMERS, DELIVERY_REPORTS, LOGISTICS, ORDERS, QUARANTINE
from cylmart.session import run_in_parallel
from cylmart.sources.landing import LandingTable
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Store, Transaction, open_tables


def _ingest_landing_files(
    transaction: Transaction, data_dir: str, *forms: Form
) -> DataFrame:
    return parse_pending_files(
        transaction, LandingTable(transaction.spark, data_dir).read(), forms
    )


def customers_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert newly registered customers and return the full table; `isnew` marks the inserted rows."""
    with Store(spark, output, seed=data_dir).transaction() as transaction:
        parsed = _ingest_landing_files(transaction, data_dir, CUSTOMER_FORM)
        insert_result = insert_customers(transaction, parsed)
        record_outcomes(transaction, parsed, insert_result.documents)
    return transaction[CUSTOMERS].selectExpr(
        "*", f"customerid > {insert_result.largest_stored_id} AS isnew"
    )


def documents_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new receipt and invoice numbers, and return them with their source files."""
    with Store(spark, output, seed=data_dir).transaction() as transaction:
        inserted = insert_document_references(
            transaction, parse(LandingTable(spark, data_dir).read(), [ORDER_FORM])
        )
    return inserted.drop("landedat")


def logistics_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Apply the latest delivery reports and return the full logistics table; `isupdated` marks rows with a report."""
    with Store(spark, output, seed=data_dir).transaction() as transaction:
        parsed = _ingest_landing_files(transaction, data_dir, DELIVERY_FORM)
        reports = upsert_reports(transaction, parsed, run_date)
        run_in_parallel(
            spark,
            lambda: apply_reports(transaction, filter_accepted(reports)),
            lambda: record_outcomes(transaction, parsed, reports),
        )
    reported_ids = transaction[DELIVERY_REPORTS].selectExpr(
        "logisticsid", "true AS isupdated"
    )
    return (
        transaction[LOGISTICS]
        .join(reported_ids, "logisticsid", "left")
        .fillna(False, "isupdated")
    )


def cylinder_status_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update every cylinder's status from its delivery history, and return the new and previous statuses."""
    with Store(spark, output, seed=data_dir).transaction() as transaction:
        statuses = materialize(cylinder_statuses(transaction))
        write_statuses(transaction, statuses)
    return statuses


def load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the files the daily loads would reject, with body and reason, for staff to correct."""
    rejected = get_rejected_files(
        LandingTable(spark, data_dir).read(), open_tables(spark, data_dir)
    )
    with Store(spark, output).transaction() as transaction:
        transaction.replace(QUARANTINE, rejected)
    return transaction[QUARANTINE]


def oltp_database_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Take a point-in-time snapshot of the order database, and return each table's row count and checksum."""
    return take_snapshot(open_tables(spark, data_dir), Store(spark, output))
