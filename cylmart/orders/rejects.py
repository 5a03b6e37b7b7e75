"""Dry run of the daily loads that identifies rejected files without loading any data."""

from pyspark.sql import DataFrame

from cylmart.landing.forms import FORMS, filter_accepted, is_in_form_folders, parse
from cylmart.landing.ledger import with_rejection_reasons
from cylmart.orders.lookups import (
    resolve_orders,
    resolve_registrations,
    resolve_reports,
)
from cylmart.schemas import CUSTOMERS, QUARANTINE
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Tables


def get_rejected_files(files: DataFrame, database: Tables) -> DataFrame:
    """Return the rejected files across all five form types, each with its first rejection reason."""
    parsed = materialize(parse(files.filter(is_in_form_folders(FORMS))))
    registrations = resolve_registrations(parsed, database)
    # Valid registrations load before orders. Only the customer name matters here, so use a placeholder id.
    new_customers = filter_accepted(registrations).selectExpr(
        "customername", "0L AS customerid"
    )
    customers = (
        database[CUSTOMERS].select("customername", "customerid").union(new_customers)
    )
    orders = resolve_orders(parsed, database.with_rows({CUSTOMERS: customers}))
    outcomes = with_rejection_reasons(
        parsed, registrations, orders, resolve_reports(parsed, database)
    )
    return outcomes.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.columns)
