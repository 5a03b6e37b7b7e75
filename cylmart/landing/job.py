"""Validate submitted files without loading them."""

from pyspark.sql import DataFrame

from cylmart.landing.forms import (
    FORMS,
    ORDER_FORM,
    filter_accepted,
    is_in_form_folders,
    parse,
    read_documents,
)
from cylmart.landing.ledger import find_new_files
from cylmart.schemas import PROCESSED_FILES, QUARANTINE
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Store


def triage(files: DataFrame) -> DataFrame:
    """Add each file's `reason` and `status`: the rejection reason, 'ok', or 'ignored' outside the form folders."""
    status_expr = f"coalesce(reason, if({is_in_form_folders(FORMS)}, 'ok', 'ignored'))"
    return parse(files).selectExpr(*files.columns, "reason", f"{status_expr} AS status")


def run_triage(files: DataFrame, store: Store) -> DataFrame:
    """Record valid files as processed, quarantine invalid ones and return each file's status.

    `store` must be dedicated to validation: a load job would treat the files recorded here as already loaded.
    """
    validated = materialize(
        triage(files).selectExpr(
            "* EXCEPT (body)", "if(reason IS NULL, NULL, body) AS body"
        )
    )
    with store.transaction() as transaction:
        new_files = find_new_files(transaction, validated, FORMS)
        run_in_parallel(
            store.spark,
            lambda: transaction.append(
                PROCESSED_FILES, new_files.filter("status = 'ok'")
            ),
            lambda: transaction.append(
                QUARANTINE, new_files.filter("reason IS NOT NULL")
            ),
        )
    return validated.select("filepath", "folder", "status")


def explode_order_lines(files: DataFrame) -> DataFrame:
    """Explode valid order files into one row per cylinder. An empty order yields one row with null line columns."""
    return filter_accepted(read_documents(files, ORDER_FORM)).selectExpr(
        "filepath",
        "inline_outer(lines)",
        "branchname",
        "customername AS ordername",
        "orderdate",
        "paymenttype",
        "documentreferencetype",
        "documentreferencenumber",
    )
