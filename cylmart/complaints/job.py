"""Daily load job for the complaint store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cylmart.complaints.rules import (
    RESOLUTION_COLUMNS,
    build_upsert_rows,
    get_latest_resolutions,
    assign_complaint_ids,
)
from cylmart.landing.forms import (
    COMPLAINT_FORM,
    RESOLUTION_FORM,
    Form,
    filter_accepted,
    select_form_documents,
    is_in_form_folders,
)
from cylmart.landing.ledger import record_outcomes, parse_pending_files
from cylmart.operators.joins import stack
from cylmart.schemas import COMPLAINTS
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Store, Transaction

COMPLAINT_STORE_FORMS = (COMPLAINT_FORM, RESOLUTION_FORM)


@dataclass(frozen=True)
class ComplaintLoadResult:
    """Changes applied by a load: new complaints with their assigned ids, and the latest resolution per key."""

    complaints: DataFrame
    resolutions: DataFrame


def _store_complaints(
    transaction: Transaction, parsed_files: DataFrame, forms: Sequence[Form]
) -> ComplaintLoadResult:
    complaint_docs, resolution_docs = (
        filter_accepted(select_form_documents(parsed_files, form))
        for form in COMPLAINT_STORE_FORMS
    )
    existing_rows = transaction.around(
        COMPLAINTS, stack(complaint_docs, resolution_docs)
    )
    complaints = materialize(
        assign_complaint_ids(
            complaint_docs, existing_rows.selectExpr("serialno", "1L AS taken")
        )
    )
    resolutions = get_latest_resolutions(resolution_docs)
    unresolved_rows = complaints.selectExpr(
        "*", *(f"NULL AS {name}" for name in RESOLUTION_COLUMNS)
    )
    upsert_rows = (
        build_upsert_rows(existing_rows, complaints, resolutions)
        if RESOLUTION_FORM in forms
        else unresolved_rows
    )
    transaction.upsert(COMPLAINTS, upsert_rows)
    return ComplaintLoadResult(complaints, resolutions)


def load_complaint_store(
    files: DataFrame, store: Store, forms: Sequence[Form] = COMPLAINT_STORE_FORMS
) -> ComplaintLoadResult:
    """Assign ids to new complaints and store them, then apply resolutions, including to complaints from this run.

    Only files for `forms` are processed. Invalid files are quarantined and never fail the job. The store and the
    processed-file ledger are committed atomically, so a rerun or restart never assigns a complaint a second id.
    """
    with store.transaction() as transaction:
        # These forms need no reference lookups, so a rejected file can never succeed on retry.
        parsed_files = parse_pending_files(
            transaction,
            files.filter(is_in_form_folders(forms)),
            COMPLAINT_STORE_FORMS,
            retry=False,
        )
        result, _ = run_in_parallel(
            store.spark,
            lambda: _store_complaints(transaction, parsed_files, forms),
            lambda: record_outcomes(transaction, parsed_files),
        )
    return result
