"""Streaming jobs that assign complaint IDs and match complaints to their resolutions.

A complaint's ID is its serial number's row count at stream initialization plus its rank in arrival order.
Rows created by early resolutions therefore do not affect IDs, while a complaint processed out of order is
inserted at its rank and increments the IDs of complaints that landed after it.
"""

from functools import partial

from pyspark.sql import DataFrame

from cylmart.complaints.job import COMPLAINT_STORE_FORMS
from cylmart.complaints.rules import (
    DETAIL_COLUMNS,
    KEY_COLUMNS,
    build_upsert_rows,
    get_latest_resolutions,
    assign_complaint_ids,
    count_rows_per_serial,
)
from cylmart.landing.forms import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SORT_KEY,
    COMPLAINT_FORM,
    RESOLUTION_FORM,
    filter_accepted,
    select_form_documents,
)
from cylmart.landing.ledger import record_outcomes, parse_pending_files
from cylmart.operators.grouping import first_per_key, aggregate_by
from cylmart.operators.joins import join_aggregate
from cylmart.schemas import COMPLAINTS
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table, Tables
from cylmart.streaming.runner import StreamJob

_KEYED_FILE_SCHEMA = (
    "serialno string, complaintid bigint, landedat timestamp, filepath string"
)
_DETAIL_COLUMNS = ", ".join(
    f"{name} {COMPLAINTS.types[name]}" for name in DETAIL_COLUMNS
)

_table_sharded_by_serial = partial(
    Table, key=COMPLAINTS.key, sharded_by=COMPLAINTS.sharded_by
)
INITIAL_COMPLAINT_COUNTS = _table_sharded_by_serial(
    "starting_complaint_counts", "serialno string, taken bigint", key=("serialno",)
)
FILED_COMPLAINTS = _table_sharded_by_serial(
    "filed_complaints", f"{_KEYED_FILE_SCHEMA}, {_DETAIL_COLUMNS}"
)
LATEST_RESOLUTIONS = _table_sharded_by_serial(
    "last_resolutions",
    f"{_KEYED_FILE_SCHEMA}, isreplaced boolean, maintenancecomments string",
)
ALL_RESOLUTIONS = _table_sharded_by_serial(
    "all_resolutions", f"{_KEYED_FILE_SCHEMA}, isreplaced boolean", key=("filepath",)
)
RESOLUTION_TIMES = _table_sharded_by_serial(
    "resolution_times",
    f"{_KEYED_FILE_SCHEMA}, resolvedat timestamp, isreplaced boolean",
)


def count_stored_complaints(transaction: Transaction) -> None:
    """Snapshot the row count per serial number as the offset for new complaint IDs."""
    transaction.replace(
        INITIAL_COMPLAINT_COUNTS, count_rows_per_serial(transaction[COMPLAINTS])
    )


def _assign_complaint_ids(
    tables: Tables, new_complaints: DataFrame, state_table: Table
) -> DataFrame:
    """Assign IDs to new complaints and renumber those in `state_table` that landed after them."""
    initial_counts = tables.around(INITIAL_COMPLAINT_COUNTS, new_complaints)
    if state_table not in tables:
        return assign_complaint_ids(new_complaints, initial_counts)
    earliest_arrivals = aggregate_by(
        new_complaints, ["serialno"], earliest=f"min({ARRIVAL_SORT_KEY})"
    )
    existing_complaints = join_aggregate(
        tables.around(state_table, new_complaints), earliest_arrivals, "serialno"
    )
    preceding_counts = count_rows_per_serial(
        existing_complaints.filter(f"{ARRIVAL_SORT_KEY} < earliest")
    )
    to_renumber = existing_complaints.filter(
        f"{ARRIVAL_SORT_KEY} > earliest"
    ).selectExpr(*new_complaints.columns)
    return assign_complaint_ids(
        new_complaints.union(to_renumber), initial_counts.union(preceding_counts)
    )


def _keys(complaints: DataFrame, resolutions: DataFrame) -> DataFrame:
    return (
        complaints.select(*KEY_COLUMNS)
        .union(resolutions.select(*KEY_COLUMNS))
        .distinct()
    )


def _update_store(transaction: Transaction, parsed: DataFrame) -> None:
    complaints = materialize(
        _assign_complaint_ids(
            transaction,
            filter_accepted(select_form_documents(parsed, COMPLAINT_FORM)),
            FILED_COMPLAINTS,
        )
    )
    new_resolutions = filter_accepted(select_form_documents(parsed, RESOLUTION_FORM))
    affected_keys = _keys(complaints, new_resolutions)
    existing_resolutions = transaction.around(LATEST_RESOLUTIONS, affected_keys).join(
        affected_keys, KEY_COLUMNS, "left_semi"
    )
    resolutions = materialize(
        get_latest_resolutions(new_resolutions.unionByName(existing_resolutions))
    )
    existing_complaints = transaction.around(COMPLAINTS, resolutions)
    run_in_parallel(
        transaction.spark,
        lambda: transaction.upsert(
            COMPLAINTS, build_upsert_rows(existing_complaints, complaints, resolutions)
        ),
        lambda: transaction.upsert(FILED_COMPLAINTS, complaints),
        lambda: transaction.upsert(LATEST_RESOLUTIONS, resolutions),
    )


def load_complaints(transaction: Transaction, files: DataFrame) -> None:
    """Upsert complaints with the latest resolution for their key, regardless of which arrived first."""
    parsed = parse_pending_files(transaction, files, COMPLAINT_STORE_FORMS, retry=False)
    run_in_parallel(
        transaction.spark,
        lambda: _update_store(transaction, parsed),
        lambda: record_outcomes(transaction, parsed),
    )


def get_streamed_keys(tables: Tables) -> DataFrame:
    """Return the distinct keys of the complaints and resolutions written by the stream."""
    return _keys(tables[FILED_COMPLAINTS], tables[LATEST_RESOLUTIONS])


def time_resolutions(transaction: Transaction, files: DataFrame) -> None:
    """For each complaint affected by the batch, record the first resolution at or after its landing time."""
    parsed = parse_pending_files(transaction, files, COMPLAINT_STORE_FORMS, retry=False)
    new_complaints = filter_accepted(
        select_form_documents(parsed, COMPLAINT_FORM)
    ).selectExpr("serialno", *ARRIVAL_COLUMNS)
    complaints, new_resolutions = run_in_parallel(
        transaction.spark,
        lambda: _assign_complaint_ids(transaction, new_complaints, RESOLUTION_TIMES),
        lambda: transaction.append(
            ALL_RESOLUTIONS,
            filter_accepted(select_form_documents(parsed, RESOLUTION_FORM)),
        ),
    )
    matched_complaints = transaction.around(RESOLUTION_TIMES, new_resolutions).join(
        new_resolutions.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )
    additional_complaints = matched_complaints.join(
        complaints, KEY_COLUMNS, "left_anti"
    ).selectExpr(*complaints.columns)
    affected_complaints = materialize(complaints.union(additional_complaints))
    filing_times = affected_complaints.selectExpr(
        *KEY_COLUMNS,
        "landedat AS filedat",
        f"struct({', '.join(KEY_COLUMNS)}) AS complaint",
    )
    candidates = (
        transaction.around(ALL_RESOLUTIONS, filing_times)
        .join(filing_times, KEY_COLUMNS)
        .filter("landedat >= filedat")
    )
    # Grouping by the join keys would prevent Spark from splitting a skewed resolution key across tasks.
    first_resolutions = first_per_key(candidates, ["complaint"], ARRIVAL_COLUMNS)
    resolution_times = first_resolutions.selectExpr(
        *KEY_COLUMNS, "landedat AS resolvedat", "isreplaced"
    )
    transaction.upsert(
        RESOLUTION_TIMES,
        affected_complaints.join(resolution_times, KEY_COLUMNS, "left"),
    )


COMPLAINT_STREAM = StreamJob(
    "complaints",
    load_complaints,
    COMPLAINT_STORE_FORMS,
    count_stored_complaints,
    (INITIAL_COMPLAINT_COUNTS, COMPLAINTS),
)
RESOLUTION_TIME_STREAM = StreamJob(
    "resolution-times",
    time_resolutions,
    COMPLAINT_STORE_FORMS,
    count_stored_complaints,
    (INITIAL_COMPLAINT_COUNTS,),
)
