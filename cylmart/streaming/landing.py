"""Streaming validation and routing of landing files."""

from functools import partial

from pyspark.sql import DataFrame

from cylmart.functions.dates import to_business_date
from cylmart.landing.forms import FORMS, is_in_form_folders
from cylmart.landing.job import triage
from cylmart.schemas import LANDING_FILES, QUARANTINE
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table, shard_by_week
from cylmart.streaming.runner import StreamJob, upsert_totals

VALID_FILES = {
    form.name: Table(
        f"{form.name}_files",
        LANDING_FILES.schema,
        LANDING_FILES.key,
        sharded_by=shard_by_week("landedat"),
    )
    for form in FORMS
}
DAILY_FILE_COUNTS = Table(
    "daily_file_counts",
    "landedday date, folder string, status string, files bigint, firstlanded timestamp, lastlanded timestamp",
    ("landedday", "folder", "status"),
)


def _update_daily_file_counts(
    transaction: Transaction, triaged_files: DataFrame
) -> None:
    counts = triaged_files.selectExpr(
        f"{to_business_date('landedat')} AS landedday",
        "folder",
        "status",
        "1 AS files",
        "landedat AS firstlanded",
        "landedat AS lastlanded",
    )
    upsert_totals(
        transaction,
        DAILY_FILE_COUNTS,
        counts,
        firstlanded="min(firstlanded)",
        lastlanded="max(lastlanded)",
    )


def route_files(transaction: Transaction, files: DataFrame) -> None:
    """Append valid files to their form's table, quarantine invalid ones, and count all files by landing date."""
    triaged_files = materialize(triage(files))
    valid_files = triaged_files.filter("status = 'ok'")
    run_in_parallel(
        transaction.spark,
        lambda: _update_daily_file_counts(transaction, triaged_files),
        lambda: transaction.append(
            QUARANTINE, triaged_files.filter("reason IS NOT NULL")
        ),
        *(
            partial(
                transaction.append,
                VALID_FILES[form.name],
                valid_files.filter(is_in_form_folders([form])),
            )
            for form in FORMS
        ),
    )


TRIAGE_STREAM = StreamJob("triage", route_files)
