"""Ingestion ledger that tracks processed and quarantined files.

The ledger shares a store with the target tables and is committed in the same transaction, so files are
loaded exactly once. The landing area is never modified. Files are identified by path and landing time,
so a re-upload to the same path is a new submission.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cylmart.landing.forms import ARRIVAL_COLUMNS, Form, is_in_form_folders, parse
from cylmart.operators.joins import prefilter_by_bitmap, stack
from cylmart.schemas import LANDING_FILES, PROCESSED_FILES, QUARANTINE
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Tables

# A file rejected for an unknown name may pass once the name is registered; other rejections are permanent.
_IS_RETRYABLE = "startswith(reason, 'unknown_')"


def _landed_since_earliest(files: DataFrame) -> str:
    """Build a predicate matching rows that landed at or after the earliest landing time in `files`."""
    (earliest_micros,) = files.selectExpr("unix_micros(min(landedat))").first()
    return (
        "false"
        if earliest_micros is None
        else f"landedat >= timestamp_micros({earliest_micros})"
    )


def find_new_files(
    tables: Tables, files: DataFrame, forms: Sequence[Form]
) -> DataFrame:
    """Return the given forms' files that are neither processed nor quarantined.

    The landing area and the ledger both grow without bound, so only paths and timestamps are compared, against
    the part of the ledger that could contain them. Bodies are read only from the earliest new file onward.
    """
    files = files.filter(is_in_form_folders(forms))
    file_keys = files.select(*ARRIVAL_COLUMNS)
    ledger_dfs = [
        tables.around(table, file_keys)
        for table in (PROCESSED_FILES, QUARANTINE)
        if table in tables
    ]
    if not ledger_dfs:
        return files
    new_keys = materialize(
        file_keys.join(stack(*ledger_dfs), list(ARRIVAL_COLUMNS), "left_anti")
    )
    return files.filter(_landed_since_earliest(new_keys)).join(
        new_keys, list(ARRIVAL_COLUMNS), "left_semi"
    )


def _get_retryable_files(quarantined: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the retryable quarantined files that have not been superseded by a new upload."""
    retryable = quarantined.filter(_IS_RETRYABLE).join(
        uploads.select("filepath"), "filepath", "left_anti"
    )
    return retryable.selectExpr(*LANDING_FILES.columns, "reason AS heldfor")


def parse_pending_files(
    tables: Tables, files: DataFrame, forms: Sequence[Form], retry: bool = True
) -> DataFrame:
    """Parse the forms' new files and materialize the result for downstream steps.

    With `retry`, also include all files quarantined for an unknown name. `heldfor` is set for any file
    whose path is already in quarantine.
    """
    new_files = find_new_files(tables, files, forms).selectExpr(*LANDING_FILES.columns)
    if QUARANTINE not in tables:
        return materialize(
            parse(new_files.selectExpr("*", "string(NULL) AS heldfor"), forms), "zstd"
        )
    quarantined = (
        tables[QUARANTINE] if retry else tables.around(QUARANTINE, new_files)
    ).filter(is_in_form_folders(forms))
    pending = new_files.join(
        quarantined.selectExpr("filepath", "'an earlier upload' AS heldfor"),
        "filepath",
        "left",
    )
    return materialize(
        parse(
            (
                pending.unionByName(_get_retryable_files(quarantined, new_files))
                if retry
                else pending
            ),
            forms,
        ),
        "zstd",
    )


def add_quarantined_files(
    tables: Tables, parsed: DataFrame, paths: DataFrame, forms: Sequence[Form]
) -> DataFrame:
    """Parse the retryable quarantined files whose `filepath` is in `paths` and union them with `parsed`."""
    quarantined = tables.around(QUARANTINE, paths).join(paths, "filepath", "left_semi")
    return parsed.unionByName(
        materialize(parse(_get_retryable_files(quarantined, parsed), forms))
    )


def with_rejection_reasons(parsed: DataFrame, *resolved_dfs: DataFrame) -> DataFrame:
    """Merge name lookup failures from `resolved_dfs` into the parsed files' `reason` column."""
    if not resolved_dfs:
        return parsed
    rejections = stack(
        *(
            df.filter(_IS_RETRYABLE).selectExpr("filepath", "reason AS refusal")
            for df in resolved_dfs
        )
    )
    joined = parsed.join(rejections, "filepath", "left")
    return joined.selectExpr(
        "* EXCEPT (reason, refusal)", "coalesce(reason, refusal) AS reason"
    )


def _get_rejected_files(parsed: DataFrame, *resolved_dfs: DataFrame) -> DataFrame:
    """Return rejected files with their bodies, prefiltering to avoid shuffling the bodies of accepted files."""
    invalid = parsed.filter("reason IS NOT NULL")
    if not resolved_dfs:
        return invalid
    unresolved_paths = stack(
        *(df.filter(_IS_RETRYABLE).select("filepath") for df in resolved_dfs)
    )
    candidates = prefilter_by_bitmap(
        parsed.filter("reason IS NULL"), unresolved_paths, "xxhash64(filepath)"
    )
    return invalid.unionByName(
        with_rejection_reasons(candidates, *resolved_dfs).filter("reason IS NOT NULL")
    )


def record_outcomes(
    transaction: Transaction, parsed: DataFrame, *resolved_dfs: DataFrame
) -> None:
    """Record the batch's accepted files as processed, and quarantine rejected files with their body and reason."""
    outcomes = with_rejection_reasons(parsed, *resolved_dfs)
    rejected = _get_rejected_files(parsed, *resolved_dfs).filter(
        "reason IS DISTINCT FROM heldfor"
    )
    released = outcomes.filter("reason IS NULL AND heldfor IS NOT NULL")
    run_in_parallel(
        transaction.spark,
        lambda: transaction.append(PROCESSED_FILES, outcomes.filter("reason IS NULL")),
        lambda: transaction.upsert(QUARANTINE, rejected, remove=released),
    )
