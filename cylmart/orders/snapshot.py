"""Order database snapshots, used to offload reads from the live database and to bootstrap a new platform."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import stack
from cylmart.operators.literals import create_literal_df
from cylmart.schemas import (
    DELIVERY_REPORTS,
    DOCUMENT_REFERENCES,
    ORDER_DATABASE,
    PROCESSED_FILES,
    QUARANTINE,
)
from cylmart.session import run_in_parallel
from cylmart.sources import files
from cylmart.sources.jdbc import SqlDatabase
from cylmart.sources.store import Store, Transaction
from cylmart.sources.tables import Table, Tables

# Tables that a source may lack. When present, they let loads resume without reprocessing files or losing reports.
OPTIONAL_TABLES = (DOCUMENT_REFERENCES, DELIVERY_REPORTS, PROCESSED_FILES, QUARANTINE)
SNAPSHOT_MANIFEST = Table(
    "snapshot_contents",
    "tablename string, rowcount bigint, checksum bigint",
    ("tablename",),
)


class IncompleteSnapshotError(RuntimeError):
    """Raised when a snapshot was never completed or no longer matches its manifest."""


def _list_snapshot_tables(database: Tables | SqlDatabase) -> list[Table]:
    return [*ORDER_DATABASE, *(table for table in OPTIONAL_TABLES if table in database)]


def _copy(source: Tables | SqlDatabase, transaction: Transaction) -> None:
    """Replace the store's entire contents with the source tables and clear its progress state."""
    transaction.layouts.clear()
    transaction.progress.clear()
    copy_tasks = (
        partial(transaction.replace, table, source[table])
        for table in _list_snapshot_tables(source)
    )
    run_in_parallel(transaction.spark, *copy_tasks)


def take_snapshot(source: Tables | SqlDatabase, snapshot: Store) -> DataFrame:
    """Atomically commit a point-in-time copy of all tables with their fingerprints, and return the fingerprints."""
    with snapshot.transaction() as transaction:
        _copy(source, transaction)
        transaction.replace(SNAPSHOT_MANIFEST, compute_fingerprints(transaction))
    return transaction[SNAPSHOT_MANIFEST]


def _raise_if_incomplete(reason: str, table_names: Collection[str]) -> None:
    if table_names:
        raise IncompleteSnapshotError(
            f"The snapshot is incomplete: {reason} {', '.join(sorted(table_names))}"
        )


def restore_snapshot(snapshot: Store, database: Store) -> None:
    """Restore a snapshot into an empty store as a deep copy, independent of the snapshot and its source.

    The copy is committed only if every table's row count and checksum match the snapshot manifest.
    """
    source = snapshot.read()
    _raise_if_incomplete(
        "it lacks",
        [
            table.name
            for table in (*ORDER_DATABASE, SNAPSHOT_MANIFEST)
            if table not in source
        ],
    )
    table_by_path = {
        path: name for name, layout in source.layouts.items() for path in layout.paths()
    }
    _raise_if_incomplete(
        "folders are gone from",
        {
            name
            for path, name in table_by_path.items()
            if not files.exists(source.spark, path)
        },
    )
    with database.transaction() as transaction:
        if transaction.layouts:
            raise FileExistsError(f"{database.location} holds tables already")
        _copy(source, transaction)
        mismatches = set(source[SNAPSHOT_MANIFEST].collect()) ^ set(
            compute_fingerprints(transaction).collect()
        )
        _raise_if_incomplete(
            "rows are missing or changed in", {row.tablename for row in mismatches}
        )


def _compute_row_hashes(database: Tables, table: Table) -> DataFrame:
    # Spark's hash() skips nulls, so also hash a null flag for each column.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in table.columns)
    return database[table].selectExpr(
        f"'{table.name}' AS tablename", f"hash({hash_inputs}) AS rowhash"
    )


def compute_fingerprints(database: Tables) -> DataFrame:
    """Compute each table's row count and order-independent checksum, for validating a copy against its source."""
    # Ensures that empty tables also get a result row.
    table_names = create_literal_df(
        database.spark,
        tablename=[table.name for table in _list_snapshot_tables(database)],
    )
    hashes = stack(
        *(
            _compute_row_hashes(database, table)
            for table in _list_snapshot_tables(database)
        ),
        table_names,
    )
    # Sum as decimals to avoid overflow on large tables.
    checksum = (
        f"bigint(pmod(coalesce(sum(CAST(rowhash AS decimal(20,0))), 0), {1 << 62}))"
    )
    return aggregate_by(
        hashes, ["tablename"], rowcount="count(rowhash)", checksum=checksum
    )
