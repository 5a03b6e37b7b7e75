"""Tests for loading and snapshotting the order database."""

from datetime import date

import pytest

from cylmart.orders import duckdb_sql, queries
from cylmart.orders.snapshot import (
    IncompleteSnapshotError,
    compute_fingerprints,
    restore_snapshot,
    take_snapshot,
)
from cylmart.schemas import (
    CUSTOMERS,
    CYLINDERS,
    DELIVERY_REPORTS,
    DOCUMENT_REFERENCES,
    LOGISTICS,
    ORDER_DATABASE,
    ORDER_LINES,
    ORDERS,
    PROCESSED_FILES,
    QUARANTINE,
)
from cylmart.sources.store import Store, open_tables
from tests.builders import create_df
from tests.comparison import (
    assert_matches_sql,
    collect_tables,
    parametrize_queries,
    collect_sorted_rows,
)

RUN_DATE = date(2024, 9, 3)
FILE_TRACKING_TABLES = (PROCESSED_FILES, QUARANTINE)
OUTPUT_TABLES = (
    CUSTOMERS,
    DOCUMENT_REFERENCES,
    ORDERS,
    ORDER_LINES,
    LOGISTICS,
    DELIVERY_REPORTS,
    CYLINDERS,
    *FILE_TRACKING_TABLES,
)


@parametrize_queries(
    {
        queries.customers_load: duckdb_sql.LOADED_CUSTOMERS,
        queries.documents_load: duckdb_sql.NEW_DOCUMENT_REFERENCES,
        queries.logistics_update: duckdb_sql.UPDATED_LOGISTICS,
        queries.cylinder_status_update: duckdb_sql.CYLINDER_STATUSES,
        queries.load_rejects: duckdb_sql.REJECTED_FILES,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_load_rejects_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(queries.load_rejects(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run


def test_snapshot_matches_source_rows(spark, odd_dir, tmp_path):
    source = open_tables(spark, odd_dir)
    fingerprints_df = queries.oltp_database_snapshot(spark, odd_dir, str(tmp_path))
    snapshot_tables = collect_tables(open_tables(spark, str(tmp_path)), *ORDER_DATABASE)
    assert snapshot_tables == collect_tables(source, *ORDER_DATABASE)
    assert collect_sorted_rows(fingerprints_df) == collect_sorted_rows(
        compute_fingerprints(source)
    )
    assert dict(collect_sorted_rows(fingerprints_df, "tablename", "rowcount")) == {
        name: len(rows) for name, rows in snapshot_tables.items()
    }


def test_checksum_depends_on_which_column_is_null(spark, empty_dir):
    def compute_checksums(*row) -> set[tuple]:
        tables = open_tables(spark, empty_dir).with_rows(
            {LOGISTICS: create_df(spark, LOGISTICS, [row])}
        )
        return set(collect_sorted_rows(compute_fingerprints(tables)))

    delivery_checksums = compute_checksums(1, 1, "2024-08-05", None)
    pickup_checksums = compute_checksums(1, 1, None, "2024-08-05")
    assert len(delivery_checksums) == len(ORDER_DATABASE)
    assert {name for name, _, _ in delivery_checksums ^ pickup_checksums} == {
        LOGISTICS.name
    }


def test_restore_rejects_incomplete_or_corrupt_snapshot_without_writing(
    spark, small_dir
):
    snapshot, target = Store(spark), Store(spark)
    with pytest.raises(IncompleteSnapshotError, match="lacks"):
        restore_snapshot(snapshot, target)
    take_snapshot(open_tables(spark, small_dir), snapshot)
    with snapshot.transaction() as transaction:
        transaction.replace(ORDER_LINES, ORDER_LINES.empty(spark))
    with pytest.raises(IncompleteSnapshotError, match=ORDER_LINES.name):
        restore_snapshot(snapshot, target)
    assert not target.read().layouts
