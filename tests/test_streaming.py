"""Tests for the streaming queries: single batches, out-of-order batches and failure recovery."""

from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cylmart.complaints.queries import complaints_daily_load
from cylmart.orders.duckdb_sql import NEW_DOCUMENT_REFERENCES, REJECTED_FILES
from cylmart.schemas import (
    CUSTOMERS,
    DOCUMENT_REFERENCES,
    LANDING_FILES,
    LOGISTICS,
    ORDER_LINES,
    ORDERS,
    QUARANTINE,
    STORED_TABLES,
)
from cylmart.session import run_in_parallel
from cylmart.sources import store
from cylmart.sources.store import open_tables
from cylmart.streaming import duckdb_sql, queries, runner
from cylmart.streaming.catalog import LANDING_STREAMS, STREAM_TABLES
from cylmart.streaming.landing import VALID_FILES
from cylmart.warehouse.duckdb_sql import SALES
from tests.builders import (
    SAMPLE_TABLES,
    append_rows,
    complaint_file,
    customer_file,
    create_landing_df,
    order_file,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted_rows,
)
from tests.failures import dies_at
from tests.odd_business import ORDER_COUNT, generate_edge_case_tables

# Streaming queries whose results contain no batch-dependent IDs.
EXPECTED_SQL_BY_QUERY = {
    queries.stream_landing_triage: duckdb_sql.DAILY_FILE_COUNTS,
    queries.stream_cylinder_status: duckdb_sql.REPORTED_CYLINDERS,
    queries.stream_complaints_load: duckdb_sql.STREAMED_COMPLAINTS,
    queries.stream_resolution_times: duckdb_sql.RESOLUTION_TIMES,
    queries.stream_order_intake: duckdb_sql.HOURLY_INTAKE,
    queries.stream_complaint_trends: duckdb_sql.COMPLAINT_TRENDS,
    queries.stream_sales_fact: SALES,
}
BATCH_COUNT = 3


def run_in_batches(spark, query, base_dir: Path) -> list:
    """Append the input rows in batches, ignoring landing time, and restart the stream for each batch.

    The tables are sharded early so that the last batch looks up its keys in the shards.
    """
    tables = generate_edge_case_tables()
    source_table = ORDER_LINES if query is queries.stream_sales_fact else LANDING_FILES
    data_dir = write_tables(base_dir / "input", {**tables, source_table: []})
    results = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "SHARDING_BATCH", 1)
        for batch_index in range(BATCH_COUNT):
            patch.setattr(store, "MAX_CHANGE_FOLDERS", 1 if batch_index == 1 else 32)
            append_rows(
                data_dir, source_table, tables[source_table][batch_index::BATCH_COUNT]
            )
            results.append(query(spark, data_dir, str(base_dir / "output")))
    return results


@parametrize_queries(
    {
        **EXPECTED_SQL_BY_QUERY,
        queries.stream_customers_load: duckdb_sql.STREAMED_CUSTOMERS,
        queries.stream_orders_load: duckdb_sql.STREAMED_ORDERS,
    }
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries(EXPECTED_SQL_BY_QUERY)
def test_result_is_independent_of_batching_and_arrival_order(
    spark, odd_dir, tmp_path, query, sql
):
    assert_matches_sql(run_in_batches(spark, query, tmp_path)[-1], sql, odd_dir)


def test_keeps_earliest_registration_and_stable_ids_across_batches(
    spark, odd_dir, tmp_path
):
    results = run_in_batches(spark, queries.stream_customers_load, tmp_path)
    sql = f"SELECT * EXCLUDE (customerid) FROM ({duckdb_sql.STREAMED_CUSTOMERS})"
    assert_matches_sql(results[-1].drop("customerid"), sql, odd_dir)
    first, second, last = (
        set(collect_sorted_rows(df, "customerid", "customername")) for df in results
    )
    assert first <= second <= last
    ids = collect_sorted_rows(
        open_tables(spark, str(tmp_path / "output"))[CUSTOMERS], "customerid"
    )
    assert ids == [
        (customer_id,)
        for customer_id in range(
            1, len(generate_edge_case_tables()[CUSTOMERS]) + len(last) + 1
        )
    ]


def test_single_batch_assigns_same_ids_as_daily_load(spark, odd_dir):
    assert_matches_sql(
        queries.stream_orders_load(spark, odd_dir), duckdb_sql.STREAMED_ORDERS, odd_dir
    )


def test_keeps_earliest_order_file_across_batches(spark, tmp_path):
    orders_df = run_in_batches(spark, queries.stream_orders_load, tmp_path)[-1]
    data_dir = str(tmp_path / "input")
    output_tables = open_tables(spark, str(tmp_path / "output"))
    sql = f"SELECT * EXCLUDE (orderid, logisticsid) FROM ({duckdb_sql.STREAMED_ORDERS})"
    assert_matches_sql(orders_df.drop("orderid", "logisticsid"), sql, data_dir)
    assert_matches_sql(
        output_tables[DOCUMENT_REFERENCES].drop("landedat"),
        NEW_DOCUMENT_REFERENCES,
        data_dir,
    )
    rejected_sql = f"FROM ({REJECTED_FILES}) WHERE folder IN ('sensitive/Customer', 'landing/Orders')"
    assert_matches_sql(output_tables[QUARANTINE], rejected_sql, data_dir)
    expected_ids = [
        (order_id,) for order_id in range(1, ORDER_COUNT + orders_df.count() + 1)
    ]
    assert (
        collect_sorted_rows(output_tables[ORDERS], "orderid")
        == collect_sorted_rows(output_tables[LOGISTICS], "logisticsid")
        == expected_ids
    )


@pytest.mark.parametrize("first_batch", [3, 2])
def test_new_customer_is_not_linked_to_existing_orphan_orders(
    spark, tmp_path, first_batch
):
    orphan_order = (10, 1, 8, "DR-2", "2024-09-02", 20, 1, "2024-09-02")
    data_dir = write_tables(
        tmp_path / "input", {**SAMPLE_TABLES, ORDERS: [orphan_order]}
    )
    files = [
        order_file("order", hour=3, OrderName="New Foundry"),
        customer_file("registers second", hour=2),
        customer_file("registers first", hour=1, CustomerName="Early Bakery"),
    ]
    for batch in filter(None, (files[:first_batch], files[first_batch:])):
        append_rows(data_dir, LANDING_FILES, batch)
        inserted_df = queries.stream_orders_load(
            spark, data_dir, str(tmp_path / "output")
        )
    assert collect_sorted_rows(inserted_df, "filepath", "customername") == [
        ("order", "New Foundry")
    ]


def test_order_is_deferred_until_customer_exists_and_earlier_file_replaces_its_lines(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "input", SAMPLE_TABLES)
    output_dir = str(tmp_path / "output")

    def ingest_file(file) -> list[tuple]:
        append_rows(data_dir, LANDING_FILES, [file])
        return collect_sorted_rows(
            queries.stream_orders_load(spark, data_dir, output_dir),
            "filepath",
            "orderid",
            "amount",
        )

    assert ingest_file(order_file("second", hour=2, OrderName="New Foundry")) == []
    assert ingest_file(customer_file("a year later", hour=9000)) == [
        ("second", 11, "250.00")
    ]
    assert ingest_file(
        order_file("first", hour=1, OrderName="New Foundry", Prices={})
    ) == [("first", 11, None)]


@pytest.mark.parametrize(
    ("stream", "file"),
    [
        (
            "orders",
            order_file(
                "one more", hour=99, OrderName="Buyer 1", OrderDate="2024-02-01"
            ),
        ),
        ("complaints", complaint_file("one more", hour=99, ComplaintSerialNo="S1")),
    ],
)
def test_single_file_batch_scans_one_partition_per_table(
    database, monkeypatch, stream, file
):
    job = LANDING_STREAMS[stream]
    spark = database.spark
    initial_files = []
    for n in range(1, 7):
        order_fields = {
            "OrderName": f"Buyer {n}",
            "OrderDate": f"2024-0{n}-01",
            "DocumentReferenceNumber": f"DR-{n}",
        }
        initial_files += [
            customer_file(f"buyer {n}", n * 200, CustomerName=f"Buyer {n}"),
            order_file(f"order {n}", **order_fields),
        ]
        initial_files += [
            order_file(f"held {n}", OrderName=str(n)),
            complaint_file(f"fault {n}", ComplaintSerialNo=f"S{n}"),
        ]
    with database.transaction() as transaction:
        job.prepare(transaction)
        job.apply(transaction, create_landing_df(spark, *initial_files))
        partitioned_tables = [
            table
            for table in (*STORED_TABLES, *STREAM_TABLES)
            if table.label and table in transaction
        ]
        run_in_parallel(
            spark,
            *(partial(transaction.compact, table) for table in partitioned_tables),
        )
        scan_spy = Mock(wraps=transaction._scan)
        monkeypatch.setattr(transaction, "_scan", scan_spy)
        job.apply(transaction, create_landing_df(spark, file))
    scanned_folders = {
        (call.args[0].name, Path(path).name)
        for call in scan_spy.call_args_list
        for path in call.args[1]
    }
    assert set(
        Counter(table for table, folder in scanned_folders if "=" in folder).values()
    ) == {1}


def test_stream_skips_files_already_processed_by_daily_load(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        {LANDING_FILES: [complaint_file("loaded", ComplaintDetails="first")]},
    )
    output_dir = str(tmp_path / "output")
    complaints_daily_load(spark, data_dir, output_dir)
    append_rows(
        data_dir,
        LANDING_FILES,
        [complaint_file("streamed", hour=1, ComplaintDetails="second")],
    )
    streamed_df = queries.stream_complaints_load(spark, data_dir, output_dir)
    assert collect_sorted_rows(streamed_df, "complaintid", "customerreviews") == [
        (2, "second")
    ]


class TestFailures:
    @pytest.fixture(autouse=True)
    def folders(self, tmp_path):
        files = [order_file("good"), complaint_file("bad", ComplaintSerialNo="")]
        self.data_dir, self.output = (
            write_tables(tmp_path / "input", {LANDING_FILES: files}),
            tmp_path / "output",
        )
        self.checkpoint = self.output / "_streams" / "triage"

    def assert_each_file_counts_once(self, spark):
        counts_df = queries.stream_landing_triage(
            spark, self.data_dir, str(self.output)
        )
        assert collect_sorted_rows(counts_df, "status", "files") == [
            ("bad_id", 1),
            ("ok", 1),
        ]
        output_tables = open_tables(spark, str(self.output))
        assert collect_sorted_rows(output_tables[VALID_FILES["order"]], "filepath") == [
            ("good",)
        ]
        assert collect_sorted_rows(output_tables[QUARANTINE], "filepath") == [("bad",)]

    def test_restart_applies_batch_that_failed_midway(self, spark):
        with dies_at("append", QUARANTINE):
            queries.stream_landing_triage(spark, self.data_dir, str(self.output))
        self.assert_each_file_counts_once(spark)

    def test_batch_committed_but_not_checkpointed_is_not_reapplied(self, spark):
        self.assert_each_file_counts_once(spark)
        for commit_file in (self.checkpoint / "commits").iterdir():
            commit_file.unlink()
        self.assert_each_file_counts_once(spark)

    def test_restart_with_missing_checkpoint_raises(self, spark):
        self.assert_each_file_counts_once(spark)
        self.checkpoint.rename(self.checkpoint.with_name("lost"))
        with pytest.raises(StreamingQueryException, match="is not the one that fed"):
            queries.stream_landing_triage(spark, self.data_dir, str(self.output))
