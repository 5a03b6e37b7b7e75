"""Tests for the table store, scratch storage, landing folders and the JDBC source."""

import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest

from cylmart.functions.dates import Month
from cylmart.schemas import CODES, CYLINDERS, DOCUMENT_REFERENCES, ORDER_LINES, ORDERS
from cylmart.session import run_in_parallel
from cylmart.sources import store as store_module
from cylmart.sources.jdbc import (
    SqlDatabase,
    partition_bounds_query,
    source_table_sql,
    build_range_predicates,
)
from cylmart.sources.landing import LandingFolders, LandingTable, open_landing
from cylmart.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from cylmart.sources.store import ConcurrentRunError, Store, open_tables
from cylmart.sources.tables import Table
from tests.builders import START, build_arrow_table, create_df
from tests.comparison import collect_sorted_rows

NOTES = Table("notes", "id bigint, note string", ("id",))
DAYS = Table("days", "day date, amount int", ("day",), filed_by="day")
JULY, AUGUST, SEPTEMBER = Month(2024, 7).through(Month(2024, 9))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "a store"))
    with store.transaction() as transaction:
        transaction.replace(
            NOTES, create_df(spark, NOTES, [(1, "one"), (2, "two"), (None, "none")])
        )
        transaction.replace(
            DAYS,
            create_df(
                spark, DAYS, [("2024-07-31", 1), ("2024-08-01", 2), ("2024-09-01", 3)]
            ),
        )
    return store


def test_writes_become_visible_atomically_on_commit(spark, store):
    before = store.read()
    with store.transaction() as transaction:
        transaction.replace(NOTES, create_df(spark, NOTES, [(3, "three")]))
        transaction.append(DAYS, create_df(spark, DAYS, [("2024-08-02", 4)]))
        assert (transaction[NOTES].count(), transaction[DAYS].count()) == (1, 4)
        assert (store.read()[NOTES].count(), store.read()[DAYS].count()) == (3, 3)
    after = open_tables(spark, store.location)
    assert (after[NOTES].count(), after[DAYS].count()) == (1, 4)
    assert (before[NOTES].count(), before[DAYS].count()) == (3, 3)


def test_failed_transaction_rolls_back_and_its_folders_are_reported_unused(
    spark, store
):
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: transaction.replace(NOTES, NOTES.empty(spark))
        )
    assert store.read()[NOTES].count() == 3
    assert store.unused_folders() == transaction.layout(NOTES).paths()


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentRunError), store.transaction() as slow_transaction:
        slow_transaction.append(NOTES, create_df(spark, NOTES, [(3, "slow")]))
        with store.transaction() as quick_transaction:
            quick_transaction.append(NOTES, create_df(spark, NOTES, [(3, "quick")]))
    assert collect_sorted_rows(store.read()[NOTES].filter("id = 3")) == [(3, "quick")]


@pytest.mark.parametrize("most_change_folders", [2, 32])
def test_upsert_keeps_latest_change_per_key_with_or_without_compaction(
    spark, store, monkeypatch, most_change_folders
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", most_change_folders)
    with store.transaction() as transaction:
        transaction.upsert(
            NOTES,
            create_df(spark, NOTES, [(1, "b"), (4, "b")]),
            remove=spark.range(2, 3),
        )
        transaction.upsert(
            NOTES,
            create_df(spark, NOTES, [(1, "c"), (None, "c")]),
            remove=spark.range(4, 5),
        )
        transaction.upsert(NOTES, create_df(spark, NOTES, [(2, "d")]))
    assert collect_sorted_rows(store.read()[NOTES]) == [(None, "c"), (1, "c"), (2, "d")]
    assert len(store.read().layout(NOTES).changes) < most_change_folders


def test_compaction_rewrites_only_changed_month_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 1)
    july_paths = store.read().layout(DAYS).paths([JULY])
    with store.transaction() as transaction:
        transaction.upsert(
            DAYS,
            create_df(spark, DAYS, [("2024-08-02", 5)]),
            create_df(spark, DAYS, [("2024-09-01", None)]),
        )
    assert collect_sorted_rows(store.read()[DAYS]) == [
        ("2024-07-31", 1),
        ("2024-08-01", 2),
        ("2024-08-02", 5),
    ]
    assert (
        store.read().layout(DAYS).paths([JULY]),
        store.read().layout(DAYS).changes,
    ) == (july_paths, [])


def test_replace_months_discards_changes_only_in_replaced_partitions(spark, store):
    with store.transaction() as transaction:
        transaction.upsert(
            DAYS, create_df(spark, DAYS, [("2024-07-31", 7), ("2024-08-01", 7)])
        )
        transaction.replace_months(
            DAYS, create_df(spark, DAYS, [("2024-08-09", 8)]), [AUGUST]
        )
    assert collect_sorted_rows(store.read()[DAYS]) == [
        ("2024-07-31", 7),
        ("2024-08-09", 8),
        ("2024-09-01", 3),
    ]


def test_single_key_lookup_and_upsert_access_only_its_shard(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 1)
    sharded_table = replace(NOTES, sharded_by="coalesce(id, 0)")
    update_df = create_df(spark, NOTES, [(2, "new")])
    with store.transaction() as transaction:
        transaction.compact(sharded_table)
        before = transaction.layout(sharded_table).folders
        assert {
            Path(file).parent.name
            for file in transaction.around(sharded_table, update_df).inputFiles()
        } == {"shard=2"}
        transaction.upsert(sharded_table, update_df)
    assert [
        shard
        for shard, paths in transaction.layout(sharded_table).folders.items()
        if paths != before[shard]
    ] == ["2"]
    assert collect_sorted_rows(store.read()[sharded_table]) == [
        (None, "none"),
        (1, "one"),
        (2, "new"),
    ]


def test_appends_are_compacted_and_reads_use_latest_version(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    for day in range(2, 7):
        with store.transaction() as transaction:
            transaction.append(DAYS, create_df(spark, DAYS, [(f"2024-08-0{day}", day)]))
        assert store.read().version == day
        assert len(store.read().layout(DAYS).paths([AUGUST])) <= 2
    assert store.read()[DAYS].count() == 8


def test_reading_months_prunes_other_partitions(store):
    df = store.read().months(DAYS, [JULY, SEPTEMBER])
    assert collect_sorted_rows(df) == [("2024-07-31", 1), ("2024-09-01", 3)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "month=2024-07",
        "month=2024-09",
    }


def test_missing_input_raises_and_unwritten_table_is_empty(spark, store, tmp_path):
    assert store.read()[replace(NOTES, name="later")].isEmpty()
    with pytest.raises(LookupError, match=ORDERS.name):
        store.read()[ORDERS]
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "mistyped"))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_landing_reads_whole_files_with_folder_and_landing_time(spark, tmp_path):
    bodies = {
        "landing/Orders/Peña 100%.json": b'{\n"a": 1\n}',
        "landing/CustomerComplaint/images/1.png": b"\x89PNG",
    }
    root = tmp_path / "web forms"
    for name, body in bodies.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(body)
        os.utime(root / name, (0, START.timestamp()))
    landing = open_landing(spark, str(root))
    assert isinstance(landing, LandingFolders)
    assert collect_sorted_rows(
        landing.read(), "filepath", "folder", "unix_seconds(landedat)", "body"
    ) == [
        (
            "landing/CustomerComplaint/images/1.png",
            "landing/CustomerComplaint/images",
            START.timestamp(),
            None,
        ),
        (
            "landing/Orders/Peña 100%.json",
            "landing/Orders",
            START.timestamp(),
            '{\n"a": 1\n}',
        ),
    ]


def test_landing_reads_all_data_files_from_selected_folders_only(spark, tmp_path):
    expected_files = {
        "forms/.x.json": "1",
        "forms/_x.json": "2",
        "forms/_x=y.json": "3",
        "forms/a.json": "4",
        "forms/e": "",
    }
    ignored_files = {"forms/b.json._COPYING_": "", "forms/.e.crc": ""}
    other_files = {
        "forms/images/1.png": "5",
        "forms/_old/c.json": "6",
        "other/d.json": "",
    }
    root = tmp_path / "100% [of] forms"
    for name, body in (expected_files | ignored_files | other_files).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(body)
    files_df = open_landing(spark, str(root), ["forms", "not/there"]).read()
    assert collect_sorted_rows(files_df, "filepath", "body") == sorted(
        expected_files.items()
    )
    assert not any(file.endswith(".png") for file in files_df.inputFiles())
    assert collect_sorted_rows(
        open_landing(spark, str(root)).read(), "filepath", "body"
    ) == sorted((expected_files | other_files).items())
    assert open_landing(spark, str(root), ["not/there"]).read().isEmpty()


def test_open_landing_detects_landing_table(spark, small_dir):
    assert isinstance(open_landing(spark, small_dir), LandingTable)


def test_partitioned_jdbc_reads_share_one_snapshot(spark):
    database = SqlDatabase(
        spark, "jdbc:postgresql://orders.example/orders", connections=4
    ).as_of("00000003-0000001B-1")
    options = database.read_options(ORDER_LINES, 1, 100)
    partition_options = [
        options[name]
        for name in (
            "dbtable",
            "partitionColumn",
            "lowerBound",
            "upperBound",
            "numPartitions",
        )
    ]
    assert partition_options == ["ordercylinder", "orderid", "1", "101", "4"]
    assert options["sessionInitStatement"].endswith(
        "SET TRANSACTION SNAPSHOT '00000003-0000001B-1'"
    )
    assert "partitionColumn" not in database.read_options(ORDER_LINES, None, None)
    assert not SqlDatabase(spark, database.url).as_of("paused-replica").options
    with pytest.raises(ValueError, match="not the id of an exported snapshot"):
        database.as_of("1'; SELECT '")


def test_source_sql_unions_three_code_tables():
    source_ctes = """
    WITH cylindertype (cylindertypeid, cylindertype, cylindervolume) AS (VALUES (1, 'Tall', 50)),
         payment (paymentid, paymenttype, paymentdescription) AS (VALUES (1, 'Cash', 'On delivery')),
         salesperson (salespersonid, salespersonname) AS (VALUES (1, 'Seller One'))
    """
    query = f"{source_ctes} SELECT {', '.join(CODES.columns)} FROM {source_table_sql(CODES)} ORDER BY listname"
    with duckdb.connect() as connection:
        assert connection.execute(query).fetchall() == [
            (1, "cylindertype", "Tall", None, 50),
            (1, "payment", "Cash", "On delivery", None),
            (1, "salesperson", "Seller One", None, None),
        ]


@pytest.mark.parametrize(
    "serials",
    [
        [],
        ["A1"],
        [None, "", "it's", *(f"{prefix}{n}" for prefix in "Aaz" for n in range(33))],
    ],
)
def test_string_key_partitions_are_complete_disjoint_and_balanced(serials):
    with duckdb.connect() as connection:
        connection.register(
            "cylinder",
            build_arrow_table(CYLINDERS, [(serial, 1, 1, None) for serial in serials]),
        )
        lower_bounds = [
            bound
            for _, bound in sorted(
                connection.execute(partition_bounds_query(CYLINDERS, 4)).fetchall()
            )
        ]
        queries = (
            f"SELECT serialno FROM cylinder WHERE {predicate}"
            for predicate in build_range_predicates("serialno", lower_bounds)
        )
        partitions = [connection.execute(query).fetchall() for query in queries]
    assert sorted(
        (serial for partition in partitions for (serial,) in partition), key=repr
    ) == sorted(serials, key=repr)
    assert max(map(len, partitions)) <= len(serials) / 4 + 2


def test_source_sql_preserves_document_reference_types():
    source_cte = "WITH documentreference (documentreferencenumber, documentreferencetype) AS (VALUES ('DR-1', 'Receipt'))"
    query = f"{source_cte} SELECT {', '.join(DOCUMENT_REFERENCES.columns)} FROM {source_table_sql(DOCUMENT_REFERENCES)}"
    with duckdb.connect() as connection:
        assert connection.execute(query).fetchall() == [("DR-1", "Receipt", None, None)]
