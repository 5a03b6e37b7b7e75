"""Tests for how often the jobs shuffle the rows of large tables."""

import re
from datetime import date
from decimal import Decimal

import pytest
from cylmart.functions.dates import Month
from cylmart.landing.forms import ORDER_FORM
from cylmart.landing.ledger import parse_pending_files
from cylmart.operators import joins, spreading
from cylmart.operators.joins import semi_join_with_flag, prefilter_by_bitmap
from cylmart.orders.inserts import insert_document_references
from cylmart.reports.cylinders import find_double_bookings
from cylmart.schemas import (
    LOGISTICS_FACT,
    ORDER_LINES,
    SALES_FACT,
)
from cylmart.sources.store import Store, open_tables
from cylmart.warehouse import facts
from cylmart.warehouse.facts import build_order_facts
from tests.builders import delivery_file, create_df, create_landing_df, order_file
from tests.comparison import collect_sorted_rows
from tests.test_scale import CLUSTER_LIKE_CONF, get_query_plan
from tests.traffic import (
    LINE_COUNT,
    ORDER_COUNT,
    get_last_shuffle_metrics,
    count_shuffled_rows,
)

RUN_DATE = date(2024, 9, 19)
AUGUST = Month(2024, 8)


def create_delivery_reports_for_all_months(spark):
    return create_landing_df(
        spark, *(delivery_file(f"report {i}", LogisticsID=str(i)) for i in range(4))
    )


def test_duplicate_existing_facts_are_not_summed_and_do_not_affect_other_fact_table(
    spark, small_dir
):
    lines_df = create_df(
        spark, ORDER_LINES, [(10, "A1", None), (10, "A1", None), (10, "B2", None)]
    )
    stale_row, current_row = [
        ("20240805", 7, 1, 1, 1, product_id, 1, 1, None) for product_id in (1, 2)
    ]
    existing_df = create_df(
        spark, SALES_FACT, [stale_row, stale_row, current_row, current_row]
    )
    new_facts = build_order_facts(
        open_tables(spark, small_dir).with_rows({ORDER_LINES: lines_df}), [existing_df]
    )
    assert collect_sorted_rows(
        new_facts[SALES_FACT], "productid", "quantity", "revenue"
    ) == [(1, 2, None)]
    assert collect_sorted_rows(
        new_facts[LOGISTICS_FACT], "productid", "deliveryquantity"
    ) == [(1, 2), (2, 1)]


def test_cylinder_and_logistics_joins_use_shuffled_hash_join(
    spark, busy_dir, configure, monkeypatch
):
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(facts, "materialize", lambda df, *_: df)
    plan = get_query_plan(
        build_order_facts(open_tables(spark, busy_dir))[LOGISTICS_FACT]
    )
    assert sorted(re.findall(r"ShuffledHashJoin \[([a-z]+)", plan)) == [
        "logisticsid",
        "serialno",
    ]


def test_double_booking_partition_count_scales_with_line_count(
    spark, busy_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_TASK_ROWS", LINE_COUNT // 10)
    database = open_tables(spark, busy_dir)
    doubled_database = database.with_rows(
        {ORDER_LINES: database[ORDER_LINES].union(database[ORDER_LINES])}
    )
    assert [
        find_double_bookings(tables).rdd.getNumPartitions()
        for tables in (database, doubled_database)
    ] == [10, 20]


def test_bitmap_prefilter_has_no_false_negatives_despite_collisions(spark, monkeypatch):
    ids = [-(2**63), -65, -1, 0, 63, 64, 1000, 2**63 - 1]
    keys_df = create_df(spark, "id bigint", [(key,) for key in (*ids, *ids, None)])
    df = keys_df.union(spark.range(2000, 3000))
    assert sorted(
        key for (key,) in prefilter_by_bitmap(df, keys_df, "id").collect()
    ) == sorted(2 * ids)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 3)
    assert sorted(
        key for (key,) in prefilter_by_bitmap(df, keys_df, "id").collect() if key in ids
    ) == sorted(2 * ids)


@pytest.mark.parametrize("most_blocks", [0, 100])
def test_semi_join_with_flag_is_exact_with_and_without_broadcast(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", most_blocks)
    flags = [
        (-1, True),
        (0, False),
        (0, True),
        (63, False),
        (64, None),
        (2**63 - 1, True),
        (None, True),
    ]
    df = create_df(
        spark,
        "id bigint",
        [(key,) for key in (-65, -1, 0, 0, 1, 63, 64, 127, 2**63 - 1, None)],
    )
    joined_df = semi_join_with_flag(
        df, create_df(spark, "id bigint, isout boolean", flags), "id", "isout"
    )
    assert sorted(joined_df.collect()) == [
        (-1, True),
        (0, True),
        (0, True),
        (63, False),
        (64, False),
        (2**63 - 1, True),
    ]


def test_finds_new_document_numbers_without_shuffling_full_table(spark, busy_dir):
    files = [
        order_file(number, DocumentReferenceNumber=number)
        for number in ("N-1", "unused")
    ]
    inserted_rows = []
    with Store(spark, seed=busy_dir).transaction() as transaction:
        parsed = parse_pending_files(
            transaction, create_landing_df(spark, *files), [ORDER_FORM]
        )
        shuffled_count = count_shuffled_rows(
            spark,
            lambda: inserted_rows.extend(
                insert_document_references(transaction, parsed).collect()
            ),
        )
    assert [row.documentreferencenumber for row in inserted_rows] == ["unused"]
    assert shuffled_count < ORDER_COUNT / 4


def test_fact_files_are_sorted_for_compression(spark, busy_dir):
    for file in build_order_facts(open_tables(spark, busy_dir))[
        SALES_FACT
    ].inputFiles():
        keys = (
            spark.read.parquet(file)
            .filter("issales")
            .select("dateid", "customerid", "cylindertypeid")
            .collect()
        )
        assert keys == sorted(keys)


def test_buckets_per_day_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(spreading, "MAX_TASK_ROWS", 50)
    df = spreading.repartition_by_day(
        spark.range(4000).selectExpr("id", "1 AS day"), 4000, "day", "id"
    )
    assert df.select(spreading.DAY_BUCKET_COLUMN).distinct().count() == 20


def test_order_aggregation_task_count_scales_with_line_count(
    spark, busy_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_TASK_ROWS", LINE_COUNT // 10)
    database = open_tables(spark, busy_dir)
    doubled_database = database.with_rows(
        {ORDER_LINES: database[ORDER_LINES].union(database[ORDER_LINES])}
    )
    assert get_last_shuffle_metrics(spark, lambda: build_order_facts(database)) == (
        LINE_COUNT,
        10,
    )
    assert get_last_shuffle_metrics(
        spark, lambda: build_order_facts(doubled_database)
    ) == (LINE_COUNT, 20)


@pytest.mark.parametrize(
    ("key", "groups", "shuffles"),
    [("id % 100", 100, 1), ("if(id % 2 = 0, 0, id % 100)", 51, 2)],
)
def test_preaggregates_before_repartition_only_when_skewed(
    spark, monkeypatch, key, groups, shuffles
):
    monkeypatch.setattr(spreading, "MAX_TASK_ROWS", 1000)
    df = spark.range(6000).selectExpr(f"{key} AS key", "id % 2 AS kind")
    aggregated_df = spreading.aggregate_and_repartition(
        df, df, 6000, ["key", "kind"], size="count(*)"
    )
    assert get_query_plan(aggregated_df).count("Exchange") == shuffles
    group_sizes = [row.size for row in aggregated_df.collect()]
    assert (len(group_sizes), sum(group_sizes)) == (groups, 6000)


def test_fact_files_respect_max_rows_per_file(spark, busy_dir, monkeypatch):
    monkeypatch.setattr(facts, "FACT_FILE_ROWS", 3000)
    sales_df = build_order_facts(open_tables(spark, busy_dir))[SALES_FACT]
    assert (
        max(spark.read.parquet(file).count() for file in sales_df.inputFiles()) == 3000
    )
    assert sales_df.count() == LINE_COUNT


def test_revenue_above_max_price_is_summed_and_compared_without_precision_loss(
    spark, small_dir
):
    max_price = Decimal("9999999999999999.99")
    lines_df = create_df(
        spark, ORDER_LINES, 2 * [(10, "A1", str(max_price)), (10, "B2", str(max_price))]
    )
    revenues = {1: 2 * max_price, 2: 2 * max_price - Decimal("0.01")}
    existing_df = create_df(
        spark,
        SALES_FACT,
        [
            ("20240805", 7, 1, 1, 1, product_id, 1, 2, str(revenues[product_id]))
            for product_id in revenues
        ],
    )
    new_facts = build_order_facts(
        open_tables(spark, small_dir).with_rows({ORDER_LINES: lines_df}), [existing_df]
    )
    assert new_facts[SALES_FACT].select("productid", "revenue").collect() == [
        (2, 2 * max_price)
    ]


def test_bitmap_prefilter_distinguishes_id_ranges_that_differ_in_high_bits(spark):
    df = spark.range(200_000).selectExpr(
        "shiftleft(id DIV 20000, 30) + id % 20000 AS id", "id % 20000 AS position"
    )
    assert (
        20_000
        <= prefilter_by_bitmap(df, df.filter("position >= 18000"), "id").count()
        < 25_000
    )
