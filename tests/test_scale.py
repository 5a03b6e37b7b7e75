"""Tests for the physical plan properties that the jobs rely on with large tables and skewed keys."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from cylmart.audits import queries as audits
from cylmart.complaints import queries as complaints
from cylmart.landing import queries as landing
from cylmart.models.price import ForestParams, fit_price_model
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate
from cylmart.orders.deliveries import cylinder_statuses, loans
from cylmart.orders.lookups import PLACEHOLDER_SERIAL, join_cylinders
from cylmart.orders.views import order_overview
from cylmart.reports import queries as reports
from cylmart.schemas import CUSTOMERS, CYLINDERS, LOGISTICS, ORDER_LINES, ORDERS
from cylmart.sources.store import open_tables
from cylmart.warehouse.facts import fact_lines, logistics_fact, sales_fact

# Simulate cluster-scale data with a few thousand rows: disable auto-broadcast and lower the skew threshold to kilobytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Matches a shuffle to a single partition, unless a partial aggregate first reduces each partition to one row.
SINGLE_PARTITION_PATTERN = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])"


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("compute", "hot_key"),
    [
        (sales_fact, "serialno"),
        (sales_fact, "orderid"),
        (logistics_fact, "serialno"),
        (order_overview, "serialno"),
        (cylinder_statuses, "orderid"),
        (loans, "orderid"),
    ],
)
def test_hot_key_in_order_lines_uses_skew_join(
    spark, small_dir, configure, compute, hot_key
):
    configure(CLUSTER_LIKE_CONF)
    key_exprs = {"orderid": "id", "serialno": "id", hot_key: "if(id % 3 = 0, 10, id)"}
    lines_df = spark.range(30_000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in key_exprs.items()), "hash(id) AS price"
    )
    database = open_tables(spark, small_dir)
    all_ids_expr = "explode(sequence(0, 29999))"
    tables = {
        ORDER_LINES: lines_df,
        ORDERS: database[ORDERS].selectExpr(
            f"{all_ids_expr} AS orderid", *ORDERS.values
        ),
        CYLINDERS: spark.sql(f"SELECT {all_ids_expr}, 1, 1, 'Unavailable'").toDF(
            *CYLINDERS.columns
        ),
    }
    result_df = compute(
        database.with_rows({table: table.conform(df) for table, df in tables.items()})
    )
    assert result_df.collect()
    assert re.search(rf"Join\(skew=true\) \[{hot_key}", get_query_plan(result_df))


@pytest.mark.parametrize(
    ("compute", "hot_key"),
    [
        (order_overview, "customerid"),
        (order_overview, "logisticsid"),
        (fact_lines, "logisticsid"),
    ],
)
def test_hot_key_in_orders_uses_skew_join(
    spark, small_dir, configure, compute, hot_key
):
    configure(CLUSTER_LIKE_CONF)
    database = open_tables(spark, small_dir)

    def replicate_rows(table, **overrides: str):
        exploded_df = (
            database[table]
            .selectExpr("*", "explode(sequence(0L, 29999L)) AS id")
            .repartition(4)
        )
        return exploded_df.selectExpr(
            *(f"{overrides.get(name, name)} AS {name}" for name in table.columns)
        )

    key_exprs = {
        "orderid": "id",
        "customerid": "id",
        "logisticsid": "id",
        hot_key: "if(id % 3 = 0, 7, id)",
    }
    tables = {
        table: replicate_rows(table, **{table.key[0]: "id"})
        for table in (CUSTOMERS, LOGISTICS, ORDER_LINES)
    }
    result_df = compute(
        database.with_rows({**tables, ORDERS: replicate_rows(ORDERS, **key_exprs)})
    )
    assert len(result_df.collect()) == 30_000
    assert re.search(rf"Join\(skew=true\) \[{hot_key}", get_query_plan(result_df))


def test_price_prediction_uses_skew_join_for_hot_customer(spark, configure):
    lines_df = spark.range(30_000).selectExpr(
        "id AS orderid",
        "hex(id) AS serialno",
        "id % 7 AS price",
        "'Oxygen' AS producttype",
        "'Medical' AS productcategory",
        "string(if(id % 3 = 0, 7, id % 1000)) AS customerid",
    )
    model = fit_price_model(lines_df, ForestParams(trees=1, depth=1))
    configure(CLUSTER_LIKE_CONF)
    predictions_df = model.predict(lines_df)
    assert len(predictions_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(predictions_df)


def test_reconciliation_scans_order_lines_once(spark, small_dir):
    assert (
        get_query_plan(
            audits.facts_reconciliation(spark, small_dir), "formatted"
        ).count(f"{ORDER_LINES.name}.parquet")
        == 1
    )


def test_placeholder_serial_is_evenly_partitioned_without_aqe(spark, configure):
    configure({**CLUSTER_LIKE_CONF, "spark.sql.adaptive.enabled": "false"})
    lines_df = spark.range(30_000).selectExpr(
        "id AS orderid", f"if(id % 3 = 0, '{PLACEHOLDER_SERIAL}', hex(id)) serialno"
    )
    joined_df = join_cylinders(lines_df, lines_df.select("serialno").distinct())
    partition_sizes = [
        size
        for _, size in aggregate_by(
            joined_df, ["spark_partition_id()"], size="count(*)"
        ).collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * min(partition_sizes)


def test_join_aggregate_supports_skew_join(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    joined_df = join_aggregate(df, aggregate_by(df, ["key"], size="count(*)"), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df)


def test_top_customers_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* 5, Partial",
        get_query_plan(reports.top_customers_by_salesperson(spark, small_dir)),
    )


def test_complaint_lookup_pushes_down_filter_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(
        complaints.complaint_query_item(spark, small_dir, "A1", "isreplaced"),
        "formatted",
    )
    assert "EqualTo(serialno,A1)" in plan
    assert (
        "ReadSchema: struct<serialno:string,complaintid:bigint,isreplaced:boolean>"
        in plan
    )


def test_json_body_is_parsed_once_for_fields_and_once_for_prices(spark, small_dir):
    assert (
        get_query_plan(landing.landing_order_lines(spark, small_dir)).count(
            "from_json("
        )
        == 2
    )
