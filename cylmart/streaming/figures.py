"""Running aggregates: the sales fact, hourly order intake, and complaint trends."""

from pyspark.sql import DataFrame

from cylmart.functions.dates import truncate_to_hour
from cylmart.functions.numbers import cast_money
from cylmart.functions.tags import filter_fault_tags
from cylmart.landing.forms import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SORT_KEY,
    COMPLAINT_FORM,
    ORDER_FORM,
    filter_accepted,
    read_documents,
)
from cylmart.operators.grouping import first_per_key, aggregate_by
from cylmart.operators.joins import filter_by_id_range, stack
from cylmart.schemas import ORDER_LINES, ORDERS, SALES_FACT
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize
from cylmart.sources.store import Transaction
from cylmart.sources.tables import Table, shard_by_week
from cylmart.streaming.runner import StreamJob, upsert_totals
from cylmart.warehouse.facts import build_sales_lines

TREND_DAYS = 7

# The earliest file for each order, with values as submitted (no lookups applied).
ORIGINAL_ORDERS = Table(
    "original_orders",
    "documentreferencenumber string, customername string, branchname string, orderdate date, paymenttype string, "
    "landedat timestamp, filepath string, cylinders bigint, amount decimal(28,2)",
    (
        "documentreferencenumber",
        "customername",
        "branchname",
        "orderdate",
        "paymenttype",
    ),
    sharded_by="unix_date(orderdate)",
)
HOURLY_INTAKE = Table(
    "hourly_intake",
    "hourstart timestamp, branchname string, neworders bigint, repeats bigint, cylinders bigint, amount decimal(28,2)",
    ("hourstart", "branchname"),
    sharded_by=shard_by_week("hourstart"),
)
# Tracks the cylinders already counted in each window so that distinct counts stay exact.
TREND_CYLINDERS = Table(
    "trend_cylinders", "lastday date, tag string, serialno string", filed_by="lastday"
)
COMPLAINT_TRENDS = Table(
    "complaint_trends",
    "lastday date, tag string, complaints bigint, cylinders bigint",
    ("lastday", "tag"),
)


def add_sales(transaction: Transaction, lines: DataFrame) -> None:
    """Incrementally aggregate new order lines into the sales fact, keeping one row per group."""
    batch = transaction.with_rows(
        {
            ORDER_LINES: lines,
            ORDERS: filter_by_id_range(transaction[ORDERS], lines, "orderid"),
        }
    )
    upsert_totals(transaction, SALES_FACT, build_sales_lines(batch))


def _compute_intake_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return the hourly intake deltas for reclassifying order files as originals (+1) or duplicates (-1)."""
    return orders.selectExpr(
        "landedat",
        "branchname",
        f"{sign} AS neworders",
        f"{-sign} AS repeats",
        f"{sign} * cylinders AS cylinders",
        f"if({sign} > 0, amount, -amount) AS amount",
    )


def count_intake(transaction: Transaction, files: DataFrame) -> None:
    """Count order files by landing hour: each order's earliest file as new, and the rest as duplicates.

    Every file is first counted as a duplicate, then originals are reclassified. If a file landed before
    its order's recorded original, the previous original is reclassified as a duplicate.
    """
    amount_expr = f"aggregate(lines, {cast_money('0')}, (total, line) -> {cast_money('total + line.price')})"
    documents = filter_accepted(read_documents(files, ORDER_FORM))
    orders = materialize(
        ORIGINAL_ORDERS.conform(
            documents.selectExpr("*", "size(lines) cylinders", f"{amount_expr} amount")
        )
    )
    key_columns = list(ORIGINAL_ORDERS.key)
    existing = transaction.around(ORIGINAL_ORDERS, orders)
    previous_originals = existing.selectExpr(
        *key_columns,
        f"{ARRIVAL_SORT_KEY} AS held",
        "struct(landedat, branchname, cylinders, amount) AS holder",
    )
    candidates = first_per_key(orders, key_columns, ARRIVAL_COLUMNS).join(
        previous_originals, key_columns, "left"
    )
    new_originals = materialize(
        candidates.filter(f"held IS NULL OR {ARRIVAL_SORT_KEY} < held")
    )
    deltas = stack(
        orders.selectExpr(
            "landedat",
            "branchname",
            "0 AS neworders",
            "1 AS repeats",
            "0 AS cylinders",
            "0 AS amount",
        ),
        _compute_intake_deltas(new_originals, 1),
        _compute_intake_deltas(
            new_originals.filter("held IS NOT NULL").select("holder.*"), -1
        ),
    ).selectExpr("*", f"{truncate_to_hour('landedat')} AS hourstart")
    run_in_parallel(
        transaction.spark,
        lambda: upsert_totals(transaction, HOURLY_INTAKE, deltas),
        lambda: transaction.upsert(ORIGINAL_ORDERS, new_originals),
    )


def count_trends(transaction: Transaction, files: DataFrame) -> None:
    """Count complaints per fault tag in every sliding window that contains the complaint date."""
    faults = filter_accepted(read_documents(files, COMPLAINT_FORM)).selectExpr(
        "date(complaintdate) AS day",
        f"explode({filter_fault_tags('chiefcomplaints')}) AS tag",
        "serialno",
    )
    windowed_faults = faults.selectExpr(
        "*", f"explode(sequence(0, {TREND_DAYS - 1})) AS age"
    )
    counts = materialize(
        aggregate_by(
            windowed_faults,
            ["date_add(day, age) AS lastday", "tag", "serialno"],
            complaints="count(*)",
        )
    )
    unseen = counts
    if TREND_CYLINDERS in transaction:
        seen = transaction.months(TREND_CYLINDERS, TREND_CYLINDERS.months_in(counts))
        unseen = counts.join(seen, TREND_CYLINDERS.columns, "left_anti")
    cylinder_deltas = transaction.append(TREND_CYLINDERS, unseen).selectExpr(
        "*", "1 AS cylinders"
    )
    upsert_totals(transaction, COMPLAINT_TRENDS, stack(counts, cylinder_deltas))


SALES_STREAM = StreamJob("sales", add_sales)
INTAKE_STREAM = StreamJob("intake", count_intake, (ORDER_FORM,))
TREND_STREAM = StreamJob("trends", count_trends, (COMPLAINT_FORM,))
