"""Build the three fact tables from the current order database. Null is a valid value in every key.

The `_lines` functions return fact rows before aggregation. Reports that only sum measures can use them
to skip the shuffle to the fact's grain, which is almost as large as the lines themselves.

No broadcast is forced. Spark broadcasts a join side only if it is small enough; otherwise hot keys are salted
or split. Orders are enriched first and joined to their lines last, so that each order's lines end up
in one task and are partially aggregated there.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import business_today, to_date_id, date_literal
from cylmart.functions.numbers import PRICE_TYPE, cast_money, sum_money
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import stack
from cylmart.operators.spreading import (
    DAY_BUCKET_COLUMN,
    spread,
    repartition_by_day,
    aggregate_and_repartition,
)
from cylmart.orders.deliveries import AVAILABLE, UNAVAILABLE
from cylmart.orders.lookups import join_cylinders
from cylmart.schemas import (
    AREAS,
    BRANCHES,
    CYLINDERS,
    LOGISTICS,
    LOGISTICS_FACT,
    ORDER_LINES,
    ORDERS,
    SALES_FACT,
)
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Table, Tables

SALES_TOTALS = {"quantity": "sum(quantity)", "revenue": sum_money("revenue")}
LOGISTICS_TOTALS = {
    "deliveryquantity": "sum(deliveryquantity)",
    "pickupquantity": "sum(pickupquantity)",
}

# Ordered from low to high cardinality, so that adjacent rows form long runs that compress well in a shuffle.
_ORDER_KEYS = ["dateid", "areaid", "branchid", "paymentid", "customerid", "driverid"]
_LINE_KEYS = ["productid", "cylindertypeid"]
_COMBINED_KEYS = [*_ORDER_KEYS, *_LINE_KEYS]
_COMBINED_COLUMNS = [*_ORDER_KEYS, *LOGISTICS_TOTALS, *_LINE_KEYS, *SALES_TOTALS]
# A task that writes facts partitioned by month sorts its entire input, at most 32 files with Spark's defaults.
FACT_FILE_ROWS = 100_000


def _join_order_lines(database: Tables, orders: DataFrame) -> DataFrame:
    """Join orders to their lines, dropping lines with no matching cylinder."""
    dated_orders = orders.selectExpr("*", f"{to_date_id('orderdate')} AS dateid")
    return join_cylinders(database[ORDER_LINES], database[CYLINDERS]).join(
        dated_orders, "orderid"
    )


def _aggregate_to_fact_grain(
    lines: DataFrame, fact: Table, aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate lines by the fact's key, using orderdate for dateid because strings cost more to hash and shuffle."""
    aggregated = aggregate_by(lines, ["orderdate", *fact.key[1:]], **aggregations)
    return aggregated.selectExpr(
        f"{to_date_id('orderdate')} AS dateid", *fact.columns[1:]
    )


def build_sales_lines(database: Tables) -> DataFrame:
    """Return each line sold by a branch in a known area, with the sales fact columns plus order and load dates."""
    orders = (
        database[ORDERS]
        .join(database[BRANCHES], "branchid")
        .join(database[AREAS], "areaid")
    )
    lines = _join_order_lines(database, orders)
    return lines.selectExpr(
        *SALES_FACT.key, "1L AS quantity", "price AS revenue", "orderdate", "loaddate"
    )


def sales_fact(database: Tables) -> DataFrame:
    """Aggregate cylinders sold and revenue, using the branch's area. Revenue is null if no line has a price."""
    return _aggregate_to_fact_grain(
        build_sales_lines(database), SALES_FACT, SALES_TOTALS
    )


def build_logistics_lines(database: Tables) -> DataFrame:
    """Return the logistics fact columns for each line whose order has a matching branch and logistics record."""
    orders = (
        database[ORDERS]
        .join(database[LOGISTICS], "logisticsid")
        .join(database[BRANCHES], "branchid")
    )
    orders = orders.selectExpr(
        "*",
        "deliverydate <=> orderdate AS delivered",
        "pickupdate <=> orderdate AS pickedup",
    )
    return _join_order_lines(database, orders).selectExpr(
        *LOGISTICS_FACT.key,
        "bigint(delivered) AS deliveryquantity",
        "bigint(pickedup) AS pickupquantity",
        "orderdate",
    )


def logistics_fact(database: Tables) -> DataFrame:
    """Count the cylinder deliveries and pickups that happened on the order date."""
    return _aggregate_to_fact_grain(
        build_logistics_lines(database), LOGISTICS_FACT, LOGISTICS_TOTALS
    )


def _get_fact_orders(database: Tables) -> DataFrame:
    """Return orders that qualify for the sales or logistics fact, with per-line logistics measures if applicable."""
    orders = (
        database[ORDERS]
        .select(
            "orderdate", "paymentid", "branchid", "customerid", "orderid", "logisticsid"
        )
        .join(
            database[LOGISTICS].selectExpr("*", "true AS ismoved"),
            "logisticsid",
            "left",
        )
        .join(database[BRANCHES], "branchid")
        .join(database[AREAS].selectExpr("areaid", "true AS issold"), "areaid", "left")
    )
    return orders.filter("issold OR ismoved").selectExpr(
        "issold",
        "orderdate",
        "if(ismoved, bigint(pickupdate <=> orderdate), NULL) AS pickupquantity",
        "if(ismoved, bigint(deliverydate <=> orderdate), NULL) AS deliveryquantity",
        "paymentid",
        "areaid",
        "branchid",
        "driverid",
        "customerid",
        "orderid",
    )


def fact_lines(database: Tables) -> DataFrame:
    """Build sales and logistics lines in one pass. A fact's measures are null on lines that it excludes."""
    return _join_order_lines(database, _get_fact_orders(database)).selectExpr(
        *SALES_FACT.key,
        "driverid",
        "orderdate",
        "if(issold, 1L, NULL) AS quantity",
        "if(issold, price, NULL) AS revenue",
        *LOGISTICS_TOTALS,
    )


def _aggregate_order_lines(
    database: Tables, lines: DataFrame, line_count: int
) -> DataFrame:
    """Aggregate both facts' lines by order, product and cylinder type, sizing partitions from `line_count`.

    By default, Spark sizes these tasks by their narrow input rows. The much wider output rows then
    overflow the next shuffle's buffer and are written to disk twice.
    """
    # Shuffle hash joins stream the lines and orders, so neither is sorted or spilled before they are joined.
    hinted_tables = database.with_rows(
        {
            table: database[table].hint("shuffle_hash")
            for table in (CYLINDERS, LOGISTICS)
        }
    )
    matched_lines = join_cylinders(lines, hinted_tables[CYLINDERS])
    line_totals = aggregate_and_repartition(
        matched_lines,
        lines,
        line_count,
        ["orderid", *_LINE_KEYS],
        linecount="count(*)",
        amount="sum(price)",
    )
    return line_totals.join(
        spread(_get_fact_orders(hinted_tables), line_count, "orderid"), "orderid"
    ).selectExpr(
        f"{to_date_id('orderdate')} AS dateid",
        *_COMBINED_KEYS[1:],
        "if(issold, linecount, NULL) AS quantity",
        "if(issold, amount, NULL) AS revenue",
        *(f"linecount * {name} AS {name}" for name in LOGISTICS_TOTALS),
    )


def _repartition_by_day_and_customer(df: DataFrame, count: int) -> DataFrame:
    """Repartition by day and customer. Revenue is shuffled at a third of its width, or as a string on overflow."""
    downcast_expr = f"try_cast(revenue AS {PRICE_TYPE})"
    overflow_expr = f"if({downcast_expr} IS NULL, string(revenue), NULL) AS overflow"
    shuffle_input = df.selectExpr(
        "isstored",
        overflow_expr,
        *_COMBINED_COLUMNS[:-1],
        f"{downcast_expr} AS revenue",
    )
    return repartition_by_day(shuffle_input, count, "dateid", "customerid").selectExpr(
        "* EXCEPT (overflow, revenue)",
        f"coalesce({cast_money('revenue')}, {cast_money('overflow')}) AS revenue",
    )


def _explode_by_fact(df: DataFrame) -> DataFrame:
    """Emit each row once per applicable fact, flagged by `issales`, with the other fact's columns set to null."""
    exploded = df.selectExpr("*", "explode(array(true, false)) AS issales")
    applicable = exploded.filter("if(issales, quantity, deliveryquantity) IS NOT NULL")
    exclusive_columns = [
        name
        for name in _COMBINED_COLUMNS
        if (name in SALES_FACT.types) != (name in LOGISTICS_FACT.types)
    ]
    masked_exprs = (
        f"if(issales = {name in SALES_FACT.types}, {name}, NULL) AS {name}"
        for name in exclusive_columns
    )
    return applicable.selectExpr(
        f"* EXCEPT ({', '.join(exclusive_columns)})", *masked_exprs
    )


def build_order_facts(
    database: Tables, stored_facts: Sequence[DataFrame] = ()
) -> dict[Table, DataFrame]:
    """Build the sales and logistics facts, clustered by day. Lines are joined and shuffled only once for both.

    Rows that match a row of the same fact in `stored_facts` on every column (null-safe) are excluded. Stored rows
    go through the same shuffle as the lines, so the comparison needs no extra shuffle.
    """
    lines = database[ORDER_LINES]
    line_count = lines.count()
    df = _aggregate_order_lines(database, lines, line_count).selectExpr(
        "false AS isstored", "*"
    )
    df = stack(
        df, *(fact_df.selectExpr("true AS isstored", "*") for fact_df in stored_facts)
    )
    df = _explode_by_fact(
        _repartition_by_day_and_customer(
            df, line_count + sum(fact_df.count() for fact_df in stored_facts)
        )
    )
    # Give each stored row its own group, so that aggregation leaves its values unchanged.
    df = df.selectExpr(
        "*", "if(isstored, monotonically_increasing_id(), NULL) AS storedrow"
    )
    aggregated = aggregate_by(
        df,
        [DAY_BUCKET_COLUMN, "issales", "storedrow", *_COMBINED_KEYS],
        **SALES_TOTALS,
        **LOGISTICS_TOTALS,
    )
    if stored_facts:
        aggregated = aggregate_by(
            aggregated,
            [DAY_BUCKET_COLUMN, "issales", *_COMBINED_COLUMNS],
            copies="count(storedrow)",
        ).filter("copies = 0")
    # Sorted facts compress better, both on disk and in the shuffle of every later comparison.
    sorted_facts = aggregated.select(
        "issales", *_COMBINED_COLUMNS
    ).sortWithinPartitions("dateid", "issales", *_COMBINED_KEYS[1:])
    combined_facts = materialize(sorted_facts, "zstd", FACT_FILE_ROWS)
    return {
        SALES_FACT: combined_facts.filter("issales").select(*SALES_FACT.columns),
        LOGISTICS_FACT: combined_facts.filter("NOT issales").select(
            *LOGISTICS_FACT.columns
        ),
    }


def build_inventory_fact(database: Tables, run_date: date | None = None) -> DataFrame:
    """Build the daily snapshot of available and unavailable cylinders. Other statuses are not counted."""
    return aggregate_by(
        database[CYLINDERS],
        ["productid", "cylindertypeid"],
        availablequantity=f"count_if(cylinderstatus = '{AVAILABLE}')",
        unavailablequantity=f"count_if(cylinderstatus = '{UNAVAILABLE}')",
    ).selectExpr(
        f"{to_date_id(date_literal(run_date or business_today()))} AS dateid", "*"
    )
