"""Named queries that stream the available data in `data_dir` into a store at `output` and return the result.

The store is seeded from the tables in `data_dir`. When rerun with the same `output`, a query resumes
from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cylmart.complaints.lookup import scan_complaints
from cylmart.complaints.rules import KEY_COLUMNS
from cylmart.orders.views import get_orders_after
from cylmart.schemas import CUSTOMERS, CYLINDERS, ORDER_LINES, SALES_FACT
from cylmart.sources.landing import LandingTable, stream_table
from cylmart.sources.store import Store
from cylmart.sources.tables import Tables
from cylmart.streaming.complaints import (
    COMPLAINT_STREAM,
    RESOLUTION_TIME_STREAM,
    RESOLUTION_TIMES,
    get_streamed_keys,
)
from cylmart.streaming.cylinders import CYLINDER_STREAM, OPEN_ORDERS
from cylmart.streaming.figures import (
    COMPLAINT_TRENDS,
    HOURLY_INTAKE,
    INTAKE_STREAM,
    SALES_STREAM,
    TREND_STREAM,
)
from cylmart.streaming.landing import DAILY_FILE_COUNTS, TRIAGE_STREAM
from cylmart.streaming.orders import (
    CUSTOMER_SOURCES,
    CUSTOMER_STREAM,
    ORDER_SOURCES,
    ORDER_STREAM,
)
from cylmart.streaming.runner import StreamJob


def _run_landing_stream(
    job: StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> Tables:
    store = Store(spark, output, seed=data_dir)
    job.run(LandingTable(spark, data_dir).stream(), store)
    return store.read()


def stream_landing_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming files and return file counts by landing date, folder and status."""
    return _run_landing_stream(TRIAGE_STREAM, spark, data_dir, output)[
        DAILY_FILE_COUNTS
    ]


def stream_customers_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert newly registered customers and return them with their source file paths."""
    tables = _run_landing_stream(CUSTOMER_STREAM, spark, data_dir, output)
    inserted = tables[CUSTOMERS].join(
        tables[CUSTOMER_SOURCES].select("customerid", "filepath"), "customerid"
    )
    return inserted.selectExpr("customername", "* EXCEPT (customername)")


def stream_orders_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert incoming orders once their customers exist, and return them with line counts and total amounts."""
    tables = _run_landing_stream(ORDER_STREAM, spark, data_dir, output)
    sources = tables[ORDER_SOURCES].select("orderid", "filepath")
    (order_id_offset,) = sources.selectExpr("coalesce(min(orderid) - 1, 0)").first()
    inserted = (
        get_orders_after(tables, order_id_offset)
        .join(sources, "orderid")
        .join(tables[CUSTOMERS], "customerid")
    )
    return inserted.selectExpr(
        "filepath",
        "orderid",
        "logisticsid",
        "branchid",
        "customername",
        "documentreferencenumber",
        "orderdate",
        "paymentid",
        "linecount",
        "amount",
    )


def stream_cylinder_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply incoming delivery reports and return each cylinder's status and open order count."""
    tables = _run_landing_stream(CYLINDER_STREAM, spark, data_dir, output)
    cylinders = tables[CYLINDERS].join(tables[OPEN_ORDERS], "serialno", "left")
    return cylinders.selectExpr(
        "serialno", "cylinderstatus", "coalesce(openorders, 0) AS openorders"
    )


def stream_complaints_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming complaints and resolutions, and return the complaint rows affected by the stream."""
    tables = _run_landing_stream(COMPLAINT_STREAM, spark, data_dir, output)
    return scan_complaints(tables).join(
        get_streamed_keys(tables), KEY_COLUMNS, "left_semi"
    )


def stream_resolution_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the time to first resolution for each new complaint (null while unresolved)."""
    resolution_times = _run_landing_stream(
        RESOLUTION_TIME_STREAM, spark, data_dir, output
    )[RESOLUTION_TIMES]
    wait_seconds_expr = "(unix_micros(resolvedat) - unix_micros(landedat)) DIV 1000000"
    return resolution_times.selectExpr(
        *KEY_COLUMNS,
        "landedat AS filedat",
        "resolvedat",
        f"{wait_seconds_expr} AS waitseconds",
        "isreplaced",
    )


def stream_sales_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the sales fact, applying new order lines incrementally without recomputing history."""
    store = Store(spark, output, seed=data_dir)
    SALES_STREAM.run(stream_table(spark, data_dir, ORDER_LINES), store)
    return store.read()[SALES_FACT]


def stream_order_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return new order counts, their cylinder and amount totals, and duplicate counts by hour and branch."""
    return _run_landing_stream(INTAKE_STREAM, spark, data_dir, output)[HOURLY_INTAKE]


def stream_complaint_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return complaint and distinct cylinder counts per fault tag for each day's trailing seven-day window."""
    return _run_landing_stream(TREND_STREAM, spark, data_dir, output)[COMPLAINT_TRENDS]
