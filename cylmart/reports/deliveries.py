"""Reports on delivery lead times and the order backlog."""

from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import date_literal, format_month
from cylmart.functions.numbers import ratio
from cylmart.operators.grouping import aggregate_by
from cylmart.orders.deliveries import get_delivered_orders
from cylmart.orders.views import with_line_totals_for_subset
from cylmart.schemas import DRIVERS, LOGISTICS, ORDER_LINES, ORDERS
from cylmart.sources.tables import Tables


def compute_delivery_times(database: Tables) -> DataFrame:
    """Compute delivery lead times by driver and month. Deliveries predating their order count as misdated, with no lead time.

    Lead times are whole days, so the exact 90th percentile is computed from a small histogram.
    """
    histogram = aggregate_by(
        get_delivered_orders(database),
        [
            "driverid",
            f"{format_month('deliverydate')} AS month",
            "datediff(deliverydate, orderdate) AS wait",
        ],
        orders="count(*)",
    ).selectExpr("*", "if(wait >= 0, orders, NULL) AS timed")
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(timed) OVER (PARTITION BY driverid, month ORDER BY wait) AS reached",
        "sum(timed) OVER (PARTITION BY driverid, month) AS total",
    )
    delivery_stats = aggregate_by(
        cumulative_counts,
        ["driverid", "month"],
        deliveries="sum(orders)",
        sameday="sum(if(wait = 0, orders, 0))",
        misdated="sum(if(wait < 0, orders, 0))",
        meandays=ratio("sum(wait * timed)", "sum(timed)"),
        p90days="min(wait) FILTER (WHERE reached * 10 >= total * 9)",
        maxdays="max(wait) FILTER (WHERE wait >= 0)",
    )
    enriched = delivery_stats.join(
        database[DRIVERS].select("driverid", "drivername"), "driverid", "left"
    )
    return enriched.selectExpr(
        "driverid", "month", "drivername", "* EXCEPT (driverid, month, drivername)"
    )


def get_backlog(database: Tables, as_of: date) -> DataFrame:
    """Return orders that have no delivery date or no logistics row, with their age and value."""
    logistics = database[LOGISTICS].selectExpr(
        "logisticsid", "deliverydate", "true AS isplanned"
    )
    undelivered = (
        database[ORDERS]
        .join(logistics, "logisticsid", "left")
        .filter("deliverydate IS NULL")
    )
    backlog = undelivered.selectExpr(
        "orderid",
        "branchid",
        "customerid",
        "orderdate",
        "isplanned IS NOT NULL AS haslogistics",
        f"datediff({date_literal(as_of)}, orderdate) AS agedays",
    )
    return with_line_totals_for_subset(backlog, database[ORDER_LINES])
