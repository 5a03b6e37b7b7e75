"""Outlier detection for manually entered prices that distort revenue and the price model."""

from pyspark.sql import DataFrame

from cylmart.functions.dates import format_month
from cylmart.operators.statistics import compute_lower_medians
from cylmart.orders.lookups import join_cylinders
from cylmart.schemas import CYLINDERS, ORDER_LINES, ORDERS
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Tables


def find_price_outliers(database: Tables, factor: int) -> DataFrame:
    """Return order lines whose price is null, non-positive, or more than `factor` times below or above the median.

    The median is computed over positive prices per product, cylinder type and month. Lines with an unknown
    order or cylinder cannot be grouped, and are reported by the sales coverage audit instead.
    """
    enriched_lines = join_cylinders(database[ORDER_LINES], database[CYLINDERS]).join(
        database[ORDERS], "orderid"
    )
    group_key_expr = f"struct(productid, cylindertypeid, {format_month('orderdate')} AS month) AS peers"
    lines = materialize(enriched_lines.selectExpr(*ORDER_LINES.columns, group_key_expr))
    median_prices = materialize(
        compute_lower_medians(lines.filter("price > 0"), "peers", "price").toDF(
            "peers", "usualprice"
        )
    )
    reason_expr = (
        "CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive' "
        f"WHEN price * {factor} < usualprice THEN 'low' WHEN price > {factor} * usualprice THEN 'high' END"
    )
    lines_with_median = lines.join(median_prices, "peers", "left")
    classified_lines = lines_with_median.selectExpr(
        *ORDER_LINES.columns, "peers.*", "usualprice", f"{reason_expr} AS reason"
    )
    return classified_lines.filter("reason IS NOT NULL")
