"""Sales reports.

`fact` is the sales fact with one current row per group. `sales` may be at any grain, including line level,
because the reports that take it use only additive measures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.functions.dates import format_month, date_id_to_month
from cylmart.functions.numbers import cast_money, sum_money, sum_money_or_zero, ratio
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.statistics import QUARTILES
from cylmart.orders.lookups import AREA_NAMES, cylinder_types, payments
from cylmart.schemas import CUSTOMERS, ORDER_LINES, ORDERS, SALES_FACT
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Tables
from cylmart.warehouse.facts import SALES_TOTALS

# An approximate quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog (HLL) sketches with 2^14 buckets estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14

_MONTH = f"{date_id_to_month()} AS month"


def compute_average_revenue_by(
    fact: DataFrame, products: DataFrame, attribute: str
) -> DataFrame:
    """Compute mean revenue per fact row for each value of a product attribute, ranked lowest first."""
    product_attributes = products.select("productid", attribute).dropna()
    totals = aggregate_by(
        fact.join(product_attributes, "productid"),
        [attribute],
        total=sum_money("revenue"),
        priced="count(revenue)",
    )
    # An unpartitioned window is safe here: the row count is bounded by the number of products.
    rank_expr = f"row_number() OVER (ORDER BY try_divide(total, priced) NULLS LAST, {attribute})"
    return totals.selectExpr(
        attribute,
        f"{ratio('total', 'priced')} AS avgrevenue",
        f"{rank_expr} AS position",
    )


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue per day, with rows numbered in descending date order."""
    daily_revenue = aggregate_by(
        sales, ["dateid"], revenue=sum_money_or_zero("revenue")
    )
    return daily_revenue.selectExpr(
        "*", "row_number() OVER (ORDER BY dateid DESC) AS position"
    )


def preview(fact: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows in fact key order. Each task applies the limit locally before the shuffle."""
    rank_expr = f"row_number() OVER (ORDER BY {', '.join(SALES_FACT.key)})"
    return (
        fact.orderBy(*SALES_FACT.key)
        .limit(num_rows)
        .selectExpr(f"{rank_expr} AS position", "*")
    )


def compute_area_rollup(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up sales and distinct customers by area, from the grand total (depth 0) down to the barangay (depth 4)."""
    # Pre-aggregate by area and customer so the rollup has fewer rows to expand across its five levels.
    area_sales = aggregate_by(sales, ["areaid", "customerid"], **SALES_TOTALS).join(
        areas, "areaid"
    )
    totals = area_sales.rollup(*AREA_NAMES).agg(
        F.expr(f"{len(AREA_NAMES)} - bit_count(grouping_id()) AS depth"),
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in SALES_TOTALS.items()),
        F.expr("count(DISTINCT customerid) AS customers"),
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def compute_branch_growth(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's monthly revenue, growth over the previous calendar month and year-to-date total."""
    monthly_sales = aggregate_by(
        sales,
        ["branchid", _MONTH],
        quantity="sum(quantity)",
        revenue=sum_money_or_zero("revenue"),
    )
    month_number = "int(left(month, 4)) * 12 + int(right(month, 2))"
    previous_month_window = f"PARTITION BY branchid ORDER BY {month_number} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    previous_revenue = f"max(revenue) OVER ({previous_month_window})"
    ytd_revenue = (
        "sum(revenue) OVER (PARTITION BY branchid, left(month, 4) ORDER BY month)"
    )
    return monthly_sales.join(branches, "branchid", "left").selectExpr(
        "branchid",
        "month",
        "branchname",
        "quantity",
        "revenue",
        f"{previous_revenue} AS previousrevenue",
        f"{ratio(f'revenue - {previous_revenue}', previous_revenue)} AS growth",
        f"{cast_money(ytd_revenue)} AS yeartodate",
    )


def get_top_customers(sales: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Return each salesperson's top customers by revenue, with their share of that salesperson's total.

    `customers` is the customer dimension. Spark applies the rank limit in each task before the shuffle,
    which avoids a skewed single-task sort when one salesperson has most of the customers.
    """
    customer_revenue = (
        aggregate_by(sales, ["customerid"], revenue=sum_money("revenue"))
        .dropna()
        .join(customers, "customerid")
    )
    rank_expr = "row_number() OVER (PARTITION BY salespersonname ORDER BY revenue DESC, customerid)"
    top_customers = customer_revenue.selectExpr("*", f"{rank_expr} AS position").filter(
        f"position <= {top_n}"
    )
    totals = aggregate_by(
        customer_revenue, ["salespersonname AS salesperson"], total="sum(revenue)"
    )
    return top_customers.join(
        totals, F.expr("salespersonname <=> salesperson")
    ).selectExpr(
        "salespersonname",
        "position",
        "customerid",
        "customername",
        "revenue",
        f"{ratio('revenue', 'total')} AS share",
    )


def compute_payment_mix(sales: DataFrame, database: Tables) -> DataFrame:
    """Compute monthly quantity, revenue, volume in litres and revenue share by payment type and customer type."""
    # Pre-aggregate before the join so that even the largest customer has only a few rows per month.
    purchases = aggregate_by(
        sales, [_MONTH, "customerid", "paymentid", "cylindertypeid"], **SALES_TOTALS
    )
    enriched = (
        purchases.join(database[CUSTOMERS], "customerid", "left")
        .join(payments(database), "paymentid", "left")
        .join(cylinder_types(database), "cylindertypeid", "left")
    )
    payment_mix = aggregate_by(
        enriched,
        ["month", "paymenttype", "customertype"],
        quantity="sum(quantity)",
        revenue=sum_money_or_zero("revenue"),
        volume="coalesce(sum(quantity * cylindervolume), 0)",
    )
    return payment_mix.selectExpr(
        "*", f"{ratio('revenue', 'sum(revenue) OVER (PARTITION BY month)')} AS share"
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort.

    The window reads one row per customer and month, and later row counts depend only on the number of months.
    """
    customer_months = aggregate_by(
        sales, ["customerid", _MONTH], revenue="sum(revenue)"
    )
    with_cohort = customer_months.selectExpr(
        "*", "min(month) OVER (PARTITION BY customerid) AS cohort"
    )
    totals = materialize(
        aggregate_by(
            with_cohort,
            ["cohort", "month"],
            buyers="count(*)",
            earned=sum_money_or_zero("revenue"),
        )
    )
    cohorts = totals.filter("month = cohort").selectExpr(
        "cohort", "buyers AS cohortsize"
    )
    cohort_offsets = cohorts.withColumn(
        "latest", totals.selectExpr("max(month)").scalar()
    ).selectExpr(
        "*",
        "explode(sequence(0, int(months_between(date(latest), date(cohort))))) AS monthssince",
    )
    cohort_months = cohort_offsets.selectExpr(
        "*", f"{format_month('add_months(date(cohort), monthssince)')} AS month"
    )
    return cohort_months.join(totals, ["cohort", "month"], "left").selectExpr(
        "cohort",
        "month",
        "monthssince",
        "cohortsize",
        "coalesce(buyers, 0) AS activecustomers",
        f"{ratio('coalesce(buyers, 0)', 'cohortsize')} AS retention",
        f"{cast_money('coalesce(earned, 0)')} AS revenue",
    )


def estimate_revenue_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate quartiles of revenue per fact row by product type, using mergeable quantile sketches."""
    percentiles = ", ".join(f"{percentile}D" for percentile in QUARTILES.values())
    summaries = aggregate_by(
        fact.filter("revenue IS NOT NULL").join(products, "productid"),
        ["producttype"],
        valuecount="count(*)",
        minimum="min(revenue)",
        maximum="max(revenue)",
        estimates=f"percentile_approx(revenue, array({percentiles}), {QUANTILE_ACCURACY})",
    )
    # Clamp to [minimum, maximum]: sketches store doubles, so rounding could push a very large estimate out of range.
    quartiles = (
        f"least(greatest(estimates[{i}], minimum), maximum) AS {name}"
        for i, name in enumerate(QUARTILES)
    )
    return summaries.selectExpr(
        "producttype", "valuecount", "minimum", *quartiles, "maximum"
    )


def estimate_active_customers(database: Tables) -> DataFrame:
    """Estimate distinct customers and cylinders per branch and month; a null in either marks a total over that dimension.

    Each line is added to one pair of HLL sketches, and totals merge the sketches instead of rescanning the lines.
    """
    orders = database[ORDERS].selectExpr(
        "orderid", "branchid", "customerid", f"{format_month('orderdate')} AS month"
    )
    lines = database[ORDER_LINES].selectExpr(
        "orderid", "xxhash64(serialno) AS cylinder"
    )
    sketches = aggregate_by(
        lines.join(orders, "orderid"),
        ["branchid", "month"],
        lines="count(*)",
        customers=f"hll_sketch_agg(customerid, {SKETCH_BITS})",
        cylinders=f"hll_sketch_agg(cylinder, {SKETCH_BITS})",
    )
    return sketches.cube("branchid", "month").agg(
        F.expr("sum(lines) AS linecount"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("customers", "cylinders")
        ),
    )
