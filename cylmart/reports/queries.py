"""Named reports on the order database in `data_dir`.

Reports that need only facts and dimensions also accept a materialized warehouse as `data_dir`, which avoids
the joins. Reports on a month's published file read it from the gold zone at `gold`, publishing it
first if it does not exist yet.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from cylmart.functions.dates import REPORTING_DATE, REPORTING_MONTH, Month
from cylmart.operators.statistics import describe
from cylmart.reports import cylinders, deliveries, sales
from cylmart.schemas import (
    AREA_DIMENSION,
    BRANCH_DIMENSION,
    CUSTOMER_DIMENSION,
    INVENTORY_FACT,
    LOGISTICS_FACT,
    PRODUCT_DIMENSION,
    SALES_FACT,
)
from cylmart.sources.store import Store, open_tables
from cylmart.warehouse.derived import (
    open_warehouse,
    get_grouped_sales,
    get_additive_sales,
)
from cylmart.warehouse.facts import build_sales_lines


def describe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics of revenue per sales fact row, over all history and all known products."""
    warehouse = open_warehouse(spark, data_dir)
    return describe(
        get_grouped_sales(warehouse).join(warehouse[PRODUCT_DIMENSION], "productid"),
        ["revenue"],
    )


def avg_revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per sales fact row by product type (gas), ranked lowest first."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.compute_average_revenue_by(
        get_grouped_sales(warehouse), warehouse[PRODUCT_DIMENSION], "producttype"
    )


def avg_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per sales fact row by product category, ranked lowest first."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.compute_average_revenue_by(
        get_grouped_sales(warehouse), warehouse[PRODUCT_DIMENSION], "productcategory"
    )


def revenue_by_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by the selling branch's barangay, city, province and region, with a grand total."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.compute_area_rollup(
        get_additive_sales(warehouse), warehouse[AREA_DIMENSION]
    )


def branch_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's monthly revenue, month-over-month growth and year-to-date total."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.compute_branch_growth(
        get_additive_sales(warehouse), warehouse[BRANCH_DIMENSION]
    )


def top_customers_by_salesperson(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each salesperson's top customers, with each customer's share of that salesperson's revenue."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.get_top_customers(
        get_additive_sales(warehouse), warehouse[CUSTOMER_DIMENSION], count
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention and revenue for each first-purchase cohort."""
    return sales.compute_cohort_retention(
        get_additive_sales(open_warehouse(spark, data_dir))
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cylinder quantity, revenue and volume in litres by payment type and customer type."""
    database = open_tables(spark, data_dir)
    return sales.compute_payment_mix(build_sales_lines(database), database)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of revenue per sales fact row by product type (gas), without a full sort."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.estimate_revenue_quantiles(
        get_grouped_sales(warehouse), warehouse[PRODUCT_DIMENSION]
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and cylinder counts per branch and month, with subtotals and a grand total."""
    return sales.estimate_active_customers(open_tables(spark, data_dir))


def driver_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-delivery lead times in days, per driver and month."""
    return deliveries.compute_delivery_times(open_tables(spark, data_dir))


def undelivered_orders(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the orders awaiting delivery, with their age and value."""
    return deliveries.get_backlog(open_tables(spark, data_dir), as_of)


def cylinders_outstanding(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count each customer's unreturned cylinders, bucketed by days on loan."""
    return cylinders.get_outstanding_loans(open_tables(spark, data_dir), as_of)


def cylinder_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days on loan and mean idle days, by product and cylinder type."""
    return cylinders.compute_turnaround(open_tables(spark, data_dir))


def cylinder_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries of cylinders that were still recorded as out on an earlier loan."""
    return cylinders.find_double_bookings(open_tables(spark, data_dir))


def inventory_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: Month = REPORTING_MONTH,
    months: int = 12,
) -> DataFrame:
    """Backfill daily inventory snapshots for past months, overwriting those months of the inventory fact."""
    month_range = through.plus(1 - months).through(through)
    snapshots = cylinders.compute_daily_inventory(
        open_tables(spark, data_dir), month_range[0].first_day, through.last_day
    )
    with Store(spark, output).transaction() as transaction:
        transaction.replace_months(INVENTORY_FACT, snapshots, month_range)
    return transaction.months(INVENTORY_FACT, month_range)
