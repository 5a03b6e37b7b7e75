"""Named queries that build warehouse tables from the order database in `data_dir`, or run SQL against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cylmart.functions.dates import REPORTING_DATE
from cylmart.schemas import DATE_DIMENSION, SALES_FACT, SALES_VERSIONS
from cylmart.sources.scratch import new_output_location
from cylmart.sources.store import Store, open_tables
from cylmart.warehouse.derived import DerivedWarehouse, open_warehouse
from cylmart.warehouse.dimensions import build_date_dimension
from cylmart.warehouse.facts import build_inventory_fact, logistics_fact, sales_fact
from cylmart.warehouse.history import replay_sales
from cylmart.warehouse.json_rows import read_json_rows, write_json_rows

SALES_WITH_PRODUCTS = "SELECT * FROM salesfacttable s JOIN productdimension p ON s.productid = p.productid"
REGIONAL_SALES = """
SELECT d.period, a.region, p.productcategory, c.customertype,
       CAST(sum(s.quantity) AS bigint) AS quantity, CAST(sum(s.revenue) AS decimal(28,2)) AS revenue
FROM salesfacttable s
JOIN datedimension d ON s.dateid = d.dateid
JOIN areadimension a ON s.areaid = a.areaid
JOIN productdimension p ON s.productid = p.productid
JOIN customerdimension c ON s.customerid = c.customerid
GROUP BY d.period, a.region, p.productcategory, c.customertype
"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cylinders sold and revenue by day, customer, branch, payment, branch area, product and cylinder type."""
    return sales_fact(open_tables(spark, data_dir))


def fact_inventory(
    spark: SparkSession, data_dir: str, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Count available and unavailable cylinders by product and cylinder type. A run date of None means today."""
    return build_inventory_fact(open_tables(spark, data_dir), run_date)


def fact_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-day deliveries and pickups by day, customer, area, product, cylinder type and driver."""
    return logistics_fact(open_tables(spark, data_dir))


def dim_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Write and return the date dimension, which covers every date that a fact can reference."""
    with Store(spark, output).transaction() as transaction:
        transaction.replace(
            DATE_DIMENSION, build_date_dimension(open_tables(spark, data_dir), run_date)
        )
    return transaction[DATE_DIMENSION]


def sales_fact_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the sales fact history that uninterrupted daily loads would have produced."""
    with Store(spark, output).transaction() as transaction:
        transaction.replace(SALES_VERSIONS, replay_sales(open_tables(spark, data_dir)))
    return transaction[SALES_VERSIONS]
