"""Named audit queries over the order database in `data_dir` and the warehouse derived from it."""

from pyspark.sql import DataFrame, SparkSession

from cylmart.audits.customers import find_duplicate_groups
from cylmart.audits.facts import find_orphan_keys, reconcile
from cylmart.audits.orders import find_reused_document_numbers, compute_sales_coverage
from cylmart.audits.prices import find_price_outliers
from cylmart.functions.dates import REPORTING_DATE
from cylmart.schemas import CUSTOMERS
from cylmart.sources.store import open_tables
from cylmart.warehouse.derived import open_warehouse
from cylmart.warehouse.facts import fact_lines


def facts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with same-day deliveries, flagging keys present in only one of the two facts."""
    return reconcile(fact_lines(open_tables(spark, data_dir)))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no dimension row, and how many fact rows an inner join would drop for each."""
    return find_orphan_keys(open_warehouse(spark, data_dir, REPORTING_DATE))


def sales_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and amounts per branch, showing how much is excluded from the sales fact and why."""
    return compute_sales_coverage(open_tables(spark, data_dir))


def document_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipt and invoice numbers used on multiple orders."""
    return find_reused_document_numbers(open_tables(spark, data_dir))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customers by normalized name or contact number."""
    return find_duplicate_groups(open_tables(spark, data_dir)[CUSTOMERS])


def price_outlier_audit(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """List order lines whose price is missing or far from the monthly median for their product and cylinder type."""
    return find_price_outliers(open_tables(spark, data_dir), factor)
