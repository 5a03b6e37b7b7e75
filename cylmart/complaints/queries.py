"""Named queries that read the complaint store in `data_dir`, or load its landing files into a store at `output`."""

from pyspark.sql import DataFrame, SparkSession

from cylmart.complaints import lookup, reports
from cylmart.complaints.job import load_complaint_store
from cylmart.complaints.rules import DETAIL_COLUMNS, KEY_COLUMNS, RESOLUTION_COLUMNS
from cylmart.landing.forms import COMPLAINT_FORM, RESOLUTION_FORM
from cylmart.orders.lookups import PLACEHOLDER_SERIAL
from cylmart.schemas import COMPLAINTS
from cylmart.sources.landing import LandingTable
from cylmart.sources.scratch import new_output_location
from cylmart.sources.store import Store, open_tables


def complaints_daily_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load and return all complaints in the updated store."""
    store = Store(spark, output, seed=data_dir)
    load_complaint_store(LandingTable(spark, data_dir).read(), store)
    return lookup.scan_complaints(store.read())


def complaints_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the complaint files and return the new rows with their source file paths."""
    files = LandingTable(spark, data_dir).read()
    result = load_complaint_store(
        files, Store(spark, output, seed=data_dir), [COMPLAINT_FORM]
    )
    return result.complaints.selectExpr("filepath", *KEY_COLUMNS, *DETAIL_COLUMNS)


def resolutions_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the resolution files and return each stored row labelled as updated, created or unchanged."""
    store = Store(spark, output, seed=data_dir)
    existing_keys = store.read()[COMPLAINTS].selectExpr(
        *KEY_COLUMNS, "'updated' AS action"
    )
    result = load_complaint_store(
        LandingTable(spark, data_dir).read(), store, [RESOLUTION_FORM]
    )
    actions = result.resolutions.join(existing_keys, KEY_COLUMNS, "left").selectExpr(
        *KEY_COLUMNS, "coalesce(action, 'created') AS action"
    )
    merged = store.read()[COMPLAINTS].selectExpr(
        *KEY_COLUMNS, "customername", "complaintdate", *RESOLUTION_COLUMNS
    )
    return merged.join(actions, KEY_COLUMNS, "left").fillna("unchanged", "action")


def complaints_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored complaints, without pagination."""
    return lookup.scan_complaints(open_tables(spark, data_dir))


def complaint_find(
    spark: SparkSession,
    data_dir: str,
    serialno: str = PLACEHOLDER_SERIAL,
    complaintid: int = 1,
) -> DataFrame:
    """Look up a complaint by cylinder serial number and complaint id."""
    return lookup.find_complaint(open_tables(spark, data_dir), serialno, complaintid)


def complaint_query_item(
    spark: SparkSession,
    data_dir: str,
    serialno: str = PLACEHOLDER_SERIAL,
    attribute: str = "maintenancecomments",
) -> DataFrame:
    """Return one attribute of every complaint for a cylinder."""
    return lookup.get_complaint_attribute(
        open_tables(spark, data_dir), serialno, attribute
    )


def complaints_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all stored complaints as JSON Lines for API clients and return each JSON object with its key."""
    output_path = output or new_output_location(spark, "complaint-items")
    lookup.encode_json_items(complaints_scan(spark, data_dir)).write.text(output_path)
    key_expr = "from_json(value, 'SerialNo string, ComplaintID bigint')"
    return (
        spark.read.text(output_path)
        .selectExpr(f"inline(array({key_expr}))", "value")
        .toDF(*KEY_COLUMNS, "item")
    )


def complaint_tags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complaint counts and replacement rates by fault tag and month."""
    return reports.count_tags_by_month(open_tables(spark, data_dir)[COMPLAINTS])


def complaint_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the complaint rate relative to cylinders sold, by product and cylinder type."""
    tables = open_tables(spark, data_dir)
    return reports.compute_rate_by_product(tables[COMPLAINTS], tables)


def complaint_last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cylinder's latest delivery as of each complaint, with its order and branch."""
    tables = open_tables(spark, data_dir)
    return reports.find_last_deliveries(tables[COMPLAINTS], tables)


def cylinders_with_open_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cylinders with unresolved complaints for safety review, showing whether each is still with a customer."""
    tables = open_tables(spark, data_dir)
    return reports.summarize_open_complaints(tables[COMPLAINTS], tables)
