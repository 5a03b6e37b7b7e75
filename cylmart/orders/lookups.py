"""Resolve the names entered in forms to ids.

Names must match exactly, and null never matches. Duplicate names resolve to the lowest id, so a
lookup join never fans out.
"""

from pyspark.sql import DataFrame

from cylmart.landing.forms import (
    CUSTOMER_FORM,
    DELIVERY_FORM,
    ORDER_FORM,
    select_form_documents,
    flag_rejections,
)
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate, salted_join
from cylmart.schemas import AREAS, BRANCHES, CODES, CUSTOMERS, CYLINDERS, DRIVERS
from cylmart.sources.tables import Tables

AREA_NAMES = ["region", "province", "city", "barangay"]
# The serial number used for unlabelled cylinders. It is a hot key, appearing on far more lines than any other.
PLACEHOLDER_SERIAL = "X00-000000"


def _get_code_list(tables: Tables, list_name: str, *columns: str) -> DataFrame:
    return tables[CODES].filter(f"listname = '{list_name}'").selectExpr(*columns)


def get_salespeople(tables: Tables) -> DataFrame:
    return _get_code_list(
        tables, "salesperson", "codeid AS salespersonid", "codename AS salespersonname"
    )


def payments(tables: Tables) -> DataFrame:
    return _get_code_list(
        tables,
        "payment",
        "codeid AS paymentid",
        "codename AS paymenttype",
        "codedescription AS paymentdescription",
    )


def cylinder_types(tables: Tables) -> DataFrame:
    return _get_code_list(
        tables,
        "cylindertype",
        "codeid AS cylindertypeid",
        "codename AS cylindertype",
        "cylindervolume",
    )


def join_cylinders(
    lines: DataFrame, cylinders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to their cylinders, salting the placeholder serial number to avoid skew."""
    return salted_join(
        lines,
        cylinders,
        "serialno",
        f"serialno = '{PLACEHOLDER_SERIAL}'",
        "orderid",
        how,
    )


def _get_min_ids(lookup: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    return aggregate_by(lookup, keys, **{id_column: f"min({id_column})"})


def _look_up_ids(
    documents: DataFrame, lookup: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    return documents.join(_get_min_ids(lookup, keys, id_column), keys, "left")


def resolve_registrations(parsed: DataFrame, tables: Tables) -> DataFrame:
    """Add areaid and salespersonid to customer documents, flagging them as rejected if either lookup fails."""
    resolved = _look_up_ids(
        select_form_documents(parsed, CUSTOMER_FORM),
        tables[AREAS],
        AREA_NAMES,
        "areaid",
    )
    resolved = _look_up_ids(
        resolved, get_salespeople(tables), ["salespersonname"], "salespersonid"
    )
    return flag_rejections(
        resolved,
        unknown_area="areaid IS NULL",
        unknown_salesperson="salespersonid IS NULL",
    )


def resolve_orders(parsed: DataFrame, tables: Tables) -> DataFrame:
    """Add branchid, customerid and paymentid to orders, flagging those with any unknown name or serial as rejected."""
    documents = select_form_documents(parsed, ORDER_FORM)
    serials = documents.selectExpr("filepath", "explode(lines.serialno) AS serialno")
    unmatched_serials = serials.join(
        tables.around(CYLINDERS, serials), "serialno", "left_anti"
    )
    unmatched_counts = aggregate_by(unmatched_serials, ["filepath"], strays="count(*)")
    resolved = documents.join(unmatched_counts, "filepath", "left")
    resolved = _look_up_ids(resolved, tables[BRANCHES], ["branchname"], "branchid")
    resolved = _look_up_ids(resolved, payments(tables), ["paymenttype"], "paymentid")
    customers = _get_min_ids(
        tables.around(CUSTOMERS, documents), ["customername"], "customerid"
    )
    return flag_rejections(
        join_aggregate(resolved, customers, "customername", "left"),
        unknown_branch="branchid IS NULL",
        unknown_customer="customerid IS NULL",
        unknown_payment="paymentid IS NULL",
        unknown_serial="strays > 0",
    ).drop("strays", "branchname", "paymenttype")


def resolve_reports(parsed: DataFrame, tables: Tables) -> DataFrame:
    """Add driverid to delivery reports, flagging those with an unknown driver as rejected."""
    resolved = _look_up_ids(
        select_form_documents(parsed, DELIVERY_FORM),
        tables[DRIVERS],
        ["drivername"],
        "driverid",
    )
    return flag_rejections(resolved, unknown_driver="driverid IS NULL")
