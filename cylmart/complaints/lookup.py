"""Complaint store reads: full scan, lookup by key, and single-attribute lookup by cylinder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.choices import resolve_choice
from cylmart.functions.tags import normalize_tags
from cylmart.schemas import COMPLAINTS
from cylmart.sources.tables import Tables

# Maps complaint columns to API field names, in serialization order.
API_FIELD_NAMES = {
    "serialno": "SerialNo",
    "complaintid": "ComplaintID",
    "customername": "CustomerName",
    "complaintdate": "Date",
    "complainttime": "Time",
    "customercontactnumber": "CustomerContactNumber",
    "chiefcomplaints": "ChiefComplaints",
    "pictures3path": "PictureS3Path",
    "customerreviews": "CustomerReviews",
    "isreplaced": "IsReplaced",
    "maintenancecomments": "MaintenanceComments",
}


def scan_complaints(tables: Tables) -> DataFrame:
    """Return all complaints, with their tags deduplicated and sorted."""
    return tables[COMPLAINTS].withColumn(
        "chiefcomplaints", F.expr(normalize_tags("chiefcomplaints"))
    )


def find_complaint(tables: Tables, serialno: str, complaintid: int) -> DataFrame:
    """Return the complaint that exactly matches the key, or an empty DataFrame."""
    return scan_complaints(tables).filter(
        (F.col("serialno") == serialno) & (F.col("complaintid") == complaintid)
    )


def get_complaint_attribute(tables: Tables, serialno: str, attribute: str) -> DataFrame:
    """Return the complaintid and the given attribute of every complaint for a cylinder."""
    resolve_choice("attribute", COMPLAINTS.types, attribute)
    return (
        scan_complaints(tables)
        .filter(F.col("serialno") == serialno)
        .select(*dict.fromkeys(["complaintid", attribute]))
    )


def encode_json_items(complaints: DataFrame) -> DataFrame:
    """Serialize each row of a scan or lookup result to a JSON object in an `item` column, omitting null fields."""
    fields = (
        F.col(column).alias(api_name)
        for column, api_name in API_FIELD_NAMES.items()
        if column in complaints.columns
    )
    return complaints.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("item")
    )
