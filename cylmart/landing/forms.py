"""Definitions of the five web forms, and parsing of their files into typed, validated rows.

The `reason` column holds a file's rejection reason, or null if it is valid. The first match applies:

malformed      the body is not exactly one JSON object
missing_field  a required field is missing or null, or Prices is not an object
bad_id         an ID is not an integer, or a serial number is empty
bad_date       a date or time is invalid or does not exactly match the form's format
bad_price      a price is not a plain decimal number
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cylmart.functions.dates import parse_date_from_datetime, parse_strict_date
from cylmart.functions.json_text import parse_object_entries, parse_text_fields
from cylmart.functions.numbers import parse_strict_integer, parse_strict_price
from cylmart.functions.tags import split_tags

# Files are applied in upload time order, with the path breaking ties within the same second.
ARRIVAL_COLUMNS = ("landedat", "filepath")
ARRIVAL_SORT_KEY = "struct(landedat, filepath)"


@dataclass(frozen=True)
class Form:
    """Schema and validation rules for one form type. In its SQL, `form.<field>` is the field's raw string."""

    name: str
    folder: str
    # Maps each required JSON field to its output column.
    fields: Mapping[str, str]
    # SQL expressions for the columns that are cast or derived from the raw strings.
    conversions: Mapping[str, str] = field(default_factory=dict)
    # Maps rejection reasons to SQL conditions, checked in order once all required fields are present.
    faults: Mapping[str, str] = field(default_factory=dict)


# Folder and field names match what the web forms upload.
CUSTOMER_FORM = Form(
    "customer",
    "sensitive/Customer",
    fields={
        "CustomerName": "customername",
        "CustomerType": "customertype",
        "CustomerAddress": "customeraddress",
        "AreaRegion": "region",
        "AreaProvince": "province",
        "AreaCity": "city",
        "AreaBarangay": "barangay",
        "ContactNumber": "contactnumber",
        "SalesPersonName": "salespersonname",
    },
)
ORDER_FORM = Form(
    "order",
    "landing/Orders",
    fields={
        "BranchName": "branchname",
        "OrderName": "customername",
        "OrderDate": "orderdate",
        "PaymentType": "paymenttype",
        "DocumentReferenceType": "documentreferencetype",
        "DocumentReferenceNumber": "documentreferencenumber",
        "Prices": "lines",
    },
    conversions={"orderdate": parse_strict_date("form.OrderDate"), "lines": "lines"},
    faults={
        # With duplicate Prices keys, `lines` comes from the last object, but form.Prices is the last value of any type.
        "missing_field": "lines IS NULL OR NOT startswith(form.Prices, '{')",
        "bad_date": f"{parse_strict_date('form.OrderDate')} IS NULL",
        "bad_price": "exists(lines, line -> line.price IS NULL)",
    },
)
DELIVERY_FORM = Form(
    "delivery",
    "landing/Logistics",
    fields={
        "LogisticsID": "logisticsid",
        "DriverName": "drivername",
        "DeliveryDate": "deliverydate",
        "PickUpDate": "pickupdate",
    },
    conversions={
        "logisticsid": parse_strict_integer("form.LogisticsID"),
        "deliverydate": parse_strict_date("form.DeliveryDate"),
        "pickupdate": parse_strict_date("form.PickUpDate"),
    },
    faults={
        "bad_id": f"{parse_strict_integer('form.LogisticsID')} IS NULL",
        "bad_date": f"{parse_strict_date('form.DeliveryDate')} IS NULL "
        f"OR (form.PickUpDate <> '' AND {parse_strict_date('form.PickUpDate')} IS NULL)",
    },
)
COMPLAINT_FORM = Form(
    "complaint",
    "landing/CustomerComplaint",
    fields={
        "ComplaintSerialNo": "serialno",
        "CustomerComplaintName": "customername",
        "CustomerComplaintContactNumber": "customercontactnumber",
        "ComplaintDateTime": "complaintdate",
        "ChiefComplaint": "chiefcomplaints",
        "ComplaintDetails": "customerreviews",
        "picture": "pictures3path",
    },
    conversions={
        "complaintdate": "left(form.ComplaintDateTime, 10)",
        "complainttime": "concat(right(form.ComplaintDateTime, 5), ':00')",
        "chiefcomplaints": split_tags("form.ChiefComplaint"),
    },
    faults={
        "bad_id": "form.ComplaintSerialNo = ''",
        "bad_date": f"{parse_date_from_datetime('form.ComplaintDateTime')} IS NULL",
    },
)
RESOLUTION_FORM = Form(
    "resolution",
    "landing/CustomerResolution",
    fields={
        "ComplaintID": "complaintid",
        "SerialNo": "serialno",
        "ForReplacement": "isreplaced",
        "ResComment": "maintenancecomments",
    },
    conversions={
        "complaintid": parse_strict_integer("form.ComplaintID"),
        "isreplaced": "form.ForReplacement = 'Yes'",
    },
    faults={
        "bad_id": f"{parse_strict_integer('form.ComplaintID')} IS NULL OR form.SerialNo = ''"
    },
)
FORMS = (CUSTOMER_FORM, ORDER_FORM, DELIVERY_FORM, COMPLAINT_FORM, RESOLUTION_FORM)

_ORDER_LINES_EXPR = (
    f"transform({parse_object_entries('body', 'Prices')}, "
    f"entry -> struct(entry.key AS serialno, {parse_strict_price('entry.value')} AS price))"
)


def is_in_form_folders(forms: Sequence[Form]) -> str:
    """Build a predicate matching files located directly in any of the given forms' folders."""
    folders = ", ".join(f"'{form.folder}'" for form in forms)
    return f"folder IN ({folders})"


def _first_error_expr(rules: Mapping[str, str]) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return f"CASE {cases} END"


def _rejection_reason_expr(form: Form) -> str:
    has_missing_field = " OR ".join(f"form.{name} IS NULL" for name in form.fields)
    parse_error = _first_error_expr(
        {"malformed": "form IS NULL", "missing_field": has_missing_field}
    )
    return (
        f"coalesce({parse_error}, {_first_error_expr(form.faults)})"
        if form.faults
        else parse_error
    )


def parse(files: DataFrame, forms: Sequence[Form] = FORMS) -> DataFrame:
    """Parse the given forms' files in a single pass, adding `form`, `reason` and, for orders, `lines`.

    Files in other folders pass through unparsed.
    """
    fields_expr = parse_text_fields(
        "body", [name for form in forms for name in form.fields]
    )
    parse_exprs = [f"if({is_in_form_folders(forms)}, {fields_expr}, NULL) AS form"]
    if ORDER_FORM in forms:
        parse_exprs.append(
            f"if({is_in_form_folders([ORDER_FORM])}, {_ORDER_LINES_EXPR}, NULL) AS lines"
        )
    # The inline() generator blocks predicate pushdown, which would make later filters parse the JSON again.
    parsed = files.selectExpr("*", f"inline(array(struct({', '.join(parse_exprs)})))")
    reason_cases = " ".join(
        f"WHEN '{form.folder}' THEN {_rejection_reason_expr(form)}" for form in forms
    )
    return parsed.selectExpr("*", f"CASE folder {reason_cases} END AS reason")


def select_form_documents(parsed: DataFrame, form: Form) -> DataFrame:
    """Select one form's parsed files as typed columns. Rejected files keep any values that could be parsed."""
    column_exprs = {
        **{column: f"form.{name}" for name, column in form.fields.items()},
        **form.conversions,
    }
    select_exprs = (f"{sql} AS {column}" for column, sql in column_exprs.items())
    return parsed.filter(is_in_form_folders([form])).selectExpr(
        *ARRIVAL_COLUMNS, "reason", *select_exprs
    )


def read_documents(files: DataFrame, form: Form) -> DataFrame:
    """Parse raw files into typed documents for a single form."""
    return select_form_documents(parse(files, [form]), form)


def filter_accepted(documents: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return documents.filter("reason IS NULL").drop("reason")


def flag_rejections(documents: DataFrame, **rules: str) -> DataFrame:
    """Set `reason` to the name of the first matching rule for documents that are not already rejected."""
    return documents.selectExpr(
        "* EXCEPT (reason)", f"coalesce(reason, {_first_error_expr(rules)}) AS reason"
    )
