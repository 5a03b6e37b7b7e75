"""Complaint reports by fault tag, product and delivery."""

from pyspark.sql import DataFrame

from cylmart.functions.dates import format_month, parse_strict_date
from cylmart.functions.numbers import ratio
from cylmart.functions.tags import filter_fault_tags
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import stack
from cylmart.orders.deliveries import cylinder_statuses, get_delivered_lines
from cylmart.orders.lookups import join_cylinders
from cylmart.schemas import CYLINDERS, ORDER_LINES
from cylmart.sources.tables import Tables

_COMPLAINT_DAY = parse_strict_date("complaintdate")


def count_tags_by_month(complaints: DataFrame) -> DataFrame:
    """Count complaints, cylinders, resolutions and replacements by month and fault tag.

    A complaint is counted once per fault tag, or under a null tag if it has none. The month is null if
    the complaint date is missing or invalid.
    """
    exploded = complaints.selectExpr(
        f"{format_month(_COMPLAINT_DAY)} AS month",
        f"explode_outer({filter_fault_tags('chiefcomplaints')}) AS tag",
        "serialno",
        "isreplaced",
    )
    return aggregate_by(
        exploded,
        ["month", "tag"],
        complaints="count(*)",
        cylinders="count(DISTINCT serialno)",
        resolved="count(isreplaced)",
        replaced="count_if(isreplaced)",
        replacedshare=ratio("count_if(isreplaced)", "count(isreplaced)"),
    )


def compute_rate_by_product(complaints: DataFrame, database: Tables) -> DataFrame:
    """Compute complaints per thousand order lines by product and cylinder type, excluding unknown serial numbers.

    Order lines and complaints are pre-aggregated by serial number, so both joins are one-to-one.
    """
    sales_counts = aggregate_by(database[ORDER_LINES], ["serialno"], sales="count(*)")
    complaint_counts = aggregate_by(
        complaints, ["serialno"], faults="count(*)", swaps="count_if(isreplaced)"
    )
    return aggregate_by(
        database[CYLINDERS]
        .join(sales_counts, "serialno", "left")
        .join(complaint_counts, "serialno", "left"),
        ["productid", "cylindertypeid"],
        cylinders="count(*)",
        soldlines="coalesce(sum(sales), 0)",
        complaints="coalesce(sum(faults), 0)",
        replaced="coalesce(sum(swaps), 0)",
        complainedcylinders="count(faults)",
        perthousand=ratio("1000 * coalesce(sum(faults), 0)", "sum(sales)"),
    )


def _filter_lines_by_complaints(database: Tables, complaints: DataFrame) -> Tables:
    """Return the database with order lines filtered to the small subset whose cylinders have complaints."""
    serials = complaints.select("serialno").distinct()
    return database.with_rows(
        {ORDER_LINES: join_cylinders(database[ORDER_LINES], serials, "left_semi")}
    )


def find_last_deliveries(complaints: DataFrame, database: Tables) -> DataFrame:
    """As-of join each complaint to its cylinder's latest delivery on or before the complaint date.

    Ties are broken by highest order ID. Deliveries and complaints are aggregated by serial number and day,
    then a window forward-fills the deliveries. This avoids a many-to-many join and limits even a skewed
    serial number to one row per day.
    """
    complaint_dates = complaints.selectExpr(
        "serialno", "complaintid", f"{_COMPLAINT_DAY} AS day"
    )
    deliveries = get_delivered_lines(
        _filter_lines_by_complaints(database, complaints)
    ).selectExpr(
        "serialno",
        "deliverydate AS day",
        "orderid",
        "customerid",
        "branchid",
        "driverid",
    )
    daily = aggregate_by(
        stack(deliveries, complaint_dates),
        ["serialno", "day"],
        complaints="count(complaintid)",
        lastorder="max(orderid)",
        **{
            name: f"max_by({name}, orderid)"
            for name in ("customerid", "branchid", "driverid")
        },
    )
    delivery = "struct(lastorder AS orderid, customerid, branchid, driverid, day AS deliverydate)"
    latest = f"last(if(lastorder IS NULL, NULL, {delivery}), true) OVER (PARTITION BY serialno ORDER BY day)"
    filled = daily.selectExpr(
        "serialno", "day", "complaints", f"{latest} AS delivery"
    ).filter("complaints > 0")
    return complaint_dates.join(filled, ["serialno", "day"], "left").selectExpr(
        "serialno",
        "complaintid",
        "delivery.*",
        "datediff(day, delivery.deliverydate) AS dayssince",
    )


def summarize_open_complaints(complaints: DataFrame, database: Tables) -> DataFrame:
    """Summarize cylinders with unresolved complaints, including open fault tags and delivery-derived status."""
    # Exploding yields one row per open fault tag. Count only position 0 (or null) to count each complaint once.
    exploded = complaints.selectExpr(
        "serialno",
        "complaintid",
        "isreplaced",
        f"posexplode_outer(if(isreplaced IS NULL, {filter_fault_tags('chiefcomplaints')}, NULL)) AS (place, tag)",
    )
    summary = aggregate_by(
        exploded,
        ["serialno"],
        complaints="count_if(coalesce(place, 0) = 0)",
        opencomplaints="count_if(coalesce(place, 0) = 0 AND isreplaced IS NULL)",
        replacements="count_if(isreplaced)",
        firstopenid="min(if(isreplaced IS NULL, complaintid, NULL))",
        opentags="sort_array(collect_set(tag))",
    )
    statuses = cylinder_statuses(
        _filter_lines_by_complaints(database, complaints.filter("isreplaced IS NULL"))
    )
    known_cylinders = statuses.selectExpr(
        "serialno", "true AS isknown", "cylinderstatus"
    )
    return (
        summary.filter("opencomplaints > 0")
        .join(known_cylinders, "serialno", "left")
        .fillna(False, "isknown")
    )
