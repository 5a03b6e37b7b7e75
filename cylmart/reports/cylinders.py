"""Reports on cylinder location and circulation.

A loan is one cylinder on one delivered order. A cylinder's loans are ordered by delivery date, then order id.
The serial for unlabelled tanks is a hot key with a large share of all loans. To avoid skew, no window runs
directly over a hot serial's loans: they are first aggregated to one row per day or split into bounded blocks.
"""

from datetime import date

from pyspark.sql import DataFrame

from cylmart.functions.dates import to_date_id, date_literal
from cylmart.functions.numbers import ratio
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import stack
from cylmart.operators.ordering import add_running_totals, add_running_totals_in_blocks
from cylmart.operators.spreading import spread
from cylmart.orders.deliveries import LOAN_COLUMNS, get_delivered_lines, loans
from cylmart.schemas import CUSTOMERS, CYLINDERS, ORDER_LINES
from cylmart.sources.scratch import materialize
from cylmart.sources.tables import Tables

# No physical cylinder appears on this many order lines.
HOT_SERIAL_THRESHOLD = 10_000
# A hot serial's loans for each day are counted in blocks of 2^16 consecutive order ids.
ORDER_BLOCK_BITS = 16

_CYLINDER_GROUP_KEYS = ["productid", "cylindertypeid"]
# A loan picked up on or before its delivery date is never outstanding overnight.
_HAS_POSITIVE_DURATION = "(pickupdate IS NULL OR pickupdate > deliverydate)"


def _days_between_sql(start: str, end: str) -> str:
    """Build SQL for the days from `start` to `end`; null if either is null or `end` precedes `start`."""
    return f"if({end} >= {start}, datediff({end}, {start}), NULL)"


def get_outstanding_loans(database: Tables, as_of: date) -> DataFrame:
    """Count each customer's loans that have no pick-up date, bucketed by age in days."""
    age_days = f"datediff({date_literal(as_of)}, deliverydate)"
    outstanding = aggregate_by(
        loans(database).filter("pickupdate IS NULL"),
        ["customerid"],
        loans="count(*)",
        cylinders="count(DISTINCT serialno)",
        upto30=f"count_if({age_days} <= 30)",
        upto90=f"count_if({age_days} > 30 AND {age_days} <= 90)",
        over90=f"count_if({age_days} > 90)",
        oldestdelivery="min(deliverydate)",
    )
    enriched = outstanding.join(
        database[CUSTOMERS].select("customerid", "customername"), "customerid", "left"
    )
    return enriched.selectExpr(
        "customerid", "customername", "* EXCEPT (customerid, customername)"
    )


def compute_turnaround(database: Tables) -> DataFrame:
    """Compute mean days on loan and mean idle days between loans, by product and cylinder type.

    Of a cylinder's loans on one day, all but the last are followed by another that day. The daily aggregate
    assumes this for every loan, then corrects the last loan's idle time using the next delivery date.
    """
    days_out = _days_between_sql("deliverydate", "pickupdate")
    same_day_idle = _days_between_sql("pickupdate", "deliverydate")
    daily_loans = aggregate_by(
        loans(database),
        ["serialno", "deliverydate"],
        loans="count(*)",
        returned=f"count({days_out})",
        daysout=f"sum({days_out})",
        reissued=f"count({same_day_idle})",
        daysidle=f"coalesce(sum({same_day_idle}), 0)",
        lastpickup="max_by(pickupdate, orderid)",
    ).selectExpr(
        "*",
        "lead(deliverydate) OVER (PARTITION BY serialno ORDER BY deliverydate) AS nextdelivery",
    )
    assumed_idle = _days_between_sql("lastpickup", "deliverydate")
    actual_idle = _days_between_sql("lastpickup", "nextdelivery")
    reissued_count = f"sum(reissued) - count({assumed_idle}) + count({actual_idle})"
    return aggregate_by(
        daily_loans.join(database[CYLINDERS], "serialno"),
        _CYLINDER_GROUP_KEYS,
        cylinders="count_if(nextdelivery IS NULL)",
        loans="sum(loans)",
        returned="sum(returned)",
        meandaysout=ratio("sum(daysout)", "sum(returned)"),
        reissued=reissued_count,
        meandaysidle=ratio(
            f"sum(daysidle - coalesce({assumed_idle}, 0) + coalesce({actual_idle}, 0))",
            reissued_count,
        ),
    )


def _build_loan_events(loans_df: DataFrame) -> DataFrame:
    """Explode each loan into a delivery event and, if later, a pick-up event, with the `change` in outstanding loans."""
    explode_expr = "explode(if(pickupdate > deliverydate, array(true, false), array(true))) AS isdelivery"
    return loans_df.selectExpr("*", explode_expr).selectExpr(
        "serialno",
        "orderid",
        "customerid",
        "isdelivery",
        "if(isdelivery, deliverydate, pickupdate) AS day",
        f"shiftright(orderid, {ORDER_BLOCK_BITS}) AS block",
        f"if(isdelivery, int({_HAS_POSITIVE_DURATION}), -1) AS change",
        "int(pickupdate IS NULL) AS lost",
    )


def find_double_bookings(
    database: Tables, busy_from: int = HOT_SERIAL_THRESHOLD
) -> DataFrame:
    """Find loans of a cylinder still recorded as on loan, with the number of earlier loans outstanding.

    A running total avoids a self-join: each delivery adds one and each pick-up subtracts one.
    Within a day, pick-ups sort before deliveries. Regular serials are partitioned by serial, so deduplication
    and counting need no further shuffle; the partition count scales with the number of lines.
    Hot serials, those with at least `busy_from` lines, are counted in blocks.
    """
    lines = database[ORDER_LINES]
    hot_serials = materialize(
        aggregate_by(lines, ["serialno"], lines="count(*)").filter(
            f"lines >= {busy_from}"
        )
    )
    regular_db, hot_db = (
        database.with_rows({ORDER_LINES: lines.join(hot_serials, "serialno", how)})
        for how in ("anti", "semi")
    )
    block_keys = ["day", "isdelivery", "block"]
    total_columns = {"totalout": "change", "totallost": "lost"}
    partitioned_lines = spread(
        get_delivered_lines(regular_db).select(*LOAN_COLUMNS), lines.count(), "serialno"
    )
    events = _build_loan_events(partitioned_lines.distinct())
    running_totals = add_running_totals(
        events, ["serialno"], [*block_keys, "orderid"], total_columns
    )
    if not hot_serials.isEmpty():
        events = _build_loan_events(materialize(loans(hot_db)))
        running_totals = running_totals.unionByName(
            add_running_totals_in_blocks(
                events, ["serialno"], block_keys, ["orderid"], total_columns
            )
        )
    return running_totals.filter("isdelivery AND totalout > change").selectExpr(
        "serialno",
        "orderid",
        "customerid",
        "day AS deliverydate",
        "totalout - change AS stillout",
        "totallost - lost AS neverreturned",
    )


def compute_daily_inventory(
    database: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily inventory snapshots for a date range from delivery and pick-up dates rather than statuses.

    A cylinder is on loan from delivery through the day before pick-up. To avoid double counting overlapping
    loans, each interval is trimmed to the days that no earlier one covers. Only interval boundaries are
    aggregated; a running total per product and cylinder type fills in the days between.
    """
    range_start = date_literal(first_day)
    range_end = date_literal(last_day)
    intervals = get_delivered_lines(database).selectExpr(
        "serialno",
        f"greatest(deliverydate, {range_start}) AS leaves",
        f"least(pickupdate, {range_end} + 1) AS back",
    )
    longest_intervals = aggregate_by(
        intervals.filter("leaves < back"), ["serialno", "leaves"], back="max(back)"
    )
    max_previous_end = "max(back) OVER (PARTITION BY serialno ORDER BY leaves ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    changes = (
        longest_intervals.selectExpr(
            "serialno", f"greatest(leaves, {max_previous_end}) AS since", "back"
        )
        .filter("since < back")
        .join(database[CYLINDERS], "serialno")
        .selectExpr(
            *_CYLINDER_GROUP_KEYS, "stack(2, since, 1, back, -1) AS (day, departed)"
        )
        .filter(f"day <= {range_end}")
    )
    fleet_counts = aggregate_by(
        database[CYLINDERS], _CYLINDER_GROUP_KEYS, cylinders="count(*)"
    )
    date_spine = fleet_counts.selectExpr(
        "*", f"explode(sequence({range_start}, {range_end})) AS day"
    )
    daily_changes = aggregate_by(
        stack(date_spine, changes),
        [*_CYLINDER_GROUP_KEYS, "day"],
        cylinders="max(cylinders)",
        departed="sum(departed)",
    )
    on_loan_count = f"coalesce(sum(departed) OVER (PARTITION BY {', '.join(_CYLINDER_GROUP_KEYS)} ORDER BY day), 0)"
    return daily_changes.selectExpr(
        f"{to_date_id('day')} AS dateid",
        *_CYLINDER_GROUP_KEYS,
        f"cylinders - {on_loan_count} AS availablequantity",
        f"{on_loan_count} AS unavailablequantity",
    )
