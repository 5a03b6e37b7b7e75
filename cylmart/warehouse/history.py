"""Version history of the sales fact.

Fact tables are append-only. When a late-arriving order changes a group, a new row is appended and the old one
remains, so a plain sum over the stored table also counts the superseded row.
"""

from pyspark.sql import DataFrame

from cylmart.functions.numbers import cast_money
from cylmart.operators.grouping import aggregate_by
from cylmart.schemas import SALES_FACT
from cylmart.sources.tables import Tables
from cylmart.warehouse.facts import SALES_TOTALS, build_sales_lines


def replay_sales(database: Tables) -> DataFrame:
    """Return the rows that a load on each loaddate would have appended, with that date as `appendedon`.

    A group gets a new version on each day that it gains lines, so a running total over those days
    replaces a separate run per day.
    """
    daily_increments = aggregate_by(
        build_sales_lines(database), [*SALES_FACT.key, "loaddate"], **SALES_TOTALS
    )
    running_window = f"OVER (PARTITION BY {', '.join(SALES_FACT.key)} ORDER BY loaddate ROWS UNBOUNDED PRECEDING)"
    return daily_increments.selectExpr(
        *SALES_FACT.key,
        f"sum(quantity) {running_window} AS quantity",
        f"{cast_money(f'sum(revenue) {running_window}')} AS revenue",
        "loaddate AS appendedon",
    )


def get_current_sales(stored_sales: DataFrame) -> DataFrame:
    """Return the latest row for each key, with its version count and the totals of its superseded versions.

    Order lines are append-only, so the latest row is the one with the highest quantity.
    """
    return aggregate_by(
        stored_sales.withColumnsRenamed({"quantity": "sold", "revenue": "earned"}),
        SALES_FACT.key,
        quantity="max(sold)",
        revenue="max_by(earned, sold)",
        versions="count(*)",
        supersededquantity="sum(sold) - max(sold)",
        supersededrevenue=cast_money(
            "coalesce(sum(earned), 0) - coalesce(max_by(earned, sold), 0)"
        ),
    )
