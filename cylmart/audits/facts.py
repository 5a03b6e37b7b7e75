"""Reconciliation and referential integrity checks for the fact tables."""

from pyspark.sql import DataFrame

from cylmart.functions.numbers import ratio
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import stack
from cylmart.schemas import DIMENSIONS, FACTS, LOGISTICS_FACT, SALES_FACT
from cylmart.warehouse.derived import Warehouse
from cylmart.warehouse.facts import LOGISTICS_TOTALS, SALES_TOTALS

_SHARED_KEY = [name for name in SALES_FACT.key if name in LOGISTICS_FACT.key]
_DIMENSION_BY_KEY = {table.key[0]: table for table in DIMENSIONS.values()}


def reconcile(fact_rows: DataFrame) -> DataFrame:
    """Aggregate sales and logistics measures by the key columns that the two facts share.

    Input rows may be at any grain and carry measures from either fact or both. Aggregating instead of joining
    lets null keys match and avoids fan-out.
    """
    presence_expr = (
        "CASE WHEN quantity IS NULL THEN 'logistics_only' WHEN deliveryquantity IS NULL THEN 'sales_only' "
        "ELSE 'both' END"
    )
    return aggregate_by(
        fact_rows, _SHARED_KEY, **SALES_TOTALS, **LOGISTICS_TOTALS
    ).selectExpr(
        *_SHARED_KEY,
        f"{presence_expr} AS presence",
        *SALES_TOTALS,
        *LOGISTICS_TOTALS,
        f"{ratio('deliveryquantity', 'quantity')} AS samedayshare",
    )


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Return foreign keys (including null) with no dimension row, and how many fact rows an inner join would drop."""
    foreign_key_dfs = []
    for name, fact in FACTS.items():
        stack_args = [
            f"'{column}', {column}"
            for column in fact.key
            if column in _DIMENSION_BY_KEY
        ]
        unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (keycolumn, keyvalue)"
        foreign_key_dfs.append(
            warehouse[fact].selectExpr(f"'{name}' AS facttable", "dateid", unpivot_expr)
        )
    key_stats = aggregate_by(
        stack(*foreign_key_dfs),
        ["facttable", "keycolumn", "keyvalue"],
        factrows="count(*)",
        firstdateid="lpad(string(min(int(dateid))), 8, '0')",
        lastdateid="lpad(string(max(int(dateid))), 8, '0')",
    )
    dimension_key_dfs = (
        warehouse[table].selectExpr(f"'{column}' AS keycolumn", f"{column} AS keyvalue")
        for column, table in _DIMENSION_BY_KEY.items()
    )
    return key_stats.join(
        stack(*dimension_key_dfs), ["keycolumn", "keyvalue"], "left_anti"
    ).selectExpr(*key_stats.columns)
