"""The warehouse as a view over the order database, for workloads that do not need a materialized copy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cylmart.functions.dates import Month, business_today
from cylmart.orders.views import restrict_to_months
from cylmart.schemas import (
    DATE_DIMENSION,
    FACTS,
    INVENTORY_FACT,
    LOGISTICS_FACT,
    SALES_FACT,
)
from cylmart.sources.store import open_tables
from cylmart.sources.tables import Table, Tables
from cylmart.warehouse.dimensions import build_date_dimension, build_dimension
from cylmart.warehouse.facts import (
    build_inventory_fact,
    logistics_fact,
    build_order_facts,
    sales_fact,
    build_sales_lines,
)
from cylmart.warehouse.history import get_current_sales

_ORDER_FACTS = {SALES_FACT: sales_fact, LOGISTICS_FACT: logistics_fact}


class DerivedWarehouse:
    """A `Tables`-like reader that computes each warehouse table on demand, so facts have one row per key."""

    def __init__(self, database: Tables, run_date: date | None = None):
        self.database = database
        self.run_date = run_date or business_today()
        self._slices: dict[tuple[Month, ...], Tables] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table in _ORDER_FACTS:
            return _ORDER_FACTS[table](self.database)
        if table == INVENTORY_FACT:
            return build_inventory_fact(self.database, self.run_date)
        if table == DATE_DIMENSION:
            return build_date_dimension(self.database, self.run_date)
        return build_dimension(self.database, table)

    def months(self, table: Table, months: Sequence[Month]) -> DataFrame:
        """Return a fact's rows for the given months, computing order facts from only those months' orders."""
        if table not in _ORDER_FACTS:
            return self[table].filter(table.within(months))
        if tuple(months) not in self._slices:
            self._slices[tuple(months)] = restrict_to_months(self.database, months)
        return _ORDER_FACTS[table](self._slices[tuple(months)])


Warehouse = Tables | DerivedWarehouse


def open_warehouse(
    spark: SparkSession, location: str, run_date: date | None = None
) -> Warehouse:
    """Open the stored warehouse at `location`, or derive one for the run date from the order database there."""
    tables = open_tables(spark, location)
    return tables if DATE_DIMENSION in tables else DerivedWarehouse(tables, run_date)


def get_facts_for_months(
    warehouse: Warehouse,
    months: Sequence[Month],
    fact_names: Sequence[str] = tuple(FACTS),
) -> dict[str, DataFrame]:
    """Return the named facts for the given months. Sales and logistics share one pass when both must be computed."""
    requested_facts, order_facts = {name: FACTS[name] for name in fact_names}, {}
    if isinstance(warehouse, DerivedWarehouse) and _ORDER_FACTS.keys() <= set(
        requested_facts.values()
    ):
        order_facts = build_order_facts(restrict_to_months(warehouse.database, months))
    return {
        name: (
            order_facts[fact] if fact in order_facts else warehouse.months(fact, months)
        )
        for name, fact in requested_facts.items()
    }


def get_grouped_sales(warehouse: Warehouse) -> DataFrame:
    """Return the sales fact with one current row per group."""
    sales = warehouse[SALES_FACT]
    return (
        sales
        if isinstance(warehouse, DerivedWarehouse)
        else get_current_sales(sales).select(*SALES_FACT.columns)
    )


def get_additive_sales(warehouse: Warehouse) -> DataFrame:
    """Return rows that sum to current sales, using line-level rows for a derived warehouse to avoid an aggregation."""
    return (
        build_sales_lines(warehouse.database)
        if isinstance(warehouse, DerivedWarehouse)
        else get_grouped_sales(warehouse)
    )
