"""Named queries that export the order database in `data_dir` to `output` and read the exports back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from cylmart.functions.dates import REPORTING_DATE, Month
from cylmart.schemas import FACTS, INVENTORY_FACT, LOGISTICS, ORDERS
from cylmart.sources.store import open_tables
from cylmart.warehouse.derived import DerivedWarehouse
from cylmart.warehouse.facts import build_inventory_fact, build_order_facts
