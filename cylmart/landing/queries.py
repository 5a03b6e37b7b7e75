"""Named queries over the submitted files in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from cylmart.landing.job import explode_order_lines, run_triage
from cylmart.sources.landing import LandingTable
from cylmart.sources.store import Store


def landing_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each landed file's validation status, recording valid and rejected files separately."""
    return run_triage(LandingTable(spark, data_dir).read(), Store(spark, output))


def landing_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order files into one typed row per cylinder, before any name lookups."""
    return explode_order_lines(LandingTable(spark, data_dir).read())
