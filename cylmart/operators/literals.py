"""Small DataFrames of literal values, used to include empty groups in reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def create_literal_df(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a small DataFrame from columns of strings. Unlike createDataFrame, this starts no Python workers."""
    arrays = ", ".join(f"CAST(:{name} AS array<string>)" for name in columns)
    params = {name: list(values) for name, values in columns.items()}
    return spark.sql(f"SELECT inline(arrays_zip({arrays}))", params).toDF(*columns)
