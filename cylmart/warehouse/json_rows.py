"""Serialize query results for API clients as a list of column names and one JSON array per row."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, TimestampNTZType, TimestampType

from cylmart.sources import files

_COLUMNS_FILE = "columns.json"
_ITEMS = "items"


def _json_value_sql(field: StructField) -> str:
    value_expr = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, DecimalType):
        json_expr = (
            f"string(if({value_expr} < 0, ceil({value_expr}), floor({value_expr})))"
        )
    elif field.dataType.typeName() in ("boolean", "byte", "short", "integer", "long"):
        json_expr = f"string({value_expr})"
    else:
        if isinstance(field.dataType, TimestampType | TimestampNTZType):
            value_expr = f"string({value_expr})"
        # to_json does not accept scalars, so wrap the value in an array and strip the brackets.
        array_expr = f"to_json(array({value_expr}))"
        json_expr = f"substring({array_expr}, 2, length({array_expr}) - 2)"
    return f"coalesce({json_expr}, 'null')"


def encode_rows(df: DataFrame) -> DataFrame:
    """Encode each row as a compact JSON array in an `item` column. Decimals are truncated toward zero to integers."""
    values = ", ".join(_json_value_sql(field) for field in df.schema)
    return df.selectExpr(f"concat('[', concat_ws(',', {values}), ']') AS item")


def write_json_rows(df: DataFrame, location: str) -> None:
    """Write one JSON array per line to a new location. The column list is written last as a completion marker."""
    encode_rows(df).write.text(f"{location}/{_ITEMS}")
    files.create_text_file(
        df.sparkSession,
        f"{location}/{_COLUMNS_FILE}",
        json.dumps({"ColumnList": df.columns}),
    )


def read_json_rows(spark: SparkSession, location: str) -> tuple[list[str], DataFrame]:
    """Read the column names and encoded rows written by `write_json_rows`."""
    columns = json.loads(files.read_text(spark, f"{location}/{_COLUMNS_FILE}"))[
        "ColumnList"
    ]
    return columns, spark.read.text(f"{location}/{_ITEMS}").toDF("item")
