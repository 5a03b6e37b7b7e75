"""Per-key aggregation and deduplication. Map-side partial aggregation keeps hot keys from causing skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by `keys` and compute each named SQL aggregate. Null keys are grouped like any other value."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    deduplicated = aggregate_by(
        df,
        keys,
        _picked=f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)}))",
    )
    return deduplicated.selectExpr(*keys, "_picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _pick_per_key(df, keys, order_by, "max_by")


def largest(df: DataFrame, column: str) -> int:
    """Return the maximum id in `column`, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]
