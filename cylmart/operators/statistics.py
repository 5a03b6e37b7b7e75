"""Exact summary statistics for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate, stack
from cylmart.operators.literals import create_literal_df
from cylmart.operators.ordering import add_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Order-preserving log-scale buckets, each 0.1% wide. No decimal type spans more than 175,000 buckets.
_VALUE_BUCKET = "coalesce(int(signum(value) * floor(log1p(abs(value)) * 1000)), 0)"


def _quantile_sql(quantile: float) -> str:
    """Build SQL that interpolates linearly between the sorted values around zero-based position quantile * (n - 1)."""
    position = f"{quantile} * (valuecount - 1)"
    lower = f"min(value) FILTER (WHERE reached > floor({position}))"
    upper = f"min(value) FILTER (WHERE reached > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"


def compute_lower_medians(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return (key, median) with the exact lower median of `column` for each key. Keys must not be null.

    Rows are first reduced to value counts. A fine-grained histogram then locates the bucket containing the
    median, and only that bucket's values are ranked.
    """
    value_counts = aggregate_by(
        df, [key, f"{column} AS value"], times="count(*)"
    ).selectExpr("*", f"{_VALUE_BUCKET} AS band")
    buckets = aggregate_by(value_counts, [key, "band"], size="sum(times)").selectExpr(
        "*",
        f"(sum(size) OVER (PARTITION BY {key}) + 1) DIV 2 - sum(size) OVER (PARTITION BY {key} ORDER BY band) + size "
        "AS wanted",
    )
    candidates = join_aggregate(
        value_counts, buckets.filter("wanted BETWEEN 1 AND size"), [key, "band"]
    )
    ranked = add_running_totals(candidates, [key], ["value"], {"reached": "times"})
    return aggregate_by(ranked.filter("reached >= wanted"), [key], median="min(value)")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles, one row per numeric column.

    Spark's `summary` only approximates quartiles, and its `percentile` collects every distinct value in one
    task. This computes value counts, ranks them within narrow buckets, and offsets the ranks by bucket sizes.
    """
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (columnname, value)"
    ).filter("value IS NOT NULL")
    value_counts = aggregate_by(
        unpivoted, ["columnname", "value"], times="count(*)"
    ).selectExpr("*", f"{_VALUE_BUCKET} AS band")
    buckets = aggregate_by(
        value_counts,
        ["columnname", "band"],
        size="sum(times)",
        total="sum(value * times)",
    ).selectExpr(
        "columnname",
        "band",
        "sum(size) OVER (PARTITION BY columnname ORDER BY band) - size AS lower",
        "sum(size) OVER (PARTITION BY columnname) AS valuecount",
        "sum(total) OVER (PARTITION BY columnname) / sum(size) OVER (PARTITION BY columnname) AS mean",
    )
    ranked = value_counts.join(F.broadcast(buckets), ["columnname", "band"]).selectExpr(
        "*",
        "lower + sum(times) OVER (PARTITION BY columnname, band ORDER BY value) AS reached",
    )
    # Ensure that columns with no non-null values still get an output row.
    column_names = create_literal_df(df.sparkSession, columnname=columns)
    return aggregate_by(
        stack(ranked, column_names),
        ["columnname"],
        valuecount="coalesce(sum(times), 0)",
        mean="max(mean)",
        std="sqrt(try_divide(sum(times * pow(value - mean, 2)), sum(times) - 1))",
        minimum="min(value)",
        **{name: _quantile_sql(quantile) for name, quantile in QUARTILES.items()},
        maximum="max(value)",
    )
