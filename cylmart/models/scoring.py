"""Evaluation metrics for price predictions on the held-out test set."""

from pyspark.sql import DataFrame

from cylmart.models.price import PRODUCT_COLUMNS
from cylmart.operators.grouping import aggregate_by


def _split_aggregate_sql(split: str, aggregate: str) -> str:
    return f"{aggregate} FILTER (WHERE split = '{split}')"


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with the split sizes and the test set's RMSE and R squared. Undefined metrics are null.

    baseliner2 is the R squared of predicting each product's mean training price, or the overall mean for
    products unseen in training. The squared error of a constant prediction follows from the count, sum and
    sum of squares of the prices, so all metrics are computed in a single pass.
    """
    product_stats = aggregate_by(
        predictions,
        PRODUCT_COLUMNS,
        trained=_split_aggregate_sql("train", "sum(copies)"),
        paid=f"double({_split_aggregate_sql('train', 'sum(copies * price)')})",
        tested=_split_aggregate_sql("test", "sum(copies)"),
        prices=f"double({_split_aggregate_sql('test', 'sum(copies * price)')})",
        squares=_split_aggregate_sql("test", "sum(copies * pow(price, 2))"),
        errors=_split_aggregate_sql("test", "sum(copies * pow(price - prediction, 2))"),
        lowest=_split_aggregate_sql("test", "min(price)"),
        highest=_split_aggregate_sql("test", "max(price)"),
    )
    totals = aggregate_by(
        product_stats.selectExpr("*", "paid / trained AS usual"),
        [],
        trainrows="coalesce(sum(trained), 0)",
        testrows="coalesce(sum(tested), 0)",
        errors="sum(errors)",
        spread="if(min(lowest) < max(highest), sum(squares) - pow(sum(prices), 2) / sum(tested), NULL)",
        missed="sum(squares + coalesce(usual * (usual * tested - 2 * prices), 0))",
        overall="sum(paid) / sum(trained)",
        unseenrows="coalesce(sum(tested) FILTER (WHERE usual IS NULL), 0)",
        unseenprices="coalesce(sum(prices) FILTER (WHERE usual IS NULL), 0)",
    )
    return totals.selectExpr(
        "trainrows + testrows AS totalrows",
        "trainrows",
        "testrows",
        "sqrt(try_divide(errors, testrows)) AS rmse",
        "1 - try_divide(errors, spread) AS r2",
        "1 - try_divide(missed + overall * (overall * unseenrows - 2 * unseenprices), spread) AS baseliner2",
    )
