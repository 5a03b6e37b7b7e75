"""Feature extraction and one-hot encoding for the price model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cylmart.operators.grouping import aggregate_by
from cylmart.operators.ordering import add_row_numbers
from cylmart.orders.inserts import ACTIVE
from cylmart.sources.tables import Table

# Maps each categorical feature to its one-hot index column, in encoding order.
INDEX_COLUMNS = {
    "producttype": "typeindex",
    "productcategory": "categoryindex",
    "customerid": "customerindex",
}
FEATURES = list(INDEX_COLUMNS)
# Broadcast a feature's lookup table up to this cardinality to avoid shuffling the order lines.
MAX_BROADCAST_VALUES = 100_000

INDICATORS = Table(
    "price_indicators",
    "feature string, value string, indicator bigint",
    ("feature", "value"),
)


def build_price_features(extract: DataFrame) -> DataFrame:
    """Select active customers' priced lines from an order extract. orderid and serialno are identifiers only."""
    return extract.filter(
        f"customerstatus = '{ACTIVE}' AND price IS NOT NULL"
    ).selectExpr(
        "orderid",
        "serialno",
        "price",
        "producttype",
        "productcategory",
        "string(customerid) AS customerid",
    )


def build_indicator_index(features: DataFrame) -> DataFrame:
    """Assign a zero-based index to each distinct feature value, sorted by feature and then in code point order.

    The index has one entry per customer, so it stays a DataFrame and is never collected to the driver.
    """
    stack_args = ", ".join(
        f"{rank}, '{name}', {name}" for rank, name in enumerate(FEATURES)
    )
    levels = (
        features.selectExpr(
            f"stack({len(FEATURES)}, {stack_args}) AS (rank, feature, value)"
        )
        .dropna()
        .distinct()
    )
    return add_row_numbers(levels, ["rank", "value"], "indicator", first=0).drop("rank")


def one_hot_encode(features: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each row with its active one-hot indices and the vector `width`. Unseen values get a null index."""
    cardinalities = dict(
        aggregate_by(indicators, ["feature"], size="count(*)").collect()
    )
    encoded = features
    for name, index_col in INDEX_COLUMNS.items():
        lookup = indicators.filter(f"feature = '{name}'").selectExpr(
            f"value AS {name}", f"indicator AS {index_col}"
        )
        can_broadcast = cardinalities.get(name, 0) <= MAX_BROADCAST_VALUES
        encoded = encoded.join(
            F.broadcast(lookup) if can_broadcast else lookup, name, "left"
        )
    width_sql = f"{sum(cardinalities.values())}L AS width"
    return encoded.selectExpr(
        "orderid", "serialno", "price", *INDEX_COLUMNS.values(), width_sql
    )
