"""A random forest that predicts an order line's price from product type, product category and customer.

Type and category are nominal features. Customer cardinality is too high for that, or for one-hot encoding.
However, the best split of unordered categories in a regression tree is a threshold on their mean target
(Fisher 1958; Breiman et al. 1984). Customers are therefore target-encoded as two continuous, unbounded estimates of
their premium or discount relative to the mean price: one across all their purchases, and one for this product alone.
Training uses out-of-fold encodings to prevent target leakage.

Squared error needs only counts and sums, so the trees are trained on the actual mean price per product,
customer and fold, weighted by line count. The same aggregates serve as the encoding table, which can be any size.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from cylmart.models.features import FEATURES
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate, stack
from cylmart.operators.sampling import train_test_split
from cylmart.session import run_in_parallel
from cylmart.sources.scratch import materialize

SEED = 42
TEST_FRACTION = 0.33
NUM_FOLDS = 5
# Weight of the prior, in order lines, when smoothing a customer's mean toward the more general estimate.
PRIOR_LINES = 5

PRODUCT_COLUMNS = ["producttype", "productcategory"]
# Structs compare equal even with null fields, so a struct join key is null-safe.
_PRODUCT_KEY = f"struct({', '.join(PRODUCT_COLUMNS)}) AS product"
_FEATURE_KEY = f"struct({', '.join(FEATURES)}) AS case"
_ESTIMATE_COLUMNS = ["bycustomer", "bypurchase"]
_MEAN_PRICE = "coalesce(double(sum(paid)) / sum(lines), 0)"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    `thresholds` is the number of candidate split points per target encoding. A leaf covers at least
    `min_lines_per_leaf` order lines, or 1% of all lines if that is smaller.
    """

    trees: int = 100
    depth: int = 7
    thresholds: int = 63
    min_lines_per_leaf: int = 10


def _with_target_encodings(df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add both target encodings, computed leave-one-out from `lines` and `paid` in the customer's other rows.

    A customer has at most one row per product and fold, regardless of purchase volume.
    """
    product_means = aggregate_by(purchases, [_PRODUCT_KEY], usual=_MEAN_PRICE)
    with_means = join_aggregate(
        df.selectExpr("*", _PRODUCT_KEY), product_means, "product", "left"
    )

    def sum_other_rows(expr: str, keys: str) -> str:
        return f"(sum({expr}) OVER (PARTITION BY {keys}) - ({expr}))"

    def premium_sql(keys: str, prior: str) -> str:
        observed = f"try_divide({sum_other_rows('paid - usual * lines', keys)}, {sum_other_rows('abs(usual) * lines', keys)})"
        lines = sum_other_rows("lines", keys)
        return f"round((coalesce({observed}, 0) * {lines} + {prior} * {PRIOR_LINES}) / ({lines} + {PRIOR_LINES}), 8)"

    return with_means.selectExpr(
        "*",
        f"{premium_sql('customerid', '0')} AS bycustomer",
        f"{sum_other_rows('lines', 'customerid')} = 0 AS isnewcustomer",
    ).selectExpr(
        "*", f"{premium_sql('customerid, product', 'bycustomer')} AS bypurchase"
    )


@dataclass(frozen=True)
class PriceModel:
    """A fitted random forest and its target encoding table."""

    forest: PipelineModel
    # Training line count (`lines`) and total price (`paid`) per product, customer and fold.
    purchases: DataFrame

    def predict(self, features: DataFrame) -> DataFrame:
        """Add `isnewcustomer` and `prediction`. New customers are assumed to pay no premium over the mean price.

        Each distinct product and customer pair is scored once, and the predictions are joined back to the lines.
        """
        distinct_features = (
            features.select(*FEATURES)
            .distinct()
            .selectExpr("*", "0L AS lines", "0 AS paid")
        )
        encoded = _with_target_encodings(
            stack(self.purchases, distinct_features), self.purchases
        ).filter("fold IS NULL")
        predictions = materialize(
            self.forest.transform(encoded).selectExpr(
                _FEATURE_KEY, "isnewcustomer", "prediction"
            )
        )
        return (
            features.selectExpr("*", _FEATURE_KEY)
            .join(predictions, "case")
            .drop("case")
        )

    def save(self, location: str) -> None:
        """Write the forest and its target encoding table to a new location."""
        run_in_parallel(
            self.purchases.sparkSession,
            lambda: self.forest.save(f"{location}/forest"),
            lambda: self.purchases.write.parquet(f"{location}/purchases"),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PriceModel":
        return cls(
            PipelineModel.load(f"{location}/forest"),
            spark.read.parquet(f"{location}/purchases"),
        )


def _aggregate_purchases(train_df: DataFrame) -> DataFrame:
    """Aggregate order lines by product, customer and fold. Duplicate rows are assigned to folds round-robin."""
    counted = (
        train_df
        if "copies" in train_df.columns
        else aggregate_by(train_df, train_df.columns, copies="count(*)")
    )
    exploded = counted.selectExpr(
        "*", f"explode(sequence(0, least(copies, {NUM_FOLDS}) - 1)) AS turn"
    )
    fold_copies = f"((copies - turn + {NUM_FOLDS - 1}) DIV {NUM_FOLDS})"
    fold_sql = f"(pmod(hash(orderid, serialno, price), {NUM_FOLDS}) + turn) % {NUM_FOLDS} AS fold"
    return aggregate_by(
        exploded,
        [*FEATURES, fold_sql],
        lines=f"sum({fold_copies})",
        paid=f"sum(price * {fold_copies})",
    )


def _fit_forest(purchases: DataFrame, params: ForestParams) -> PipelineModel:
    examples = _with_target_encodings(purchases, purchases).sortWithinPartitions(
        *FEATURES, "fold"
    )
    summary_exprs = (
        f"size(collect_set(struct({', '.join(PRODUCT_COLUMNS)})))",
        "coalesce(sum(lines), 1)",
        _MEAN_PRICE,
    )
    examples, (num_products, num_lines, mean_price) = run_in_parallel(
        purchases.sparkSession,
        lambda: materialize(
            examples.selectExpr(
                *PRODUCT_COLUMNS,
                *_ESTIMATE_COLUMNS,
                "double(paid) / lines AS price",
                "lines",
            )
        ),
        purchases.selectExpr(*summary_exprs).first,
    )
    # Spark needs a row for each value of a nominal feature, so add a near-zero-weight placeholder for unseen products.
    zero_encodings = ", ".join(f"0D AS {name}" for name in _ESTIMATE_COLUMNS)
    placeholder = purchases.sparkSession.sql(
        f"SELECT {zero_encodings}, :price AS price, 1e-6D AS lines",
        {"price": mean_price},
    )
    index_cols = [f"{name}_index" for name in PRODUCT_COLUMNS]
    regressor = RandomForestRegressor(
        labelCol="price",
        weightCol="lines",
        numTrees=params.trees,
        maxDepth=params.depth,
        maxBins=max(params.thresholds, num_products) + 1,
        minWeightFractionPerNode=min(params.min_lines_per_leaf / num_lines, 0.01),
        featureSubsetStrategy="all",
        seed=SEED,
    )
    stages = [
        StringIndexer(
            inputCols=PRODUCT_COLUMNS,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        VectorAssembler(
            inputCols=[*index_cols, *_ESTIMATE_COLUMNS], outputCol="features"
        ),
        regressor,
    ]
    return Pipeline(stages=stages).fit(stack(examples, placeholder))


def fit_price_model(
    train_df: DataFrame, params: ForestParams = ForestParams()
) -> PriceModel:
    """Fit the price model on feature rows, weighted by the `copies` column if present.

    A model fitted on empty input predicts 0.
    """
    purchases = materialize(_aggregate_purchases(train_df))
    return PriceModel(_fit_forest(purchases, params), purchases)


def fit_and_predict(features: DataFrame) -> DataFrame:
    """Split the data, fit on the training set, and predict on both sets. Return distinct rows with their `copies`."""
    split_df = materialize(train_test_split(features, TEST_FRACTION, SEED))
    return (
        fit_price_model(split_df.filter("split = 'train'"))
        .predict(split_df)
        .drop("isnewcustomer")
    )
