"""A logistic regression that predicts from a complaint's fault tags whether its cylinder will be replaced."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cylmart.functions.tags import normalize_tags
from cylmart.operators.grouping import aggregate_by
from cylmart.sources.scratch import materialize

# The vocabulary is effectively unlimited, so every tag seen in training gets its own feature.
_NUM_HASH_FEATURES = 2**31 - 1
# L2 (ridge) penalty relative to the loss, strong enough to keep a rare tag from dominating a prediction.
REGULARIZATION = 0.01

# One synthetic complaint with no faults per class, so fitting succeeds even on single-class or empty data.
_PRIOR_ROWS_SQL = (
    "SELECT array('') AS tags, explode(array(0D, 1D)) AS label, 1D AS weight"
)


def with_split(complaints: DataFrame, test_from: date) -> DataFrame:
    """Assign a split to complaints with a non-null fault list: 'open' if unresolved, else 'train' or 'test' by date."""
    split = f"CASE WHEN isreplaced IS NULL THEN 'open' WHEN complaintdate >= '{test_from}' THEN 'test' ELSE 'train' END"
    return complaints.filter("chiefcomplaints IS NOT NULL").selectExpr(
        "serialno",
        "complaintid",
        f"{split} AS split",
        "isreplaced",
        f"{normalize_tags('chiefcomplaints')} AS tags",
    )


def fit_replacement_model(train_df: DataFrame) -> PipelineModel:
    """Fit on one weighted row per tag set and label, so optimizer iterations do not rescan the source table."""
    weighted = aggregate_by(
        train_df, ["tags", "double(isreplaced) AS label"], weight="double(count(*))"
    )
    stages = [
        CountVectorizer(
            inputCol="tags",
            outputCol="features",
            vocabSize=_NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(weightCol="weight", regParam=REGULARIZATION, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(weighted.union(train_df.sparkSession.sql(_PRIOR_ROWS_SQL)))
    )


def predict_replacement_probabilities(
    complaints: DataFrame, test_from: date
) -> DataFrame:
    """Predict each complaint's replacement probability, training on resolved complaints dated before `test_from`."""
    split_df = with_split(complaints, test_from)
    predictions = fit_replacement_model(split_df.filter("split = 'train'")).transform(
        split_df
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(
        "serialno", "complaintid", "split", "isreplaced", probability
    )
